"""Find benchmark items in a corpus, also with their numbers, names and units changed.

Each word becomes a template word: numbers, names (capitalised inside a sentence) and
units (after a number) turn into typed placeholders, other words lose case and
punctuation. Windows of ``WINDOW`` template words are joined by hash. An item is found
where at least ``min_coverage`` of its windows line up with one place of a document,
and the values in its slots are consistent: each value of the item always stands for the
same value of the document. Windows belong to one place when they are at most ``SHIFT``
words off it, which allows for words put in or left out. A window of nothing but slots, such as
a row of numbers, stands for its own values, so tables of numbers match only each other's
copies. Items of fewer than ``WINDOW`` words are one window, matched word for word.

Defined results: null texts match nothing; items of fewer than ``SHORTEST`` words are too
short to tell from chance and match nothing; repeated items and documents are reported
once; extra columns are ignored by ``leaks`` and kept by ``without_leaks``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.columns import few_ids, let, window_hashes, words
from staylens.sources.scratch import written

WINDOW = 8
SHORTEST = 4
SHIFT = 8
UNITS = ("mm|cm|m|km|in|ft|yd|mi|miles?|inch(?:es)?|feet|met(?:er|re)s?|mg|g|kg|lbs?|oz|grams?|pounds?|ml|l|lit(?:er|re)s?|"
         "gallons?|s|sec|min|h|hrs?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|usd|eur|dollars?|euros?|cents?|"
         "percent|degrees?|mph|kph|watts?|volts?")
NUMBER, NAME, UNIT = SLOTS = "<number>", "<name>", "<unit>"


_AFTER_WORD = r"(?<=[^\s\p{P}])[.,;:!?\"')\]}*_]++(?!\S)"


def plain(text: Column) -> Column:
    """Words in lower case without the punctuation after them. A word of nothing but
    punctuation stays a word, so that positions agree with those of ``text``."""
    return words(F.regexp_replace(F.lower(text), _AFTER_WORD, ""))


def template(text: Column) -> Column:
    """Template words, one for each word of ``text``."""
    text = F.regexp_replace(text, rf"(?<=[0-9][\x20])(?:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT)
    text = F.regexp_replace(text, r"(?<=[\p{Ll},][\x20])\p{Lu}\S*+", NAME)
    text = F.regexp_replace(text, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", NUMBER)
    return plain(text)


def windows(text: Column, short: list[int]) -> Column:
    """Rows (at, window): hashes of all ``WINDOW`` consecutive template words, and of all
    runs of plain words of the lengths ``short``."""
    def templates(own: Column, typed: Column) -> Column:
        def window(i: Column) -> Column:
            typed_words = [F.get(typed, i + j) for j in range(WINDOW)]
            only_slots = reduce(and_, (word.isin(*SLOTS) for word in typed_words))
            return F.when(only_slots, F.xxhash64(F.lit(0), *(F.get(own, i + j) for j in range(WINDOW)))).otherwise(F.xxhash64(*typed_words))
        return F.when(F.size(typed) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(typed) - WINDOW), window)).otherwise(
            F.array().cast("array<bigint>"))

    def placed(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.struct(i.alias("at"), h.alias("window")))

    long = let(plain(text), lambda own: let(template(text), lambda typed: templates(own, typed)))
    if not short:
        return F.posexplode(long).alias("at", "window")
    return F.inline(F.concat(placed(long), let(plain(text), lambda own: F.concat(*(placed(window_hashes(own, k)) for k in short)))))


def _judged(place: Column, doc: Column, item: Column) -> Column:
    """``place`` with ``fits`` (whether its slots are consistent) and ``changed``. ``doc``
    and ``item`` have the ``words`` and ``template`` of both texts."""
    def counterpart(i: Column) -> Column:
        """Position in the document of the item's word ``i``, by the nearest window."""
        return i + F.array_min(F.transform(place.hits, lambda h: F.struct(
            F.greatest(h.item_at - i, i - h.item_at - (WINDOW - 1), F.lit(0)), F.abs(h.offset - place.offset),
            h.offset.alias("offset")))).offset

    slots = F.array_distinct(F.filter(F.transform(item.template, lambda t, i: F.when(t.isin(*SLOTS), let(
        counterpart(i), lambda at: F.when(F.get(doc.template, at) == t, F.struct(
            F.get(item.words, i).alias("item"), F.get(doc.words, at).alias("doc")))))), lambda s: s.isNotNull()))
    wording = F.exists(place.hits, lambda h: F.exists(F.slice(item.template, h.item_at + 1, WINDOW), lambda t: ~t.isin(*SLOTS)))
    return let(slots, lambda s: let(F.exists(s, lambda x: x.item != x.doc), lambda changed: F.struct(
        place.coverage.alias("coverage"), place.n_own.alias("n_own"), (-counterpart(F.lit(0))).alias("before"), changed.alias("changed"),
        ((F.size(s) == F.size(F.array_distinct(s.item))) & (wording | ~changed)).alias("fits"))))


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text", min_coverage: float = 0.4) -> DataFrame:
    """One row per document and item found in it: ``coverage`` (share of the item's
    windows), ``first_word`` (position in the document, from 0) and ``changed`` (whether
    slots hold other values than the item's)."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = written(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("item_text"))
                    .where("item_text IS NOT NULL").distinct(), "items")
    n_words = F.size(words(F.col("item_text")))
    short = sorted(r[0] for r in items.select(n_words).where(n_words.between(SHORTEST, WINDOW - 1)).distinct().collect())
    index = written(reduce(DataFrame.union, [
        items.where(n_words >= WINDOW).select("item", windows(F.col("item_text"), [])),
        *(items.where(n_words == k).select("item", windows(F.col("item_text"), [k])) for k in short)])
        .withColumnRenamed("at", "item_at"), "item-windows")
    size = index.groupBy("item").agg(F.count("*").alias("n_windows"))

    offsets = (texts.select("id", windows(F.col("text"), short)).join(index, "window").groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("offset"))
               .agg(F.collect_set("item_at").alias("own")))
    near = Window.partitionBy("id", "item").orderBy("offset").rangeBetween(-SHIFT, SHIFT)
    hits = F.transform("own", lambda i: F.struct(i.alias("item_at"), F.col("offset").alias("offset")))
    # a window of either text counts once
    n_found = F.least(F.size(F.array_distinct("hits.item_at")),
                      F.size(F.array_distinct(F.transform("hits", lambda h: h.item_at + h.offset))))
    places = (offsets.withColumn("hits", F.flatten(F.collect_list(hits).over(near))).withColumn("n_found", n_found)
              .join(size, "item").where(F.col("n_found") >= min_coverage * F.col("n_windows"))
              .select("id", "item", F.struct((F.col("n_found") / F.col("n_windows")).alias("coverage"), F.size("own").alias("n_own"),
                                             "offset", "hits").alias("place")))
    found = written(places.groupBy("id", "item").agg(F.collect_list("place").alias("places")), "leaks")

    def both(text: str) -> Column:
        return F.struct(words(F.col(text)).alias("words"), template(F.col(text)).alias("template"))

    judged = let(both("text"), lambda doc: let(both("item_text"), lambda item: F.transform(
        "places", lambda place: _judged(place, doc, item))))
    return (texts.join(found, "id").join(items, "item")
            .select("id", "item", F.array_max(F.filter(judged, lambda p: p.fits)).alias("best")).where("best IS NOT NULL")
            .groupBy("id", "item").agg(F.max("best").alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.coverage",
                    (-F.col("best.before")).alias("first_word"), "best.changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found."""
    found = written(leaks(docs, benchmark, id_col, **options).select(F.col(id_col).alias("_leak")).distinct(), "leak-ids")
    return docs.join(few_ids(found), docs[id_col] == found["_leak"], "left_anti")
