"""Find personal data, and the terms that would give it away once it is masked.

Patterns find e-mail addresses, IP addresses, card and phone numbers; these are the
protected entities. A term in an entity's text is disclosive when corpus counts show that
it carries most of the entity's information: with p() as shares of all different texts,
the pointwise mutual information log(p(e, t) / (p(e) p(t))) reaches ``min_disclosure`` of
-log p(e), the information in the entity itself. A term counts only when it accompanies
the entity in at least ``min_contexts`` different texts and as many different
surroundings, so copies of one text, whole or in part, prove nothing. Disclosive terms are marked in the documents that name their entity;
``masked`` generalises every span to its kind.

The patterns use possessive repetition and look back to the start of a run. That
changes no match but keeps the time in proportion to the text, however long a run is.

Defined results: a null text counts as empty and has no spans; repeated rows are marked
alike; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.columns import let
from staylens.sources.scratch import written

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # runs of at least 16 digits; shorter ones can't be a card
    "card": r"(?:(?<![0-9])(?<![0-9][\x20-])|\G)(?=(?:[0-9][\x20-]?){15}[0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "phone": "+"}  # a text without this character has no match
CONTEXT_CHARS = 80
BLOCK, PIECE = 256, 4096
SPAN = "array<struct<start:int,end:int,value:string>>"


def _sums_before(widths: Column) -> Column:
    """For each element the sum of all before it. An array grows by copying, so sums are
    taken within blocks of ``BLOCK`` elements, and then over the blocks."""
    def scan(values: Column, first: Column) -> Column:
        start = F.struct(first.cast("int").alias("at"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(values, start, lambda done, width: F.struct(
            (done.at + width).alias("at"), F.concat(done.sums, F.array(done.at)).alias("sums"))).sums

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(widths) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(widths, b * BLOCK + 1, BLOCK))
    return let(blocks, lambda parts: let(
        scan(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, width: total + width)), F.lit(0)),
        lambda firsts: F.flatten(F.transform(parts, lambda part, b: scan(part, F.get(firsts, b))))))


def _matches(text: Column, pattern: Column) -> Column:
    """Leftmost non-overlapping matches with character positions, end exclusive."""
    def place(found: Column, between: Column) -> Column:
        def gap(i: Column) -> Column:
            return F.length(F.get(between, i))
        before = _sums_before(F.transform(found, lambda v, i: gap(i) + F.length(v)))
        return let(before, lambda ends: F.transform(found, lambda v, i: F.struct(
            (F.get(ends, i) + gap(i)).alias("start"), (F.get(ends, i) + gap(i) + F.length(v)).alias("end"), v.alias("value"))))
    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(
        F.size(found) == 0, F.array().cast(SPAN)).otherwise(let(F.split(text, pattern), lambda between: place(found, between))))


def _pieces(text: Column) -> Column:
    """``text`` in pieces of ``PIECE`` characters. Cutting many parts out of them costs less
    than out of a long text, which is read from its start each time."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def _cut(pieces: Column, first: Column, end: Column) -> Column:
    """Characters ``first`` to ``end`` (exclusive) of the text in ``pieces``."""
    skipped = F.floor(first / PIECE).cast("int")
    near = F.array_join(F.slice(pieces, skipped + 1, F.floor(end / PIECE).cast("int") - skipped + 1), "")
    return F.substring(near, first - skipped * PIECE + 1, F.greatest(end - first, F.lit(0)))


def _luhn(digits: Column) -> Column:
    def worth(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = F.translate(value, " -", "")
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(8, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Array of (kind, start, end, value), by kind as in ``KINDS``, then by start."""
    text = F.coalesce(text, F.lit(""))

    def of(kind: str) -> Column:
        found = F.filter(_matches(text, F.lit(PATTERNS[kind])), lambda m: _valid(kind, m.value))
        if kind in NEEDED:
            found = F.when(F.contains(text, F.lit(NEEDED[kind])), found).otherwise(F.array().cast(SPAN))
        return F.transform(found, lambda m: F.struct(
            F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end"), m.value.alias("value")))
    return F.concat(*map(of, KINDS))


def _terms(text: Column) -> Column:
    """Different lower-case words of at least three letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?<![\p{L}\p{N}])\p{L}{3,}+(?!\p{N})"), F.lit(0)))


def _outside(pieces: Column, spans: Column, length: Column) -> Column:
    """The text in ``pieces`` without its spans."""
    def kept(ordered: Column) -> Column:
        def end(i: Column) -> Column:
            return F.coalesce(F.get(ordered, i).end, F.lit(0))
        return F.concat_ws(" ", F.transform(ordered, lambda s, i: _cut(pieces, end(i - 1), s.start)),
                           _cut(pieces, end(F.size(ordered) - 1), length))
    return let(F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end")))), kept)


def disclosive_terms(texts: DataFrame, naming: DataFrame, min_contexts: int = 3, min_disclosure: float = 0.5) -> DataFrame:
    """``texts`` has every document's ``text``; ``naming`` the ``text_key`` of those that
    name entities, their ``terms`` and ``mentions`` (value, context). Returns (value, term)
    pairs: the entity and a term that gives it away."""
    naming = written(naming.select("text_key", "terms", "mentions").distinct(), "naming")
    # an entity with fewer texts or surroundings has no term with enough of them
    entities = written(naming.select("text_key", F.inline("mentions")).groupBy("value")
                       .agg(F.count_distinct("text_key").alias("n_entity"), F.count_distinct("context").alias("n_contexts"))
                       .where((F.col("n_entity") >= min_contexts) & (F.col("n_contexts") >= min_contexts)), "entities")
    joint = written(naming.select("terms", F.explode(F.array_distinct("mentions.value")).alias("value")).join(entities, "value")
                    .select("value", "n_entity", F.explode("terms").alias("term")).groupBy("value", "n_entity", "term")
                    .agg(F.count("*").alias("n_joint")).where(F.col("n_joint") >= min_contexts), "joint-terms")
    different = texts.select(F.xxhash64("text").alias("text_key"), _terms(F.col("text")).alias("terms")).distinct()
    frequency = (different.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
                 .join(joint.select("term").distinct(), "term"))
    total = texts.select(F.xxhash64("text")).distinct().count()
    information = F.log(F.lit(float(max(total, 2))) / F.col("n_entity"))
    shared = F.log(F.col("n_joint") * F.lit(float(max(total, 2))) / (F.col("n_entity") * F.greatest("n_term", "n_joint")))
    telling = written(joint.join(frequency, "term").where((information > 0) & (shared >= min_disclosure * information))
                      .groupBy("value").agg(F.collect_list("term").alias("telling")), "telling-terms")
    return (naming.select("terms", F.inline("mentions")).join(telling, "value")
            .select("value", "context", F.explode(F.array_intersect("terms", "telling")).alias("term"))
            .groupBy("value", "term").agg(F.count_distinct("context").alias("n_contexts"))
            .where(F.col("n_contexts") >= min_contexts).select("value", "term"))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_contexts: int = 3,
               min_disclosure: float = 0.5) -> DataFrame:
    """Every row's id and its ``spans`` (kind, start, end): personal data by kind, then
    disclosive terms that lie outside it."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def mention(pieces: Column, span: Column) -> Column:
        """Digest of the surroundings, 16 characters, and the value. Distinct texts are found
        by hash, distinct structs by comparing all with all."""
        around = F.concat_ws(" ", _cut(pieces, F.greatest(span.start - CONTEXT_CHARS, F.lit(0)), span.start),
                             _cut(pieces, span.end, span.end + CONTEXT_CHARS))
        return F.concat(F.lpad(F.hex(F.xxhash64(around)), 16, "0"), span.value)

    def mentions(pieces: Column) -> Column:
        return F.transform(F.array_distinct(F.transform("spans", lambda s: mention(pieces, s))), lambda m: F.struct(
            F.substring(m, 17, F.length(m)).alias("value"), F.substring(m, 1, 16).alias("context")))

    named = F.when(F.size("spans") > 0, let(_pieces(F.col("text")), lambda pieces: F.struct(
        _terms(_outside(pieces, F.col("spans"), F.length("text"))).alias("terms"), mentions(pieces).alias("mentions"))))
    found = written(
        texts.select("id", "text", base_spans(F.col("text")).alias("spans"))
        .select("id", "spans", F.when(F.size("spans") > 0, F.xxhash64("text")).alias("text_key"), named.alias("named"))
        .select("id", "spans", "text_key", "named.terms", "named.mentions"), "spans")
    naming = found.where("text_key IS NOT NULL")
    telling = written(naming.select("id", "text_key", F.explode(F.array_distinct("mentions.value")).alias("value"))
                      .join(disclosive_terms(texts, naming, min_contexts, min_disclosure), "value")
                      .groupBy("id", "text_key").agg(F.collect_set("term").alias("terms")), "telling")

    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    marked = (texts.withColumn("text_key", F.xxhash64("text")).join(telling, ["id", "text_key"])
              .dropDuplicates(["id", "text_key"])
              .select("id", "text_key", _matches(F.col("text"), pattern).alias("more")))
    span = "array<struct<kind:string,start:int,end:int>>"
    base = F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    more = F.transform(F.filter("more", lambda m: ~F.exists("spans", lambda s: (s.start < m.end) & (m.start < s.end))),
                       lambda m: F.struct(F.lit(TERM).alias("kind"), m.start.alias("start"), m.end.alias("end")))
    return found.select("id", "text_key", "spans").join(marked, ["id", "text_key"], "left").select(
        F.col("id").alias(id_col), F.concat(base, F.coalesce(more, F.array().cast(span))).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans
    the first one stands for all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(ordered, begin, lambda d, s: F.when(s.start < d.at, F.struct(
        F.greatest(d.at, s.end).alias("at"), d.out.alias("out"))).otherwise(F.struct(
            s.end.alias("at"), F.concat(d.out, F.substring(text, d.at + 1, s.start - d.at), F.lit("["), s.kind, F.lit("]")).alias("out"))))
    return F.when(text.isNotNull(), let(done, lambda d: F.concat(d.out, F.substring(text, d.at + 1, F.length(text)))))
