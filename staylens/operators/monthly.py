"""Monthly aspect sentiment: the hand-over table of the review stage.

The plan reads the review text once and shuffles only pre-aggregated keys:

1. every aspect-sentence row yields two keys under its (hotel, aspect, month):
   ('s', sentence) and ('r', review_id); one aggregation counts rows per key
   (map-side partial aggregation collapses repeated templates and the busiest
   hotel before the shuffle);
2. the distinct sentences of that table are scored once by the scorer;
3. the table is left-joined to the scores and reduced per (hotel, aspect, month):
   mean signed score over sentence rows, number of distinct reviews.

The key table feeds two branches (scoring and the join), so it is materialised
once by ``reuse``, by default as a table under the
checkpoint folder. Without that, each branch would rerun the
text pipeline. After step 1 a sentence occurs at most once per (hotel, aspect,
month), so even a template found in a large share of all reviews has a bounded
number of rows in the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens import config
from staylens.functions import text as tx
from staylens.operators.scoring import aspects_and_score, lexicon_scorer, signed_score
from staylens.session import optional_checkpoint_dir
from staylens.sources.scratch import written

MONTH_KEY = ["hotel_id", "aspect", "year_month"]

# What one review version adds to the monthly table (see ``review_contributions``).
CONTRIBUTIONS = T.ArrayType(T.StructType([
    T.StructField("aspect", T.StringType()), T.StructField("year_month", T.StringType()),
    T.StructField("score_sum", T.DoubleType()), T.StructField("rows", T.LongType())]))
SENTENCE, REVIEW = "s", "r"


def month_keys(tagged: DataFrame, key: list[str] = MONTH_KEY) -> DataFrame:
    """(hotel_id, aspect, year_month, kind, key, rows): sentence-row counts per
    sentence and per review, in one aggregation."""
    keys = F.explode(F.array(
        F.struct(F.lit(SENTENCE).alias("kind"), F.col("sentence").alias("key")),
        F.struct(F.lit(REVIEW).alias("kind"), F.col("review_id").alias("key"))))
    return (tagged.select(*key, keys.alias("k"))
            .groupBy(*key, F.col("k.kind").alias("kind"), F.col("k.key").alias("key"))
            .agg(F.count(F.lit(1)).alias("rows")))


def sentence_counts(keys: DataFrame) -> DataFrame:
    """(hotel_id, aspect, year_month, sentence, rows) of the key table."""
    return keys.filter(F.col("kind") == SENTENCE).select(*MONTH_KEY, F.col("key").alias("sentence"), "rows")


def sentence_frequencies(keys: DataFrame) -> DataFrame:
    """Distinct sentences with their number of aspect-sentence rows. Review keys
    fall into one extra group with the empty text, which no sentence equals (split
    never yields an empty sentence) and which joins nothing below."""
    text = F.when(F.col("kind") == F.lit(SENTENCE), F.col("key")).otherwise(F.lit(""))
    return keys.groupBy(text.alias("sentence")).agg(F.sum("rows").alias("rows"))


def stored_keys(keys: DataFrame) -> DataFrame:
    """Write the key table, which two branches read, under the checkpoint folder; a
    session without one computes it twice. Nothing stays cached between calls."""
    return written(keys, "month-keys") if optional_checkpoint_dir(keys.sparkSession) else keys


def monthly_sentiment(tagged: DataFrame, scorer=lexicon_scorer,
                      reuse: Callable[[DataFrame], DataFrame] = stored_keys, runs: str | None = None) -> DataFrame:
    """Per (hotel_id, aspect, year_month): mean signed sentence score over
    aspect-sentence rows and the number of distinct reviews.

    ``runs`` names an array column with the runs that a review counts in. It gives the
    tables of all runs at once, told apart by the column ``run``. What several runs share
    is counted, written and scored once."""
    key = [runs, *MONTH_KEY] if runs else MONTH_KEY
    return sentiment_of_keys(reuse(month_keys(tagged, key)), scorer, runs)


def sentiment_of_keys(keys: DataFrame, scorer=lexicon_scorer, runs: str | None = None) -> DataFrame:
    """``monthly_sentiment`` from its key table; rows without a hotel don't count."""
    keys = keys.filter(F.col("hotel_id").isNotNull())
    scored = scorer(sentence_frequencies(keys).select("sentence"))
    signed = scored.select(F.col("sentence"), signed_score(F.col("label"), F.col("confidence")).alias("score"))
    joined = keys.join(signed, (keys["kind"] == F.lit(SENTENCE)) & (keys["key"] == signed["sentence"]), "left")
    if runs:
        joined = joined.withColumn("run", F.explode(runs))
    is_sentence = F.col("kind") == F.lit(SENTENCE)
    return (joined.groupBy(*(["run"] if runs else []), *MONTH_KEY)
            .agg((F.sum(F.when(is_sentence, F.col("rows") * F.col("score")))
                  / F.sum(F.when(is_sentence, F.col("rows")))).alias("avg_sentiment_score"),
                 F.count_if(F.col("kind") == F.lit(REVIEW)).alias("review_count")))


def scored_sentences(cleaned: Column | None = None) -> Column:
    """The sentences of a review row as (aspects, signed score) structs, scored in place by
    the word-count scorer. They are taken from the ``cleaned`` text, or from the raw one."""
    if cleaned is None:
        cleaned = tx.clean_text(F.col("review_text"))
    return F.transform(tx.split_sentences(cleaned), lambda s: aspects_and_score(s))


def review_contributions(sentences: Column) -> Column:
    """What one review version adds to the monthly table, from its ``sentences``
    (``scored_sentences``, computed in an earlier projection so the text is split
    and scored once) and its hotel_id and review_date: array of (aspect,
    year_month, score_sum, rows) for every aspect its sentences mention; empty
    without a hotel.

    Summing these over the current version of every review and dividing score_sum
    by rows gives the monthly table; each entry is one review for the review count.
    All native expressions over the row's own sentence array: no shuffle, no join.
    """
    year_month = tx.calendar_columns(tx.parse_stay_date(F.col("review_date")))["year_month"]

    def per_aspect(aspect):
        hits = F.filter(sentences, lambda x: F.array_contains(x["aspects"], F.lit(aspect)))
        # one pass for sum and count, which would otherwise filter the sentences twice
        none = F.struct(F.lit(0.0).alias("score_sum"), F.lit(0).cast("long").alias("rows"))
        total = F.aggregate(hits, none, lambda acc, x: F.struct((acc["score_sum"] + x["score"]).alias("score_sum"),
                                                                (acc["rows"] + 1).alias("rows")))
        return F.struct(F.lit(aspect).alias("aspect"), total.alias("total"))

    found = F.transform(F.filter(F.array(*[per_aspect(a) for a in config.ASPECTS]), lambda c: c["total"]["rows"] > 0),
                        lambda c: F.struct(c["aspect"].alias("aspect"), year_month.alias("year_month"),
                                           c["total"]["score_sum"].alias("score_sum"), c["total"]["rows"].alias("rows")))
    return F.when(F.col("hotel_id").isNotNull(), found).otherwise(F.array().cast(CONTRIBUTIONS))
