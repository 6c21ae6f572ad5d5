"""Review stage: from raw reviews to aspect-tagged sentences.

clean -> date -> split into sentences -> tag aspects. All steps are projections and
one ``posexplode``/``explode`` generator, i.e. narrow transformations that run in the
same stage as the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import text as tx
from staylens.operators.curation import current_reviews


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Current reviews with ``cleaned_review_text``."""
    return (current_reviews(reviews)
            .select("review_id", "hotel_id", "hotel_name", "rating", "review_text",
                    tx.clean_text(F.col("review_text")).alias("cleaned_review_text")))


def with_calendar(df: DataFrame, date_col: str = "review_date") -> DataFrame:
    """Add stay_date, year, month, quarter, season and year_month."""
    stay = tx.parse_stay_date(F.col(date_col))
    cal = tx.calendar_columns(F.col("stay_date"))
    return df.withColumn("stay_date", stay).withColumns(cal)


def review_calendar(reviews: DataFrame) -> DataFrame:
    """Parsed stay date of every current review."""
    return (with_calendar(current_reviews(reviews, ["review_date"]).select("review_id", "review_date"))
            .select("review_id", "stay_date", "year", "month", "quarter", "season", "year_month"))


def prepared_reviews(reviews: DataFrame, drop_null_hotel: bool = False) -> DataFrame:
    """Current reviews with cleaned text and year_month: the input of sentence
    splitting."""
    return prepared(current_reviews(reviews), drop_null_hotel)


def prepared(current: DataFrame, drop_null_hotel: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """``prepared_reviews`` of reviews that are already current. The columns ``keep`` stay
    with every sentence and aspect that is found in the review."""
    if drop_null_hotel:
        current = current.filter(F.col("hotel_id").isNotNull())
    return (current.select("review_id", "hotel_id", *keep,
                       tx.clean_text(F.col("review_text")).alias("cleaned_review_text"),
                       tx.calendar_columns(tx.parse_stay_date(F.col("review_date")))["year_month"]
                       .alias("year_month")))


def sentences(prepared: DataFrame) -> DataFrame:
    """One row per (review_id, position) sentence of the cleaned text, position 1..."""
    kept = [c for c in prepared.columns if c not in ("review_id", "hotel_id", "year_month", "cleaned_review_text")]
    return (prepared
            .select("review_id", "hotel_id", "year_month", *kept,
                    F.posexplode(tx.split_sentences(F.col("cleaned_review_text"))).alias("pos", "sentence"))
            .select("review_id", "hotel_id", (F.col("pos") + 1).cast("int").alias("position"),
                    "year_month", "sentence", *kept))


def tag_aspects(sents: DataFrame, keep_general: bool = False) -> DataFrame:
    """One row per (review_id, position, aspect). Sentences without an aspect are
    dropped, or kept once under 'general' when ``keep_general``."""
    kept = [c for c in sents.columns if c not in ("review_id", "hotel_id", "position", "year_month", "sentence")]
    return (sents
            .select("review_id", "hotel_id", "position", "year_month", "sentence", *kept,
                    F.explode(tx.aspect_tags(F.col("sentence"), keep_general)).alias("aspect"))
            .select("review_id", "hotel_id", "position", "aspect", "year_month", "sentence", *kept))


def aspect_sentences(reviews: DataFrame, keep_general: bool = False,
                     drop_null_hotel: bool = False) -> DataFrame:
    return tag_aspects(sentences(prepared_reviews(reviews, drop_null_hotel)), keep_general)
