"""Explicit schemas of the input tables and of the stage hand-over files.

Reading with a declared schema avoids a sampling pass over the data and keeps the
column types stable from run to run, whatever the file format.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOTEL_REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("hotel_id", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TRAVELER_PROFILES = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Monthly sentiment per hotel, aspect and month: output of the review stage and
# input of the drift and recommendation stages.
ASPECT_MONTHLY = T.StructType([
    T.StructField("hotel_id", T.StringType()),
    T.StructField("aspect", T.StringType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("avg_sentiment_score", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
])

LABELLED_SENTENCES = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotator", T.StringType()),
])

PERFORMANCE_SUMMARY = T.StructType([
    T.StructField("hotel_id", T.StringType()),
    T.StructField("aspect", T.StringType()),
    T.StructField("trend_direction", T.StringType()),
    T.StructField("trend_slope", T.DoubleType()),
    T.StructField("flagged_season", T.StringType()),
    T.StructField("deviation_magnitude", T.DoubleType()),
])

RECOMMENDED_HOTEL = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("hotel_id", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("relevance_score", T.DoubleType()),
    T.StructField("evidence", T.StringType()),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("archetype", T.StringType()),
    T.StructField("desired_dims", T.ArrayType(T.StringType())),
    T.StructField("top_hotels", T.ArrayType(RECOMMENDED_HOTEL)),
])

TABLE_SCHEMAS = {
    "hotel_reviews": HOTEL_REVIEWS,
    "traveler_profiles": TRAVELER_PROFILES,
    "aspect_monthly_feed": ASPECT_MONTHLY,
    "labelled_sentences": LABELLED_SENTENCES,
}
