"""Cross-stage reports: dashboards and headline counts over the three products.

Headline rows combine several inputs. Instead of joining one-row aggregates, the
inputs are reduced to narrow tagged rows, unioned and aggregated once, so each
input is scanned once and nothing is paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import curation, drift, recommend as rc
from staylens.sources import tables

PAIR = ["hotel_id", "aspect"]


def hotel_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and aspect: overall score, evidence volume, trend and flagged season
    (trend columns null when the pair has no dated month)."""
    feed = curation.distinct_feed(tables.monthly_feed(spark, data_dir))
    scores = rc.hotel_aspect_scores(feed)
    summary = drift.drift_summary(feed)
    return scores.join(summary, PAIR, "left").select(
        *PAIR, "overall_aspect_score", "total_reviews", "trend_direction", "trend_slope", "flagged_season",
        "deviation_magnitude")


def _count_where(col: str, value: str) -> F.Column:
    return F.count_if(F.col(col) == F.lit(value))


def stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-page run report: monthly rows and their signs, summary rows per direction,
    flagged pairs and current profiles."""
    feed = curation.distinct_feed(tables.monthly_feed(spark, data_dir))
    summary = drift.drift_summary(feed)
    profiles = curation.current_profiles(tables.profiles(spark, data_dir))
    parts = (feed.select(F.lit("feed").alias("src"), F.col("avg_sentiment_score").alias("score"))
             .unionByName(summary.select(F.lit("summary").alias("src"), "trend_direction", "flagged_season"),
                          allowMissingColumns=True)
             .unionByName(profiles.select(F.lit("profile").alias("src")), allowMissingColumns=True))
    return parts.agg(
        _count_where("src", "feed").alias("monthly_rows"),
        F.count_if((F.col("src") == "feed") & (F.col("score") > 0)).alias("positive_rows"),
        F.count_if((F.col("src") == "feed") & (F.col("score") < 0)).alias("negative_rows"),
        _count_where("src", "summary").alias("summary_rows"),
        _count_where("trend_direction", "improving").alias("improving"),
        _count_where("trend_direction", "stable").alias("stable"),
        _count_where("trend_direction", "declining").alias("declining"),
        F.count("flagged_season").alias("flagged"),
        _count_where("src", "profile").alias("profiles"))


def entity_counts(spark: SparkSession, data_dir: str, first: int = 5) -> DataFrame:
    """Current reviews and their hotels, distinct feed rows and hotels, current
    profiles and the ``first`` smallest profile ids."""
    reviews = curation.current_reviews(tables.reviews(spark, data_dir), ["hotel_id"])
    feed = curation.distinct_feed(tables.monthly_feed(spark, data_dir))
    profiles = curation.current_profiles(tables.profiles(spark, data_dir))
    smallest = profiles.select("profile_id").orderBy("profile_id").limit(first)
    parts = (reviews.select(F.lit("review").alias("src"), "hotel_id")
             .unionByName(feed.select(F.lit("feed").alias("src"), "hotel_id"))
             .unionByName(profiles.select(F.lit("profile").alias("src")), allowMissingColumns=True)
             .unionByName(smallest.select(F.lit("first").alias("src"), "profile_id"), allowMissingColumns=True))
    return parts.agg(
        _count_where("src", "review").alias("reviews"),
        F.count_distinct(F.when(F.col("src") == "review", F.col("hotel_id"))).alias("review_hotels"),
        _count_where("src", "feed").alias("feed_rows"),
        F.count_distinct(F.when(F.col("src") == "feed", F.col("hotel_id"))).alias("feed_hotels"),
        _count_where("src", "profile").alias("profiles"),
        # at most ``first`` ids reach this list
        F.array_sort(F.collect_list(F.when(F.col("src") == "first", F.col("profile_id")))).alias("first_profiles"))
