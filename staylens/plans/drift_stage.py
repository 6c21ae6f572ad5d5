"""Queries of the drift stage: monthly feed to trends, seasonal anomalies and the
per-pair performance summary, plus the reports read from them. Reports with a
``summary_path`` read the summary that a stage job stored there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.config import DEFAULT_SETTINGS
from staylens.operators import curation, drift, stats
from staylens.sources import tables
from staylens.sources.scratch import written

PAIR = ["hotel_id", "aspect"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.distinct_feed(tables.monthly_feed(spark, data_dir))


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.dated_feed(_feed(spark, data_dir))


def feed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed rows with a valid month, with month_start and season."""
    return _dated(spark, data_dir)


def undated_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed rows the drift stage cannot place in time, per aspect."""
    return (drift.undated_feed(_feed(spark, data_dir)).groupBy("aspect")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("review_count").alias("reviews")))


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-weighted linear trend and direction per hotel and aspect."""
    return drift.sentiment_trend(_dated(spark, data_dir))


def season_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean monthly sentiment per hotel, aspect and season."""
    return drift.season_average(_dated(spark, data_dir))


def seasonal_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out check of each season against the pair's other seasons."""
    return drift.seasonal_deviation(drift.season_average(_dated(spark, data_dir)))


def most_anomalous_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair with an anomalous season, the one deviating most."""
    return drift.most_anomalous_season(seasonal_deviation(spark, data_dir))


def summary_of_feed(feed: DataFrame) -> DataFrame:
    """Drift summary of a raw monthly table (exact repeats removed first)."""
    return drift.drift_summary(curation.distinct_feed(feed))


def _summary(spark: SparkSession, data_dir: str, summary_path: str | None) -> DataFrame:
    """The stored summary at ``summary_path``, or one computed from the monthly table."""
    if summary_path is not None:
        return tables.read_summary_csv(spark, summary_path)
    return summary_of_feed(tables.monthly_feed(spark, data_dir))


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per hotel and aspect, ordered by hotel_id, aspect."""
    return summary_of_feed(tables.monthly_feed(spark, data_dir)).orderBy(*PAIR)


def trend_direction_counts(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Pairs per trend direction, most frequent first."""
    summary = _summary(spark, data_dir, summary_path)
    return (summary.groupBy("trend_direction").agg(F.count(F.lit(1)).alias("pairs"))
            .orderBy(F.desc("pairs"), F.asc("trend_direction")))


def anomaly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged seasons, all seasons, pairs with a flag and pairs in the trend.

    Per-pair counts of the seasonal check are joined to the trend on the pair (both
    come from the same partitioning), then summed in one global aggregation.
    """
    dated = _dated(spark, data_dir)
    per_pair = (drift.seasonal_deviation(drift.season_average(dated)).groupBy(*PAIR)
                .agg(F.count(F.lit(1)).alias("seasons"),
                     F.sum(F.col("is_anomalous_season").cast("long")).alias("flagged")))
    trend = drift.sentiment_trend(dated).select(*PAIR)
    joined = trend.join(per_pair, PAIR, "full")
    return (joined.agg(F.coalesce(F.sum("flagged"), F.lit(0)).cast("long").alias("flagged_seasons"),
                       F.coalesce(F.sum("seasons"), F.lit(0)).cast("long").alias("seasons"),
                       F.count_if(F.col("flagged") > 0).alias("flagged_pairs"),
                       F.count(F.lit(1)).alias("trend_pairs"))
            .withColumn("flagged_share", F.try_divide(F.col("flagged_pairs").cast("double"),
                                                      F.col("trend_pairs").cast("double"))))


def steepest_declines(spark: SparkSession, data_dir: str, n: int = 10, summary_path: str | None = None) -> DataFrame:
    """The ``n`` pairs with the lowest slope (a global top-k: each task keeps its
    best n before the final merge)."""
    summary = _summary(spark, data_dir, summary_path)
    top = summary.orderBy("trend_slope", "hotel_id", "aspect").limit(n)
    order = Window.orderBy("trend_slope", "hotel_id", "aspect")
    # the window runs over at most n rows
    return top.select(F.row_number().over(order).alias("rank"), *PAIR, "trend_slope", "trend_direction",
                      "flagged_season")


def plot_target_of(summary: DataFrame) -> DataFrame:
    """The pair to chart: lowest slope among declining pairs, else lowest overall."""
    return (summary.orderBy((F.col("trend_direction") != F.lit("declining")), "trend_slope", "hotel_id", "aspect")
            .limit(1).select(*PAIR, "trend_slope", "trend_direction"))


def plot_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return plot_target_of(summary_of_feed(tables.monthly_feed(spark, data_dir)))


def plot_series(spark: SparkSession, data_dir: str, hotel_id: str | None = None,
                aspect: str | None = None) -> DataFrame:
    """Monthly points of one pair (default: the plot target) with marker sizes."""
    dated = _dated(spark, data_dir)
    if hotel_id is None or aspect is None:
        target = plot_target_of(drift.drift_summary(curation.distinct_feed(tables.monthly_feed(spark, data_dir))))
    else:
        target = spark.createDataFrame([(hotel_id, aspect)], "hotel_id string, aspect string")
    return drift.plot_series(dated, target, DEFAULT_SETTINGS).orderBy("month_start")


def flagged_pairs(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Share of summary pairs with a flagged season."""
    summary = _summary(spark, data_dir, summary_path)
    return (summary.agg(F.count("flagged_season").alias("flagged"), F.count(F.lit(1)).alias("total"))
            .withColumn("share", F.try_divide(F.col("flagged").cast("double"), F.col("total").cast("double"))))


def season_profile_by_aspect(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """How often each season is the flagged one, per aspect ('none' when none)."""
    summary = _summary(spark, data_dir, summary_path)
    return (summary.groupBy("aspect", F.coalesce("flagged_season", F.lit("none")).alias("flagged_season"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of the
    monthly scores over distinct feed rows."""
    feed = written(_feed(spark, data_dir).select("avg_sentiment_score"), "scores")  # read once for each quartile
    q = stats.exact_percentiles(feed, "avg_sentiment_score", [0.25, 0.5, 0.75])
    s = F.col("avg_sentiment_score")
    return feed.agg(F.count(s).alias("count"), F.avg(s).alias("mean"), F.stddev_samp(s).alias("std"),
                    F.min(s).alias("min"),
                    F.lit(q[0]).cast("double").alias("p25"), F.lit(q[1]).cast("double").alias("p50"),
                    F.lit(q[2]).cast("double").alias("p75"),
                    F.max(s).alias("max"))


def score_sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed rows with positive, negative and zero monthly averages."""
    s = F.col("avg_sentiment_score")
    return _feed(spark, data_dir).agg(F.count_if(s > 0).alias("positive"), F.count_if(s < 0).alias("negative"),
                                      F.count_if(s == 0).alias("zero"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per aspect (sketch with rank error below 0.01 %)."""
    q = F.percentile_approx("avg_sentiment_score", [0.25, 0.5, 0.75], 10000)
    return (_feed(spark, data_dir).groupBy("aspect")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("aspect", "rows", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def declining_pairs_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declining pairs with their dated months, first and latest month and the
    latest month's score and reviews."""
    feed = _feed(spark, data_dir)
    dated = drift.dated_feed(feed)
    summary = drift.drift_summary(feed)
    span = dated.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("months"), F.min("year_month").alias("first_month"),
        F.max_by(F.struct("year_month", "avg_sentiment_score", "review_count"), "month_start").alias("_last"))
    return (summary.filter(F.col("trend_direction") == "declining").join(span, PAIR)
            .select(*PAIR, "trend_slope", "months", "first_month", F.col("_last.year_month").alias("last_month"),
                    F.col("_last.avg_sentiment_score").alias("last_score"),
                    F.col("_last.review_count").alias("last_reviews")))
