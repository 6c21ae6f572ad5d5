"""Drift stage: weighted trend and seasonal anomalies per hotel and aspect.

Input is the monthly table after ``distinct_feed`` (hash-partitioned on hotel_id).
Every window and aggregation below is keyed by (hotel_id, aspect[, season]), which
that partitioning already satisfies, so the stage needs no further shuffle. A pair
has at most one row per calendar month and a season list has at most four entries,
so the per-pair arrays below are small by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.config import DEFAULT_SETTINGS, Settings
from staylens.functions.text import month_start, season_of_month

PAIR = ["hotel_id", "aspect"]


def dated_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with a valid 'YYYY-MM' month: adds month_start and season."""
    ms = month_start(F.col("year_month"))
    return (feed.withColumn("month_start", ms).filter(F.col("month_start").isNotNull())
                .select("hotel_id", "aspect", "year_month", "month_start",
                        season_of_month(F.month("month_start")).alias("season"),
                        "avg_sentiment_score", "review_count"))


def undated_feed(feed: DataFrame) -> DataFrame:
    """Feed rows whose month cannot be placed in time ('Unknown' or malformed)."""
    return feed.filter(month_start(F.col("year_month")).isNull())


def direction(slope: Column, threshold: float) -> Column:
    return (F.when(slope > F.lit(threshold), F.lit("improving"))
             .when(slope < F.lit(-threshold), F.lit("declining"))
             .otherwise(F.lit("stable")))


TIE = 1e-12


def sentiment_trend(dated: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Weighted least-squares slope of monthly score over calendar months per pair.

    x = months since the pair's first month (gaps keep their distance), weight =
    review_count. slope = sum w(x-xm)(y-ym) / sum w(x-xm)^2 with weighted means xm, ym
    (centred form, stable for long series); 0.0 for one month or a zero denominator.
    """
    pair = Window.partitionBy(*PAIR)
    idx = F.year("month_start") * 12 + F.month("month_start")
    w = F.col("review_count").cast("double")
    centred = (dated
               .withColumn("x", (idx - F.min(idx).over(pair)).cast("double"))
               .withColumn("w", w)
               .withColumn("sw", F.sum("w").over(pair))
               .withColumn("xm", F.try_divide(F.sum(F.col("w") * F.col("x")).over(pair), "sw"))
               .withColumn("ym", F.try_divide(F.sum(F.col("w") * F.col("avg_sentiment_score")).over(pair), "sw")))
    dx = F.col("x") - F.col("xm")
    sums = centred.groupBy(*PAIR).agg(
        F.sum(F.col("w") * dx * (F.col("avg_sentiment_score") - F.col("ym"))).alias("num"),
        F.sum(F.col("w") * dx * dx).alias("den"),
        F.count(F.lit(1)).alias("months"))
    slope = (F.when((F.col("months") < 2) | F.col("den").isNull() | (F.col("den") == 0), F.lit(0.0))
              .otherwise(F.col("num") / F.col("den")))
    return (sums.select(*PAIR, slope.alias("trend_slope"))
                .withColumn("trend_direction", direction(F.col("trend_slope"), settings.slope_threshold)))


def season_average(dated: DataFrame) -> DataFrame:
    """Plain (unweighted) mean of the monthly scores per pair and season."""
    return (dated.groupBy(*PAIR, "season")
                 .agg(F.avg("avg_sentiment_score").alias("season_avg_score"),
                      F.count(F.lit(1)).alias("months")))


def seasonal_deviation(season_avg: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Leave-one-out check of each season against the pair's other seasons.

    m, s = mean and sample standard deviation of the other seasons' averages (in
    season-name order). deviation = |score - m| when there is another season, else 0.
    Anomalous iff at least two others, s > std_floor and deviation > s + margin; the
    floor and margin make exactly equal others never anomalous despite float noise.
    """
    pair = Window.partitionBy(*PAIR)
    seasons = F.array_sort(F.collect_list(F.struct("season", "season_avg_score")).over(pair))
    others = F.filter(F.col("_seasons"), lambda x: x["season"] != F.col("season"))
    k = F.size(F.col("_others"))
    mean = F.aggregate(F.col("_others"), F.lit(0.0), lambda acc, x: acc + x["season_avg_score"]) / k
    sq = F.aggregate(F.col("_others"), F.lit(0.0),
                     lambda acc, x: acc + (x["season_avg_score"] - F.col("_m")) * (x["season_avg_score"] - F.col("_m")))
    out = (season_avg.withColumn("_seasons", seasons)
           .withColumn("_others", others)
           .withColumn("_k", k)
           .withColumn("_m", F.when(F.col("_k") > 0, mean))
           .withColumn("_s", F.when(F.col("_k") > 1, F.sqrt(sq / (F.col("_k") - 1))))
           .withColumn("deviation_magnitude",
                       F.when(F.col("_k") > 0, F.abs(F.col("season_avg_score") - F.col("_m"))).otherwise(F.lit(0.0)))
           .withColumn("is_anomalous_season",
                       (F.col("_k") >= 2) & (F.col("_s") > F.lit(settings.std_floor))
                       & (F.col("deviation_magnitude") > F.col("_s") + F.lit(settings.deviation_margin))))
    return out.select(*PAIR, "season", "season_avg_score",
                      F.coalesce("is_anomalous_season", F.lit(False)).alias("is_anomalous_season"),
                      "deviation_magnitude")


def most_anomalous_season(deviation: DataFrame) -> DataFrame:
    """Per pair with an anomalous season: the one with the largest deviation, ties to
    the alphabetically first season. Deviations within ``TIE`` of the largest are equal:
    their last digits depend on the order in which months were added up."""
    pair = Window.partitionBy(*PAIR)
    order = pair.orderBy("season")
    return (deviation.filter("is_anomalous_season")
            .withColumn("_top", F.max("deviation_magnitude").over(pair))
            .filter(F.col("deviation_magnitude") >= F.col("_top") - F.lit(TIE))
            .withColumn("_rank", F.row_number().over(order)).filter("_rank = 1")
            .select(*PAIR, F.col("season").alias("flagged_season"), "deviation_magnitude"))


def performance_summary(trend: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row per pair of the trend with its flagged season (null when none) and
    that season's deviation (0.0 when none).

    Written as a union and one per-pair aggregation rather than a join: both inputs
    descend from the same hash partitioning of the monthly table, and without join
    keys to infer filters from, Catalyst reuses that single shuffle for both.
    """
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    rows = (trend.select(*PAIR, "trend_direction", "trend_slope", none_s.alias("flagged_season"),
                         none_d.alias("deviation_magnitude"), F.lit(True).alias("_trend"))
            .unionByName(flagged.select(*PAIR, none_s.alias("trend_direction"), none_d.alias("trend_slope"),
                                        "flagged_season", "deviation_magnitude", F.lit(False).alias("_trend"))))
    merged = rows.groupBy(*PAIR).agg(
        F.max("_trend").alias("_trend"), F.max("trend_direction").alias("trend_direction"),
        F.max("trend_slope").alias("trend_slope"), F.max("flagged_season").alias("flagged_season"),
        F.max("deviation_magnitude").alias("deviation_magnitude"))
    return merged.filter("_trend").select(
        *PAIR, "trend_direction", "trend_slope", "flagged_season",
        F.coalesce("deviation_magnitude", F.lit(0.0)).alias("deviation_magnitude"))


def drift_summary(feed: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Whole drift stage on an already de-duplicated monthly table."""
    dated = dated_feed(feed)
    trend = sentiment_trend(dated, settings)
    deviation = seasonal_deviation(season_average(dated), settings)
    return performance_summary(trend, most_anomalous_season(deviation))


def plot_series(dated: DataFrame, target: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly points of the pairs in ``target`` with chart marker sizes."""
    size = F.least(F.greatest(F.col("review_count") * settings.marker_scale, F.lit(settings.marker_min)),
                   F.lit(settings.marker_max)).cast("bigint")
    return (dated.join(target.select(*PAIR), PAIR, "left_semi")
            .select("month_start", "avg_sentiment_score", "review_count", size.alias("marker_size")))
