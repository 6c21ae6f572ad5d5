"""Stage jobs that read and write the hand-over files.

The three stages hand over through files, as the original tool chain does:

* review stage: reviews -> monthly aspect sentiment (CSV with a header);
* drift stage: monthly table -> performance summary (CSV with a header, null
  flagged season as an empty field, rows ordered by hotel and aspect);
* recommendation stage: monthly table + profiles + reviews -> recommendations
  (JSON lines, one object per profile).

A missing input stops a stage with ``MissingInput`` before any work is done.
Intermediate tables that feed two branches are written under the checkpoint
folder of the session (``spark.checkpoint.dir``), which cuts their lineage and
survives the loss of executors.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import config
from staylens.config import DEFAULT_SETTINGS, Settings
from staylens.operators import curation, drift, monthly, reviews as rv, scoring
from staylens.plans import recommend_stage, review_stage
from staylens.session import checkpoint_dir, optional_checkpoint_dir
from staylens.sources import tables
from staylens.sources.scratch import written


@dataclass
class ReviewStageResult:
    monthly_path: str
    monthly_rows: int
    tagged_rows: int  # aspect sentences, those of reviews without a hotel included


def run_review_stage(spark: SparkSession, reviews: DataFrame, monthly_path: str,
                     scorer=scoring.lexicon_scorer, keep_general: bool = False,
                     first_n: int | None = None) -> ReviewStageResult:
    """Reviews (read with the declared schema) -> monthly CSV at ``monthly_path``.
    Keeps the latest version of every re-sent review and scores every distinct
    sentence once; with ``keep_general`` untagged sentences count under 'general'.
    A trial run takes only the ``first_n`` reviews by id."""
    if first_n is not None:
        reviews = curation.first_current(reviews, "review_id", "ingested_at", first_n)
    keys = monthly.stored_keys(monthly.month_keys(rv.aspect_sentences(reviews, keep_general=keep_general)))
    tables.write_monthly_csv(monthly.sentiment_of_keys(keys, scorer), monthly_path)
    rows = tables.read_monthly_csv(spark, monthly_path).count()
    tagged_rows = monthly.sentence_counts(keys).agg(F.sum("rows")).first()[0] or 0
    return ReviewStageResult(monthly_path, rows, tagged_rows)


@dataclass
class DriftStageResult:
    summary_path: str
    summary_rows: int
    undated_rows: int


def run_drift_stage(spark: SparkSession, monthly_path: str, summary_path: str,
                    settings: Settings = DEFAULT_SETTINGS) -> DriftStageResult:
    """Monthly CSV -> performance summary CSV. Months that cannot be placed in time
    ('Unknown') are dropped and counted."""
    feed = curation.distinct_feed(tables.read_monthly_csv(spark, monthly_path))
    undated = drift.undated_feed(feed).count()
    tables.write_summary_csv(_summary(feed, settings), summary_path)
    rows = tables.read_summary_csv(spark, summary_path).count()
    return DriftStageResult(summary_path, rows, undated)


@dataclass
class RecommendationStageResult:
    recommendations_path: str
    profiles: int


def run_recommendation_stage(spark: SparkSession, monthly_path: str, profiles: DataFrame, reviews: DataFrame,
                             recommendations_path: str,
                             settings: Settings = DEFAULT_SETTINGS) -> RecommendationStageResult:
    """Monthly CSV + profiles + reviews -> recommendations as JSON lines, one object
    per current profile (the latest version of a profile wins)."""
    feed = tables.read_monthly_csv(spark, monthly_path)
    nested = recommend_stage.recommendations(spark, profiles, feed, reviews, nested=True, settings=settings)
    tables.write_recommendations_json(nested, recommendations_path)
    written = tables.read_recommendations_json(spark, recommendations_path).count()
    return RecommendationStageResult(recommendations_path, written)


def run_validation(spark: SparkSession, reviews: DataFrame, quarantine_path: str) -> dict[str, int]:
    """Write the current reviews that fail a check, with their reasons, to a side
    table (Parquet) and return the number of reviews per reason."""
    quarantined = review_stage.validation_reasons(reviews).filter(F.size("reasons") > 0)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    written = spark.read.parquet(quarantine_path)
    counts = written.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect()
    return {r["reason"]: r["count"] for r in counts}


def run_all(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """All three stages end to end on the tables of ``data_dir``; outputs under
    ``out_dir``."""
    reviews = tables.reviews(spark, data_dir)
    profiles = tables.profiles(spark, data_dir)
    review_result = run_review_stage(spark, reviews, f"{out_dir}/aspect_sentiment")
    drift_result = run_drift_stage(spark, review_result.monthly_path, f"{out_dir}/hotel_performance_summary")
    rec_result = run_recommendation_stage(spark, review_result.monthly_path, profiles, reviews,
                                          f"{out_dir}/recommendations")
    return {"tagged_rows": review_result.tagged_rows, "monthly_rows": review_result.monthly_rows, "summary_rows": drift_result.summary_rows,
            "undated_rows": drift_result.undated_rows, "profiles": rec_result.profiles}


# --- reports over what a run has written ---------------------------------------------

def run_report(spark: SparkSession, reviews: DataFrame, out_dir: str, tagged_rows: int | None = None) -> DataFrame:
    """What the stages of ``run_all`` wrote under ``out_dir``, in one row beside the number
    of current reviews and of their aspect sentences. ``run_all`` returns the latter; without
    ``tagged_rows`` they are counted from the text. Stops when an output is missing."""
    stored = tables.read_recommendations_json(spark, f"{out_dir}/recommendations")
    parts = (reviews.select("review_id").distinct().select(F.lit("review").alias("src"))
             .unionByName(tables.read_monthly_csv(spark, f"{out_dir}/aspect_sentiment")
                          .select(F.lit("month").alias("src"), "year_month"), allowMissingColumns=True)
             .unionByName(tables.read_summary_csv(spark, f"{out_dir}/hotel_performance_summary")
                          .select(F.lit("summary").alias("src"), "trend_direction", "flagged_season"), allowMissingColumns=True)
             .unionByName(stored.select(F.lit("profile").alias("src"), F.size("top_hotels").alias("hotels")), allowMissingColumns=True))

    if tagged_rows is None:
        tagged_rows = rv.aspect_sentences(reviews).count()

    def rows(src: str):
        return F.count_if(F.col("src") == src)
    return parts.agg(
        rows("review").alias("reviews"), F.lit(tagged_rows).cast("long").alias("tagged_rows"),
        rows("month").alias("monthly_rows"), F.count_if(F.col("year_month") == config.UNKNOWN).alias("undated_rows"),
        rows("summary").alias("summary_rows"),
        *[F.count_if(F.col("trend_direction") == d).alias(d) for d in ("improving", "stable", "declining")],
        F.count("flagged_season").alias("flagged_pairs"), rows("profile").alias("profiles"),
        F.coalesce(F.sum("hotels"), F.lit(0)).alias("recommended_hotels"))


def audience(recommendations: DataFrame, names: DataFrame) -> DataFrame:
    """For every hotel of ``names``: how many of the stored ``recommendations`` list it, how
    many list it first, and the most frequent archetype among them. Profiles are counted per
    hotel and archetype before anything else, so a hotel that all profiles get is no burden."""
    listed = (recommendations.select("archetype", F.explode("top_hotels").alias("hotel"))
              .groupBy("hotel.hotel_id", "archetype")
              .agg(F.count(F.lit(1)).alias("profiles"), F.count_if(F.col("hotel.rank") == 1).alias("first_places")))
    most = F.min(F.struct((-F.col("profiles")).alias("profiles"), "archetype"))
    per_hotel = listed.groupBy("hotel_id").agg(F.sum("profiles").alias("profiles"), F.sum("first_places").alias("first_places"),
                                               most.alias("top"))
    total = recommendations.count()
    return names.join(per_hotel, "hotel_id", "left").select(
        "hotel_id", "hotel_name", F.coalesce("profiles", F.lit(0)).alias("profiles"),
        F.coalesce("first_places", F.lit(0)).alias("first_places"),
        F.try_divide(F.coalesce("profiles", F.lit(0)).cast("double"), F.lit(total)).alias("share"),
        F.col("top.archetype").alias("top_archetype"), F.coalesce(-F.col("top.profiles"), F.lit(0)).alias("top_archetype_profiles"))


# --- queries over a whole run -------------------------------------------------------

def stage_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row about a whole run of all stages, counted from the files it wrote (to a new
    folder under the checkpoint folder)."""
    out_dir = f"{checkpoint_dir(spark)}/staylens-run-{uuid.uuid4().hex}"
    run = run_all(spark, data_dir, out_dir)
    return run_report(spark, tables.reviews(spark, data_dir), out_dir, run["tagged_rows"])


def hotel_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which travellers each hotel is recommended to, counted from written recommendations."""
    path = f"{checkpoint_dir(spark)}/staylens-recommendations-{uuid.uuid4().hex}"
    tables.write_recommendations_json(recommend_stage.hotel_recommendations(spark, data_dir), path)
    return audience(tables.read_recommendations_json(spark, path), recommend_stage.hotel_names(spark, data_dir))


def review_to_drift_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift summary computed from the review stage's own monthly output, which is
    written once and then read by the trend and by the seasonal check."""
    monthly_table = written(_monthly(tables.reviews(spark, data_dir)), "monthly")
    return _summary(curation.distinct_feed(monthly_table)).orderBy("hotel_id", "aspect")


def review_to_recommendation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations (flat) computed from the review stage's own written monthly
    output, with hotel names from the same reviews."""
    reviews = tables.reviews(spark, data_dir)
    monthly_table = written(_monthly(reviews), "monthly")
    return recommend_stage.recommendations(spark, tables.profiles(spark, data_dir), monthly_table, reviews,
                                           nested=False)


def _summary(feed: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The drift summary, written where the session has a checkpoint folder. Sorting reads its
    input twice, first for the value ranges, and would compute the whole summary each time."""
    summary = drift.drift_summary(feed, settings)
    return written(summary, "summary") if optional_checkpoint_dir(feed.sparkSession) else summary


def _monthly(reviews: DataFrame) -> DataFrame:
    return monthly.monthly_sentiment(rv.aspect_sentences(reviews, drop_null_hotel=True))
