"""Ids in hand-over files, exact ties, empty weights and fresh results."""

import itertools

import pytest
from pyspark.sql import functions as F

from staylens import schemas
from staylens.operators import drift
from staylens.plans import drift_stage, recommend_stage, runs
from staylens.sources import tables

MONTHLY = "hotel_id string, aspect string, year_month string, avg_sentiment_score double, review_count long"


def test_monthly_file_keeps_ids_as_sent(spark, scratch):
    ids = [" H1 ", "H1", "", None, "a\nb", "a\r\n\"b", "a%0Ab", "\\n"]
    df = spark.createDataFrame([(i, "service", "2020-01", 0.5, 1) for i in ids], MONTHLY)
    tables.write_monthly_csv(df, f"{scratch}/monthly")
    assert {r.hotel_id for r in tables.read_monthly_csv(spark, f"{scratch}/monthly").collect()} == set(ids)


def test_tied_seasons_go_to_the_first_name(spark):
    scores = [("2020-03", -2 / 3), ("2021-03", 2 / 3), ("2022-09", -3 / 4), ("2022-10", -2 / 3), ("2023-01", -2 / 3), ("2023-06", -1 / 24)]
    rows = [(f"H{n}", "service", month, score, 1) for n, order in enumerate(itertools.islice(itertools.permutations(scores), 0, 720, 90))
            for month, score in order]
    summary = drift.drift_summary(spark.createDataFrame(rows, MONTHLY).coalesce(1))
    assert {r.flagged_season for r in summary.collect()} == {"Autumn"}


def test_trend_of_months_without_reviews_is_flat(spark):
    rows = [("H1", "service", "2020-01", 0.1, 0), ("H1", "service", "2020-02", 0.9, 0)]
    assert drift.drift_summary(spark.createDataFrame(rows, MONTHLY)).first().trend_slope == 0.0


def test_a_second_call_sees_new_files(spark, sf001, scratch):
    reviews = tables.reviews(spark, sf001)
    profiles = tables.profiles(spark, sf001)
    profiles.write.parquet(f"{scratch}/traveler_profiles.parquet")
    half = F.crc32("review_id") % 2 == 0
    reviews.where(half).write.parquet(f"{scratch}/hotel_reviews.parquet")
    first = runs.review_to_drift_run(spark, scratch).count()
    reviews.where(~half).write.mode("append").parquet(f"{scratch}/hotel_reviews.parquet")
    whole = runs.review_to_drift_run(spark, scratch).collect()
    assert first <= len(whole) and whole == runs.review_to_drift_run(spark, sf001).collect()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_summary_file_keeps_line_breaks(spark, scratch):
    df = spark.createDataFrame([("a\nb", "service", "stable", 0.0, None, 0.0)], schemas.PERFORMANCE_SUMMARY)
    tables.write_summary_csv(df, f"{scratch}/summary")
    assert tables.read_summary_csv(spark, f"{scratch}/summary").collect() == df.collect()


def test_reports_read_stored_outputs(spark, sf001, scratch):
    runs.run_all(spark, sf001, scratch)
    summary, stored = f"{scratch}/hotel_performance_summary", f"{scratch}/recommendations"
    counts = drift_stage.trend_direction_counts(spark, "", summary_path=summary)
    assert counts.agg(F.sum("pairs")).first()[0] == tables.read_summary_csv(spark, summary).count()
    assert drift_stage.steepest_declines(spark, "", 3, summary_path=summary).count() == 3
    one = tables.read_recommendations_json(spark, stored).first()
    found = recommend_stage.profile_lookup(spark, "", one.profile_id, stored).collect()
    assert [(r.rank, r.hotel_id) for r in found] == [(h.rank, h.hotel_id) for h in one.top_hotels]
    assert recommend_stage.compare_profiles(spark, "", [one.profile_id], stored).count() == min(3, len(found))
    with pytest.raises(tables.MissingInput):
        runs.run_report(spark, tables.reviews(spark, sf001), f"{scratch}/absent")


def test_trial_run(spark, sf001, scratch):
    runs.run_review_stage(spark, tables.reviews(spark, sf001), f"{scratch}/trial", first_n=20)
    trial = tables.read_monthly_csv(spark, f"{scratch}/trial")
    assert 0 < trial.agg(F.max("review_count")).first()[0] <= 20
