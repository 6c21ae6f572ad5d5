"""Stage jobs with file hand-over, sources and sinks."""

import os

import pytest
from pyspark.sql import functions as F

from staylens import schemas
from staylens.plans import drift_stage, recommend_stage, review_stage, runs
from staylens.sources import tables
from tests import frames


def test_run_all_matches_in_memory_queries(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    result = runs.run_all(spark, sf001, out)
    monthly = tables.read_monthly_csv(spark, f"{out}/aspect_sentiment")
    expected = review_stage.monthly_aspect_sentiment_lexicon(spark, sf001)
    assert result["monthly_rows"] == expected.count()
    assert not any(frames.diff(frames.spark_rows(monthly), frames.spark_rows(expected)))
    summary = tables.read_summary_csv(spark, f"{out}/hotel_performance_summary")
    in_memory = runs.review_to_drift_run(spark, sf001)
    assert not any(frames.diff(frames.spark_rows(summary), frames.spark_rows(in_memory)))
    # null season is an empty field and reads back as null; deviation 0 exactly then
    assert summary.filter(F.col("flagged_season").isNull()).count() == \
        summary.filter(F.col("deviation_magnitude") == 0).count()
    assert result["undated_rows"] == monthly.filter(F.col("year_month") == "Unknown").count()
    recs = tables.read_recommendations_json(spark, f"{out}/recommendations")
    assert recs.count() == result["profiles"] == spark.read.parquet(
        f"{sf001}/traveler_profiles.parquet").select("profile_id").distinct().count()


def test_summary_is_computed_before_it_is_sorted(spark, sf001):
    plan = runs.review_to_drift_run(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort" in plan and "Window" not in plan and "Aggregate" not in plan


def test_summary_file_is_ordered(spark, sf001, scratch):
    path = os.path.join(scratch, "summary")
    tables.write_summary_csv(drift_stage.drift_summary(spark, sf001), path)
    lines = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".csv"):
            with open(os.path.join(path, name)) as fh:
                rows = fh.read().splitlines()
                assert rows[0].startswith("hotel_id,aspect,trend_direction")
                lines += rows[1:]
    keys = [tuple(line.split(",")[:2]) for line in lines]
    assert keys == sorted(keys) and len(keys) == len(set(keys))
    assert any(",," in line or line.count(",") == 5 for line in lines)


def test_missing_input_stops_the_stage(spark, scratch):
    with pytest.raises(tables.MissingInput):
        runs.run_drift_stage(spark, os.path.join(scratch, "absent"), os.path.join(scratch, "summary"))
    with pytest.raises(tables.MissingInput):
        tables.reviews(spark, os.path.join(scratch, "absent"))


def test_empty_reviews_give_empty_monthly_table(spark):
    empty = spark.createDataFrame([], schemas.HOTEL_REVIEWS)
    out = review_stage.monthly_from_reviews(empty)
    assert out.columns == [f.name for f in schemas.ASPECT_MONTHLY.fields]
    assert out.count() == 0


def test_json_sources_and_recommendation_round_trip(spark, sf001, scratch):
    nested = recommend_stage.hotel_recommendations(spark, sf001)
    path = os.path.join(scratch, "recs")
    tables.write_recommendations_json(nested, path)
    back = tables.read_recommendations_json(spark, path)
    assert not any(frames.diff(frames.spark_rows(back), frames.spark_rows(nested)))
    reviews_path = os.path.join(scratch, "reviews_json")
    tables.reviews(spark, sf001).write.json(reviews_path)
    assert tables.read_reviews_json(spark, reviews_path).count() == tables.reviews(spark, sf001).count()


def test_recommendation_laws(spark, sf001):
    flat = recommend_stage.recommendations_flat(spark, sf001).collect()
    by_profile = {}
    for r in flat:
        by_profile.setdefault(r.profile_id, []).append(r)
    for rows in by_profile.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        scores = [r.relevance_score for r in rows]
        assert scores == sorted(scores, reverse=True)


def test_partitioning_does_not_change_results(spark, sf001):
    base = review_stage.monthly_aspect_sentiment_lexicon(spark, sf001)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = review_stage.monthly_aspect_sentiment_lexicon(spark, sf001)
        assert not any(frames.diff(frames.spark_rows(base), frames.spark_rows(other)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_validation_side_table(spark, sf001, scratch):
    counts = runs.run_validation(spark, tables.reviews(spark, sf001), os.path.join(scratch, "quarantine"))
    listed = review_stage.review_validation(spark, sf001)
    assert set(counts) <= {"no_hotel", "no_text", "bad_date", "bad_rating"}
    assert sum(counts.values()) == listed.select(F.explode("reasons")).count()
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == listed.count()


def test_a_run_counts_aspect_sentences_from_what_it_stored(spark, scratch):
    # reviews made up for the test; the second one has no hotel
    rows = [("r1", "h1", None, 5, "2024-01-02", "Great pool. Rude staff at the desk.", None),
            ("r2", None, None, 1, "2024-01-03", "Dirty room.", None)]
    reviews = spark.createDataFrame(rows, schemas.HOTEL_REVIEWS)
    result = runs.run_review_stage(spark, reviews, f"{scratch}/monthly")
    assert (result.tagged_rows, result.monthly_rows) == (4, 2)
