"""Batch-keyed merges, incremental monthly maintenance and streams, on small rows
made up for the test (including a re-sent review, an exact repeat and a late
arrival)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from staylens import schemas
from staylens.operators import curation
from staylens.operators.incremental import IncrementalMonthly, refresh_recommendations, review_table, stored_recommendations
from staylens.plans import review_stage
from staylens.streaming import jobs
from tests import frames

T0 = dt.datetime(2024, 1, 1)


def _reviews(spark, rows):
    return spark.createDataFrame(rows, schemas.HOTEL_REVIEWS)


ROWS = [
    ("r1", "H1", "Inn", 5, "2023-12-30", "Spotless room. Friendly staff!", T0),
    ("r2", "H1", "Inn", 2, "2023-12-30", "Dirty sheets and a rude manager.", T0 + dt.timedelta(days=1)),
    ("r3", "H2", "Lodge", 4, "2023-06-01", "Great value, close to the subway.", T0 + dt.timedelta(days=2)),
    # re-sent later with edited text and rating
    ("r2", "H1", "Inn", 4, "2023-12-30", "Clean sheets now, helpful manager.", T0 + dt.timedelta(days=40)),
    # exact repeat
    ("r1", "H1", "Inn", 5, "2023-12-30", "Spotless room. Friendly staff!", T0),
    # arrives months after the stay
    ("r4", "H2", None, None, "2023-01-15", "The pool was closed.", T0 + dt.timedelta(days=90)),
    ("r5", None, "Nowhere", 3, "not-a-date", "Great breakfast.", T0 + dt.timedelta(days=3)),
]


def test_keyed_table_merge_is_idempotent_and_order_free(spark, scratch):
    table = review_table(spark, os.path.join(scratch, "reviews"))
    batches = [ROWS[3:], ROWS[:3]]
    table.merge(_reviews(spark, batches[0]), 1)
    table.merge(_reviews(spark, batches[1]), 0)
    first = frames.spark_rows(table.current())
    table.merge(_reviews(spark, batches[1]), 0)
    again = frames.spark_rows(table.current())
    expected = frames.spark_rows(curation.current_reviews(_reviews(spark, ROWS)))
    assert not any(frames.diff(first, expected)) and not any(frames.diff(again, expected))
    assert len(first) == 5


def test_incremental_monthly_equals_full_recompute(spark, scratch):
    monthly = IncrementalMonthly(spark, os.path.join(scratch, "state"))
    for batch_id, part in enumerate([ROWS[:2], ROWS[2:4], ROWS[4:]]):
        monthly.apply(_reviews(spark, part), batch_id)
        full = review_stage.monthly_from_reviews(_reviews(spark, ROWS[:sum([2, 2, 3][:batch_id + 1])]))
        assert not any(frames.diff(frames.spark_rows(monthly.table()), frames.spark_rows(full)))
    monthly.apply(_reviews(spark, ROWS[4:]), 2)
    full = review_stage.monthly_from_reviews(_reviews(spark, ROWS))
    assert not any(frames.diff(frames.spark_rows(monthly.table()), frames.spark_rows(full)))
    # the first version of r2 was negative about cleanliness; only the edited one counts
    row = monthly.table().filter((F.col("hotel_id") == "H1") & (F.col("aspect") == "cleanliness")).first()
    assert row.review_count == 2 and row.avg_sentiment_score > 0


def test_stream_restart_gives_the_same_table(spark, scratch):
    source = os.path.join(scratch, "source")
    for i, part in enumerate([ROWS[:3], ROWS[3:5], ROWS[5:]]):
        _reviews(spark, part).coalesce(1).write.parquet(os.path.join(source, f"f{i}"))
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(source) for f in fs if f.endswith(".parquet"))
    stream_dir = os.path.join(scratch, "stream")
    os.makedirs(stream_dir)
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    for i, path in enumerate(files[:2]):
        os.link(path, os.path.join(stream_dir, f"{i}.parquet"))
    jobs.stream_monthly_sentiment(spark, stream_dir, state, checkpoint, files_per_batch=1).awaitTermination()
    os.link(files[2], os.path.join(stream_dir, "2.parquet"))
    jobs.stream_monthly_sentiment(spark, stream_dir, state, checkpoint, files_per_batch=1).awaitTermination()
    got = IncrementalMonthly(spark, state).table()
    full = review_stage.monthly_from_reviews(_reviews(spark, ROWS))
    assert not any(frames.diff(frames.spark_rows(got), frames.spark_rows(full)))


def test_alerts_come_and_go_with_the_reviews(spark, scratch):
    source, state, checkpoint = (os.path.join(scratch, name) for name in ("arriving", "complaints", "progress"))
    noon = T0 + dt.timedelta(hours=12)  # of a Monday

    def after(rows):
        _reviews(spark, rows).write.mode("append").parquet(source)
        jobs.stream_weekly_complaints(spark, source, state, checkpoint).awaitTermination()
        return [tuple(r) for r in jobs.live_alerts(spark, state).collect()]

    def sent(ids, text, days):
        return [(f"r{i}", "H1", "Inn", 3, None, text, noon + dt.timedelta(days=days)) for i in ids]
    dirty = sent(range(10, 15), "Dirty. Very dirty.", 7)
    assert after(sent(range(6), "Clean.", 6)) == []
    alert = ("H1", "cleanliness", dt.date(2024, 1, 8), 5, 5, 6, 0, 0.125)
    assert after(dirty) == [alert]
    assert after(dirty[:2]) == [alert]
    # four guests take their complaint back within the week
    assert after(sent(range(10, 14), "Clean after all.", 8)) == []


class _State:
    """Stand-in for the keyed state of one review_id."""

    def __init__(self, value=None):
        self.exists, self.get = value is not None, value

    def update(self, value):
        self.exists, self.get = True, value


def _versions(*rows):
    import pandas as pd
    return pd.DataFrame(rows, columns=["review_id"] + jobs.VERSION_COLUMNS + ["contributions"])


def _emitted(batches, state):
    import pandas as pd
    out = list(jobs.merge_review_versions(("r1",), iter(batches), state))
    return pd.concat(out).to_dict("records") if out else []


def test_review_state_keeps_the_greatest_version_and_emits_changes():
    c_pos = '[{"aspect":"service","year_month":"2023-01","score_sum":0.5,"rows":1}]'
    c_neg = '[{"aspect":"value","year_month":"2023-01","score_sum":-1.5,"rows":2}]'
    first = ("r1", 100, "H1", "Inn", 5.0, "2023-01-02", "good staff.", c_pos)
    state = _State()
    assert _emitted([_versions(first)], state) == [
        {"hotel_id": "H1", "aspect": "service", "year_month": "2023-01", "score_sum": 0.5, "rows": 1, "reviews": 1}]
    assert state.get[3] == 5 and isinstance(state.get[3], int)
    # an exact repeat and an older version change nothing
    assert _emitted([_versions(first, ("r1", 50, "H1", "Inn", 1.0, "2023-01-02", "bad.", c_neg))], state) == []
    # same ingestion time, a null rating ranks below 5: still no change
    assert _emitted([_versions(("r1", 100, "H1", "Inn", None, "2023-01-02", "zzz.", c_neg))], state) == []
    # same ingestion time and columns up to the text, greater text wins: old out, new in
    newer = ("r1", 100, "H1", "Inn", 5.0, "2023-01-02", "zzz.", c_neg)
    assert sorted(_emitted([_versions(newer)], state), key=lambda r: r["reviews"]) == [
        {"hotel_id": "H1", "aspect": "service", "year_month": "2023-01", "score_sum": -0.5, "rows": -1, "reviews": -1},
        {"hotel_id": "H1", "aspect": "value", "year_month": "2023-01", "score_sum": -1.5, "rows": 2, "reviews": 1}]
    # a later version without a hotel only removes the old contributions
    gone = ("r1", 200, None, None, None, "2023-01-02", "zzz.", "[]")
    assert [r["reviews"] for r in _emitted([_versions(gone)], state)] == [-1]


def test_compacted_monthly_table_equals_full_recompute(spark, scratch):
    monthly = IncrementalMonthly(spark, os.path.join(scratch, "state"))
    parts = [ROWS[:2], ROWS[2:4], ROWS[4:]]
    monthly.apply(_reviews(spark, parts[0]), 0)
    monthly.compact(0)
    monthly.apply(_reviews(spark, parts[1]), 1)
    monthly.compact(1)  # built on the snapshot of batch 0
    full = review_stage.monthly_from_reviews(_reviews(spark, ROWS[:4]))
    assert not any(frames.diff(frames.spark_rows(monthly.table()), frames.spark_rows(full)))
    monthly.apply(_reviews(spark, parts[2]), 2)
    monthly.apply(_reviews(spark, parts[2]), 2)
    monthly.compact(1)  # writing the same snapshot again replaces it
    full = review_stage.monthly_from_reviews(_reviews(spark, ROWS))
    assert not any(frames.diff(frames.spark_rows(monthly.table()), frames.spark_rows(full)))
    # the snapshot of batch 1 holds the sums of the first two batches
    snapshot = spark.read.parquet(os.path.join(scratch, "state", "monthly_snapshots", "batch_id=1"))
    first_two = review_stage.monthly_from_reviews(_reviews(spark, ROWS[:4]))
    assert snapshot.agg(F.sum("reviews")).first()[0] == first_two.agg(F.sum("review_count")).first()[0]


def test_stream_compacting_every_batch_gives_the_same_table(spark, scratch):
    source = os.path.join(scratch, "source")
    for i, part in enumerate([ROWS[:3], ROWS[3:5], ROWS[5:]]):
        _reviews(spark, part).coalesce(1).write.parquet(os.path.join(source, f"f{i}"))
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(source) for f in fs if f.endswith(".parquet"))
    stream_dir = os.path.join(scratch, "stream")
    os.makedirs(stream_dir)
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    for i, path in enumerate(files[:2]):
        os.link(path, os.path.join(stream_dir, f"{i}.parquet"))
    jobs.stream_monthly_sentiment(spark, stream_dir, state, checkpoint, files_per_batch=1,
                                  compact_every=1).awaitTermination()
    os.link(files[2], os.path.join(stream_dir, "2.parquet"))
    jobs.stream_monthly_sentiment(spark, stream_dir, state, checkpoint, files_per_batch=1,
                                  compact_every=1).awaitTermination()
    assert sorted(os.listdir(os.path.join(state, "monthly_snapshots")))[-1] == "batch_id=2"
    got = IncrementalMonthly(spark, state).table()
    full = review_stage.monthly_from_reviews(_reviews(spark, ROWS))
    assert not any(frames.diff(frames.spark_rows(got), frames.spark_rows(full)))


def test_recommendation_refresh_keeps_one_row_per_current_profile(spark, scratch):
    store = os.path.join(scratch, "recommendations")
    # scores whose mean depends on the order of addition
    feed_rows = [("H1", "service", f"2023-{m:02d}", s, 1) for m, s in enumerate([0.1, 0.2, 0.3, 1e-17, 0.7], 1)]

    def recommend(profiles, feed, reviews):
        return profiles.select("profile_id", F.col("description").alias("archetype"), F.array().cast("array<string>").alias("desired_dims"),
                               F.array().cast(schemas.RECOMMENDATIONS["top_hotels"].dataType).alias("top_hotels"))

    def refresh(run_id, profiles, feed=feed_rows):
        n = refresh_recommendations(
            spark, spark.createDataFrame([(p, text, T0) for p, text in profiles.items()], schemas.TRAVELER_PROFILES),
            spark.createDataFrame(feed, schemas.ASPECT_MONTHLY), _reviews(spark, ROWS), store, run_id, recommend)
        return n, {r.profile_id: r.archetype for r in stored_recommendations(spark, store).collect()}

    three = {"P1": "pool", "P2": "museum", "P3": "quiet"}
    four = three | {"P4": "beach"}
    assert refresh(0, three) == (3, three)
    assert refresh(0, four) == (4, four)  # run again with one more profile
    assert refresh(1, four, feed_rows[::-1]) == (0, four)  # the same feed in another order
    left = {"P1": "spa", "P2": "museum", "P4": "beach"}
    assert refresh(2, left) == (1, left)  # one has changed, one has left
    assert refresh(3, four) == (2, four)  # and comes back
    assert refresh(4, four, feed_rows[:2]) == (4, four)


def test_stream_merges_reviews_without_a_python_call_for_each(spark, scratch):
    source = os.path.join(scratch, "source")
    _reviews(spark, ROWS).write.parquet(source)
    for start in (jobs.stream_monthly_sentiment, jobs.stream_weekly_complaints):
        run = start(spark, source, os.path.join(scratch, start.__name__), os.path.join(scratch, start.__name__ + "-progress"))
        run.awaitTermination()
        assert [p["stateOperators"] for p in run.recentProgress if p["numInputRows"]] == [[]]


def test_batch_merge_reads_only_resent_reviews_of_the_history(spark, scratch):
    table = review_table(spark, os.path.join(scratch, "reviews"))
    table.merge(_reviews(spark, ROWS[:3]), 0)
    rows = table.rows_before(1, _reviews(spark, ROWS[3:]).select("review_id").distinct())
    assert sorted(r.review_id for r in rows.collect()) == ["r1", "r2"]
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()


def test_most_reviews_are_shared_by_the_runs_before_and_now(spark):
    found = curation.current_before_and_now(_reviews(spark, ROWS), F.lit(T0 + dt.timedelta(days=10))).collect()
    assert sorted((r.review_id, r.rating, tuple(r.runs)) for r in found if r.review_id != "r4") == [
        ("r1", 5, ("old", "new")), ("r2", 2, ("old",)), ("r2", 4, ("new",)), ("r3", 4, ("old", "new")), ("r5", 3, ("old", "new"))]
    assert [r.runs for r in found if r.review_id == "r4"] == [["new"]]
