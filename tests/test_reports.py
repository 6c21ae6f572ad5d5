"""Queries without reference SQL: approximate statistics within their error bounds,
exact order statistics against numpy, cards and JSON against a Python rendering."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import stats
from staylens.plans import drift_stage, recommend_stage, review_stage


def test_exact_percentiles_against_numpy(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.integers(-3, 3, 700).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = stats.exact_percentiles(df, "x", probs)
    assert got == pytest.approx(list(np.percentile(values, [p * 100 for p in probs])), abs=1e-12)
    ranks = [0, 1, 17, 2100, len(values) - 1]
    at = stats.value_at_ranks(df, "x", ranks)
    ordered = np.sort(values)
    assert [at[r] for r in ranks] == [ordered[r] for r in ranks]


def test_approx_distinct_sentences_within_bound(spark, sf01):
    exact = review_stage.tagging_stats(spark, sf01).first()
    approx = review_stage.approx_distinct_sentences(spark, sf01).first()
    assert approx.records == exact.records
    assert abs(approx.distinct_sentences_approx - exact.distinct_sentences) <= 0.05 * exact.distinct_sentences


def test_approx_reviews_per_hotel_within_bound(spark, sf01):
    approx = {r.hotel_id: r for r in review_stage.approx_reviews_per_hotel(spark, sf01).collect()}
    raw = spark.read.parquet(f"{sf01}/hotel_reviews.parquet").filter(F.col("hotel_id").isNotNull())
    exact = {r.hotel_id: r for r in raw.groupBy("hotel_id").agg(
        F.count_distinct("review_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert set(approx) == set(exact)
    for h, r in exact.items():
        assert approx[h].rows == r.rows
        assert abs(approx[h].reviews_approx - r.n) <= 0.05 * r.n


def test_approx_quantiles_rank_error(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/aspect_monthly_feed.parquet").distinct()
    values = {}
    for r in feed.select("aspect", "avg_sentiment_score").collect():
        values.setdefault(r.aspect, []).append(r.avg_sentiment_score)
    for row in drift_stage.approx_score_quantiles(spark, sf01).collect():
        v = np.sort(values[row.aspect])
        assert row.rows == len(v)
        for p, q in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert q in set(v)
            rank_lo, rank_hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right") - 1
            target = p * (len(v) - 1)
            distance = 0 if rank_lo <= target <= rank_hi else min(abs(rank_lo - target), abs(rank_hi - target))
            assert distance <= 0.01 * len(v) + 1


def _plain(x):
    text = repr(float(x))
    return text if "e" not in text else f"{x:.4f}".rstrip("0")


def test_cards_and_json(spark, sf01):
    nested = {r.profile_id: r for r in recommend_stage.hotel_recommendations(spark, sf01).collect()}
    cards = {r.profile_id: r.card for r in recommend_stage.recommendation_cards(spark, sf01).collect()}
    docs = {r.profile_id: json.loads(r.json) for r in recommend_stage.recommendation_json(spark, sf01).collect()}
    assert set(cards) == set(nested) == set(docs)
    for pid, rec in nested.items():
        expected = (f"### Recommendations for `{pid}` — *{rec.archetype}*\n\n"
                    f"**Priorities:** {', '.join(rec.desired_dims)}\n\n")
        for h in rec.top_hotels:
            expected += (f"**#{h.rank} — {h.hotel_name}** (relevance: {_plain(h.relevance_score)})\n\n"
                         f"> {h.evidence}\n\n")
        assert cards[pid] == expected
        doc = docs[pid]
        assert doc["archetype"] == rec.archetype and doc["desired_dims"] == list(rec.desired_dims)
        assert [tuple(h.values()) for h in doc["top_hotels"]] == [tuple(h) for h in rec.top_hotels]


def test_profile_lookup_and_peek_defaults(spark, sf01):
    peek = recommend_stage.profile_peek(spark, sf01).collect()
    assert len(peek) == 3 and [r.profile_id for r in peek] == sorted(r.profile_id for r in peek)
    lookup = recommend_stage.profile_lookup(spark, sf01).collect()
    assert {r.profile_id for r in lookup} == {peek[0].profile_id}
    assert recommend_stage.profile_lookup(spark, sf01, profile_id="P-none").count() == 0


def test_small_hotels_are_counted_exactly(spark, scratch):
    # sketches of few reviews hold the ids themselves instead of a full set of registers
    rows = spark.range(12000).selectExpr("string(id) AS review_id", "string(id % 100) AS hotel_id", "timestamp_seconds(0) AS ingested_at")
    rows.union(rows.limit(500)).write.parquet(f"{scratch}/hotel_reviews.parquet")
    found = review_stage.approx_reviews_per_hotel(spark, scratch).collect()
    assert len(found) == 100 and {r.reviews_approx for r in found} == {120} and sum(r.rows for r in found) == 12500
