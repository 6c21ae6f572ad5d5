"""Profile weights, dimensions, archetypes, ranking and evidence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.functions.fmt import fixed, plain_decimal, round_exact
from staylens.operators import profiles as pr, recommend as rc


def _profiles(spark, descriptions):
    rows = [(f"P{i:03d}", d, "2024-01-01 00:00:00") for i, d in enumerate(descriptions)]
    return (spark.createDataFrame(rows, "profile_id string, description string, ts string")
            .select("profile_id", "description", F.to_timestamp("ts").alias("updated_at")))


def test_profile_keyword_quirks(spark):
    descriptions = ["Corporate separate spacious", "safety", "Just passing through.", None,
                    "Solo female traveler, safety-conscious, wants a central, walkable base, keen on local culture "
                    "and markets.", "BUDGET backpacker, wants a pool and kids meals."]
    f = {r.description: r for r in pr.profile_features(_profiles(spark, descriptions)).collect()}
    corp = f["Corporate separate spacious"]
    assert (corp.h_amenities, corp.h_value, corp.h_cleanliness, corp.h_service, corp.h_location) == (1, 1, 0, 0, 0)
    assert list(corp.desired_dims) == ["quiet_relaxation"]
    assert f["safety"].h_location == 2 and list(f["safety"].desired_dims) == ["safety"]
    for d in ["Just passing through.", None]:
        r = f[d]
        assert [r.w_cleanliness, r.w_service, r.w_amenities, r.w_value, r.w_location] == [0.2] * 5
        assert list(r.desired_dims) == ["general"] and r.archetype == "general"
    solo = f[descriptions[4]]
    assert solo.archetype == "solo_female_local"
    assert list(solo.desired_dims) == ["local_culture", "location_central", "safety"]
    assert solo.h_location == 6 and solo.w_location == 1.0
    budget = f[descriptions[5]]
    assert budget.archetype == "family_budget"
    for r in f.values():
        assert sum([r.w_cleanliness, r.w_service, r.w_amenities, r.w_value, r.w_location]) == pytest.approx(1.0)


def test_number_formats(spark):
    df = spark.createDataFrame([(v,) for v in [0.125, 1.005, 0.545, 2.675, 0.00015, 0.12345, 0.5, 1e-4]],
                               "x double")
    rows = df.select("x", fixed(F.col("x"), 2).alias("two"), round_exact(F.col("x"), 4).alias("r4"),
                     plain_decimal(round_exact(F.col("x"), 4)).alias("txt")).collect()
    for r in rows:
        assert r.two == f"{r.x:.2f}"
        assert r.r4 == round(r.x, 4)
        assert float(r.txt) == r.r4 and "e" not in r.txt.lower()
    assert {r.x: r.txt for r in rows}[1e-4] == "0.0001"
    assert {r.x: r.txt for r in rows}[0.5] == "0.5"


def _scores(spark, rows):
    return spark.createDataFrame(rows, "hotel_id string, aspect string, overall_aspect_score double, "
                                       "total_reviews bigint")


def test_evidence_example(spark):
    scores = _scores(spark, [("H1", "location", 1.0, 10), ("H1", "amenities", 0.54, 10),
                             ("H1", "service", -0.9, 10), ("H1", "general", 0.7, 10)])
    lists = rc.hotel_score_lists(scores)
    weights = {"w_cleanliness": 0.0, "w_service": 0.0, "w_amenities": 0.0, "w_value": 0.0, "w_location": 1.0}
    row = lists.select(*[F.lit(v).alias(k) for k, v in weights.items()], "aspect_scores")
    got = row.select(rc.evidence().alias("e"), rc.evidence(with_caveat=True).alias("c")).first()
    assert got.e == "Strong match on: location (1.00), amenities (0.54)"
    assert got.c == got.e
    weights["w_service"], weights["w_location"] = 0.5, 0.5
    row = lists.select(*[F.lit(v).alias(k) for k, v in weights.items()], "aspect_scores")
    got = row.select(rc.evidence(with_caveat=True).alias("c")).first()
    assert got.c == "Strong match on: location (1.00), amenities (0.54) | Caveat — weak on: service (-0.90)"


def test_no_positive_aspect(spark):
    lists = rc.hotel_score_lists(_scores(spark, [("H1", "value", -0.2, 3)]))
    row = lists.select(*[F.lit(0.2).alias(f"w_{a}") for a in rc.config.ASPECTS], "aspect_scores")
    assert row.select(rc.evidence()).first()[0] == ("No strongly positive aspects found for this "
                                                     "profile's priorities.")


def test_ranking_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    n_hotels = 300
    # coarse values make exact ties in relevance and in review totals common
    values = rng.choice([-0.5, 0.0, 0.25, 0.5, 1.0], size=(n_hotels, 5))
    totals = rng.choice([10, 20], size=n_hotels)
    ids = [f"H{i:04d}" for i in rng.permutation(n_hotels)]
    matrix = spark.createDataFrame(
        [(ids[i], *map(float, values[i]), int(totals[i])) for i in range(n_hotels)],
        "hotel_id string, cleanliness double, service double, amenities double, value double, location double, "
        "total_reviews bigint").repartition(5)
    hits = np.array([[0, 0, 0, 0, 0], [1, 0, 2, 0, 1], [0, 3, 0, 0, 0], [2, 2, 2, 2, 2], [0, 0, 1, 4, 0]], float)
    codes = np.arange(len(hits), dtype=np.int64)
    ranked = rc.rank_hotels(spark, codes, hits, matrix, n=7).collect()
    weights = rc.weights_from_hits(hits)
    for code in codes:
        w = weights[code]
        rel = values[:, 0] * w[0]
        for a in range(1, 5):
            rel = rel + values[:, a] * w[a]
        order = sorted(range(n_hotels), key=lambda i: (-rel[i], -totals[i], ids[i]))[:7]
        got = sorted((r for r in ranked if r.hit_code == code), key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, 8))
        assert [r.hotel_id for r in got] == [ids[i] for i in order]
        assert [r.relevance for r in got] == [rel[i] for i in order]


def test_hotel_names(spark):
    reviews = spark.createDataFrame([
        ("r2", "H1", "Second Name", "2024-01-02"), ("r1", "H1", None, "2024-01-01"),
        ("r3", "H1", "Third", "2024-01-01"), ("r4", "H2", None, "2024-01-01")],
        "review_id string, hotel_id string, hotel_name string, d string")
    feed = spark.createDataFrame([("H1",), ("H2",), ("H3",)], "hotel_id string")
    names = {r.hotel_id: r.hotel_name for r in rc.hotel_names(reviews, feed).collect()}
    assert names == {"H1": "Second Name", "H2": "H2", "H3": "H3"}


@pytest.mark.parametrize("nested", [False, True])
def test_shuffle_joins_above_the_broadcast_limit_give_the_same_result(spark, sf001, monkeypatch, nested):
    from staylens.plans import recommend_stage
    from staylens.sources import tables
    from tests import frames

    def run():
        return recommend_stage.recommendations(spark, tables.profiles(spark, sf001), tables.monthly_feed(spark, sf001),
                                               tables.reviews(spark, sf001), nested=nested)

    hinted = run()
    assert "strategy=broadcast" in hinted._jdf.queryExecution().analyzed().toString()
    broadcast = frames.spark_rows(hinted)
    monkeypatch.setattr(rc, "BROADCAST_ROW_LIMIT", 0)
    shuffled = run()
    # no side is forced to every task, and size-based broadcasting is off as well, so
    # the joins on hit_code and hotel_id run as shuffle joins
    assert "strategy=broadcast" not in shuffled._jdf.queryExecution().analyzed().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = frames.spark_rows(shuffled)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not any(frames.diff(rows, broadcast))


def test_profile_sharing_counts_equal_hit_vectors(spark, scratch):
    import os

    from staylens.plans import recommend_stage
    # made-up profiles: two wish only for a pool (equal hit vectors), one has no wish,
    # one is null, and one profile is re-saved with a new description
    rows = [("P1", "Wants a pool.", "2024-01-01 00:00:00"), ("P2", "pool please", "2024-01-01 00:00:00"),
            ("P3", "Just passing through.", "2024-01-01 00:00:00"), ("P4", None, "2024-01-01 00:00:00"),
            ("P5", "Budget trip.", "2024-01-01 00:00:00"), ("P5", "A clean room.", "2024-02-01 00:00:00")]
    (spark.createDataFrame(rows, "profile_id string, description string, ts string")
     .select("profile_id", "description", F.to_timestamp("ts").alias("updated_at"))
     .write.parquet(os.path.join(scratch, "traveler_profiles.parquet")))
    row = recommend_stage.profile_sharing(spark, scratch).first()
    # vectors: pool (P1, P2), none (P3, P4), clean (P5)
    assert (row.profiles, row.distinct_hit_vectors) == (5, 3)
    assert row.profiles_per_vector == pytest.approx(5 / 3)
