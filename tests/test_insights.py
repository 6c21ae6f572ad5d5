"""Queries that learn from reviews or look for changes. Reviews and labels are made up for
the tests; learned results are checked on rows that the model has not learned from."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens import config, schemas
from staylens.operators import (aspect_model, change_points, curation, monthly, praise_match, reviews as rv, scorer_check,
                                season_test, stances)
from staylens.plans import insights
from staylens.sources import tables


def slow_cuts(y, w):
    """Every way to cut the series."""
    n = len(y)

    def cost(a, b):
        m = sum(x * v for x, v in zip(w[a:b], y[a:b])) / sum(w[a:b])
        return sum(x * (v - m) ** 2 for x, v in zip(w[a:b], y[a:b]))
    if n < 6 or max(y) - min(y) <= 1e-9:
        return [0]
    penalty, found = 2 * math.log(n) / n * cost(0, n), []
    for k in range(n // 3):
        for inner in itertools.combinations(range(3, n - 2), k):
            starts = [0, *inner]
            ends = [*inner, n]
            if all(b - a >= 3 for a, b in zip(starts, ends)):
                found.append((sum(map(cost, starts, ends)) + k * penalty, k, starts))
    least = min(found)[0]
    return min((k, starts) for total, k, starts in found if total <= least * (1 + 1e-9))[1]


def test_cuts():
    rng, pieces = random.Random(2), set()
    for n in [1, 3, 5, 6, 7, 9, 12, 14] * 12:
        levels = [rng.choice([-0.5, 0.0, 0.4]) for _ in range(4)]
        noise = rng.choice([0, 0.01, 0.3])
        y = [levels[i * 4 // n] + rng.gauss(0, noise) for i in range(n)]
        w = [rng.choice([1, 2, 50]) for _ in range(n)]
        expected = slow_cuts(y, w)
        assert change_points.cuts(np.array(y), np.array(w, float)) == expected
        assert change_points.cuts(np.array(y), np.array(w, float) * 2) == expected
        pieces.add(len(expected))
    assert {1, 2, 3} <= pieces


def test_change_points(spark):
    months = [f"2020-{m:02}" for m in range(1, 13)]
    rows = [("H1", "service", m, 0.5 if i < 5 else -0.25, 4) for i, m in enumerate(months)]
    rows += [("H1", "value", "2020-01", 0.1, 1), ("H2", "value", "2020-01", 0.1, 0)]
    feed = spark.createDataFrame(rows, "hotel_id string, aspect string, year_month string, avg_sentiment_score double, review_count long")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in change_points.change_points(feed.repartition(3)).collect()}
    assert found == {("H1", "service", 1): ("2020-01", "2020-05", 5, 0.5, None),
                     ("H1", "service", 2): ("2020-06", "2020-12", 7, -0.25, -0.75),
                     ("H1", "value", 1): ("2020-01", "2020-01", 1, 0.1, None)}


def test_learned_aspects(spark, sf01):
    found = insights.learned_aspect_tags(spark, sf01).cache()
    assert found.count() == found.select("sentence").distinct().count()
    tagged = found.filter(F.size("keyword_aspects") > 0)
    assert tagged.select(F.avg(F.array_contains("keyword_aspects", F.col("aspect")).cast("int"))).first()[0] >= 0.7
    assert not found.filter(~F.col("aspect").isin(*config.ASPECTS) | ~F.col("confidence").between(1e-9, 1)).count()
    again = insights.learned_aspect_tags(spark, sf01)
    assert found.exceptAll(again).count() == 0


def test_aspects_of_few_sentences(spark):
    rows = spark.createDataFrame([("the view.",), ("hello.",)], "sentence string")
    found = {r.sentence: r for r in aspect_model.learned_aspects(rows).collect()}
    assert found["the view."].keyword_aspects == ["location"] and found["hello."].keyword_aspects == []
    assert aspect_model.learned_aspects(rows.limit(0)).count() == 0
    left = rows.select(aspect_model.without_keywords(F.lit("the friendly staff at the front desks and rooms")))
    assert left.first()[0].split() == ["the", "at", "the", "front", "and"]


def test_scorer_comparison(spark, sf01):
    found = {r.scorer: r for r in insights.scorer_comparison(spark, sf01).collect()}
    labels = tables.labelled_sentences(spark, sf01).filter(F.upper("label").isin("POSITIVE", "NEGATIVE"))
    for r in found.values():
        assert r.sentences == labels.count() == r.true_positive + r.false_positive + r.true_negative + r.false_negative
        assert r.true_positive + r.false_negative == labels.filter(F.upper("label") == "POSITIVE").count()
        assert r.accuracy == (r.true_positive + r.true_negative) / r.sentences
    assert found["trained"].accuracy >= 0.8


def test_texts_are_not_scored_by_a_model_that_saw_them(spark):
    """Each text has a word of its own and a random label: only a model that saw it could know."""
    rng = random.Random(1)
    rows = [(f"{''.join(rng.choices('abcdefghij', k=12))}.", rng.choice(["POSITIVE", "negative"])) for _ in range(400)]
    labelled = spark.createDataFrame(rows + rows, "sentence string, label string")
    trained = scorer_check.scorer_comparison(labelled, folds=3).filter("scorer = 'trained'").first()
    assert trained.sentences == 800 and 0.35 < trained.accuracy < 0.65


def test_comparison_without_labels(spark):
    labelled = spark.createDataFrame([("fine.", "unsure")], "sentence string, label string")
    assert [(r.sentences, r.accuracy) for r in scorer_check.scorer_comparison(labelled, folds=2).collect()] == [(0, None)] * 2
    assert scorer_check.trusted_confidence(labelled) == (None, None)


def test_trusted_confidence(spark):
    rows = [("great.", "POSITIVE")] * 3 + [("great.", "NEGATIVE")] + [("great lovely.", "positive")] * 2 + [("not dirty.", "NEGATIVE")]
    labelled = spark.createDataFrame(rows + [("hello.", "NEGATIVE")], "sentence string, label string")
    # from 2/3 on 1 of 7 is wrong; from 3/4 on none, but that decides fewer than half
    assert scorer_check.trusted_confidence(labelled) == (2 / 3, 1 / 7)


REVIEW = "review_id string, hotel_id string, hotel_name string, rating int, review_date string, review_text string, ingested_at timestamp"


@pytest.fixture(scope="module")
def guests(spark):
    texts = [("H1", "2020-01-03", "Lovely pool. Lovely pool. Great staff."), ("H1", "2020-01-09", "Broken pool."),
             ("H1", "2020-02-01", "Lovely pool."), ("H1", "x", "Great pool! Nothing to add on the pool."),
             ("H2", "2020-01-01", "Fresh fruit. Fast wifi."), (None, "2020-01-01", "Broken pool."), ("H2", "2020-01-01", None)]
    rows = [(f"r{i}", hotel, None, 5, day, text) for i, (hotel, day, text) in enumerate(texts)]
    return spark.createDataFrame(rows, REVIEW.rpartition(",")[0]).withColumn("ingested_at", F.timestamp_seconds(F.lit(0)))


def test_contradictions(guests):
    (row,) = stances.contradictions(stances.review_stances(guests)).collect()
    assert tuple(row) == ("H1", "amenities", 2, 1, 1, 1 / 3, 1, "great pool!", "broken pool.")


def test_shared_praise(spark, guests):
    wanted = spark.createDataFrame([("H1", "amenities"), ("H2", "general")], "hotel_id string, aspect string")
    found = {(r.hotel_id, r.aspect): (r.quote, r.reviews) for r in stances.shared_praise(guests, wanted).collect()}
    assert found[("H1", "amenities")] == ("lovely pool.", 2) and found[("H2", "general")] == ("fresh fruit.", 1)


def test_praise_match(spark, guests, monkeypatch):
    profiles = spark.createDataFrame([("P1", "WIFI wifi, fast"), ("P2", "A pool"), ("P3", None), ("P4", "pool. a POOL"), ("P5", "xyz")],
                                     "profile_id string, description string").withColumn("updated_at", F.timestamp_seconds(F.lit(0)))
    found = [tuple(r) for r in praise_match.match_profiles(profiles, guests).orderBy("profile_id", "rank").collect()]
    assert [r[:3] for r in found] == [("P1", 1, "H2"), ("P2", 1, "H1"), ("P4", 1, "H1")]
    assert found[1][3] == found[2][3]
    monkeypatch.setattr(praise_match, "WORD_COLUMNS", 1)
    monkeypatch.setattr(praise_match, "BLOCK_ROWS", 1)
    assert [tuple(r) for r in praise_match.match_profiles(profiles, guests).orderBy("profile_id", "rank").collect()] == found
    assert praise_match.match_profiles(profiles, guests.limit(0)).count() == 0


def test_praise_vectors_are_not_copied_for_their_pairs(spark, monkeypatch):
    # reviews made up for the test: eight hotels with the same praise, one with another
    rows = [(f"r{i}", f"H{i}", None, 5, "2024-01-02", "Lovely pool." if i else "Fast wifi.", None) for i in range(9)]
    profiles = spark.createDataFrame([("P1", "pool", None), ("P2", "a pool, wifi", None)], schemas.TRAVELER_PROFILES)
    monkeypatch.setattr(praise_match, "BLOCK_ROWS", 1)
    found = praise_match.match_profiles(profiles, spark.createDataFrame(rows, schemas.HOTEL_REVIEWS), 3)
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r[:3] for r in found.orderBy("profile_id", "rank").collect()] == [
        ("P1", 1, "H1"), ("P1", 2, "H2"), ("P1", 3, "H3"), ("P2", 1, "H0"), ("P2", 2, "H1"), ("P2", 3, "H2")]


def slow_season_test(series):
    """Kruskal-Wallis statistic of (season, score) pairs, rank by rank."""
    values = [v for _, v in series]
    n = len(values)
    place = {v: sum(x < v for x in values) + (values.count(v) + 1) / 2 for v in values}
    if len(place) == 1:
        return 0.0
    total = 0.0
    for season in {s for s, _ in series}:
        own = [place[v] for s, v in series if s == season]
        total += len(own) * (sum(own) / len(own) - (n + 1) / 2) ** 2
    return 12 * total / (n * (n + 1)) / (1 - sum(values.count(v) ** 3 - values.count(v) for v in place) / (n ** 3 - n))


def test_season_differences(spark):
    rng, rows, series = random.Random(5), [], {}
    for hotel in range(60):
        months = rng.sample(range(1, 13), rng.choice([1, 2, 3, 6, 12]))
        lift = rng.choice([0, 0, 0.5])
        for m in months:
            season = config.SEASON_BY_MONTH[m]
            score = 0.5 if hotel % 9 == 0 else round(rng.random() / 4 + lift * (season == "Summer"), 1 + hotel % 2)
            rows.append((f"H{hotel}", "value", season, score))
            series.setdefault(f"H{hotel}", []).append((season, score))
    dated = spark.createDataFrame(rows, "hotel_id string, aspect string, season string, avg_sentiment_score double").repartition(5)
    found = {r.hotel_id: r for r in season_test.adjusted_for_tests(season_test.season_differences(dated)).collect()}
    assert set(found) == {h for h, s in series.items() if len({season for season, _ in s}) > 1}
    assert {r.seasons for r in found.values()} == {2, 3, 4}
    for hotel, r in found.items():
        assert r.months == len(series[hotel]) and r.h == pytest.approx(slow_season_test(series[hotel]), abs=1e-9)
    by_p = sorted(r.p_value for r in found.values())
    for r in found.values():
        expected = min(p * len(by_p) / sum(x <= p for x in by_p) for p in by_p if p >= r.p_value)
        assert r.q_value == pytest.approx(expected, abs=1e-12) and r.q_value >= r.p_value
    assert season_test.adjusted_for_tests(season_test.season_differences(dated.limit(0))).count() == 0


def test_chi_squared_tail(spark):
    # 5 % points of the distribution from a printed table
    points = spark.createDataFrame([(3.841, 1), (5.991, 2), (7.815, 3), (0.0, 3)], "h double, freedom int")
    found = [r[0] for r in points.select(season_test.chi_squared_tail("h", "freedom")).collect()]
    assert found == pytest.approx([0.05, 0.05, 0.05, 1], abs=1e-4)


def test_scores_of_aspect_rows_are_computed_once_when_filtered(spark):
    # a review made up for the test
    reviews = spark.createDataFrame([("r1", "h1", None, 5, "2024-01-02", "Great pool. Rude staff. A desk.", None)], schemas.HOTEL_REVIEWS)
    rows = stances.scored_aspect_rows(reviews).filter("score != 0.5")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(replace(") == 1
    assert {(r.aspect, r.score) for r in rows.collect()} == {("amenities", 2 / 3), ("service", -2 / 3)}


def test_neutral_class_is_scored_in_batches(spark, sf001):
    plan = insights.neutral_aware_sentiment(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "INSET" not in plan


def test_complaints_and_monthly_table_come_from_one_pass(spark):
    # reviews made up for the test; the second one has no hotel
    reviews = spark.createDataFrame([("r1", "h1", None, 1, "2024-01-02", "Rude staff. Rude staff.", None),
                                     ("r2", None, None, 1, "2024-01-03", "Rude staff.", None)], schemas.HOTEL_REVIEWS)
    keys = monthly.month_keys(rv.aspect_sentences(reviews))
    assert {tuple(r) for r in monthly.sentence_counts(keys).collect()} == {
        ("h1", "service", "2024-01", "rude staff.", 2), (None, "service", "2024-01", "rude staff.", 1)}
    assert [tuple(r) for r in monthly.sentiment_of_keys(keys).collect()] == [("h1", "service", "2024-01", -2 / 3, 1)]


def test_traveller_divide_cleans_the_text_once(spark, sf001):
    plan = insights.traveller_type_divide(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(") == 1


def test_traveller_divide_of_odd_reviews(spark):
    """Made-up reviews: re-sent and repeated ones, and some without a hotel, a text or words."""
    day = datetime(2024, 1, 1)
    rows = [("a", "H", "Our KIDS found the staff friendly and helpful.", 1), ("a", "H", "The staff was rude.", 0),
            ("b", "H", "The staff was rude. Not helpful!", 0), ("b", "H", "The staff was rude. Not helpful!", 0),
            ("c", None, "Kids: the staff was rude.", 0), ("d", "H", None, 0), ("e", "H", " ?! ", 0), ("f", "H", "Kids only.", 0)]
    reviews = spark.createDataFrame([(i, h, None, None, None, text, day + timedelta(days=n)) for i, h, text, n in rows],
                                    schemas.HOTEL_REVIEWS)
    assert [tuple(r) for r in stances.traveller_divide(reviews).collect()] == [
        ("H", "service", "family", 1, 1, 1.0, 0.0, 1.0, True)]


def test_runs_share_the_keys_of_their_common_reviews(spark):
    """Made-up reviews: one corrected, one late, one unchanged, one whose earlier version had no hotel."""
    early, late = datetime(2023, 5, 1), datetime(2024, 5, 1)
    rows = [("a", "H", "Rude staff. Rude staff.", early), ("b", "H", "Rude staff.", early), ("b", "H", "Great staff.", late),
            ("c", "H", "Rude staff.", late), ("d", None, "Rude staff.", early), ("d", "H", "Nice staff.", late), ("e", "H", None, late)]
    reviews = spark.createDataFrame([(i, h, None, None, "2022-03-04", text, at) for i, h, text, at in rows], schemas.HOTEL_REVIEWS)
    both = curation.current_before_and_now(reviews, F.lit(datetime(2024, 1, 1)))
    tagged = rv.tag_aspects(rv.sentences(rv.prepared(both, drop_null_hotel=True, keep=("runs",))))
    stored = []

    def reuse(keys):
        stored.extend(keys.collect())
        return keys
    found = {r.run: tuple(r)[1:] for r in monthly.monthly_sentiment(tagged, reuse=reuse, runs="runs").collect()}
    assert sum(r.key == "a" for r in stored) == 1  # although the review counts in both runs
    assert found == {"old": ("H", "service", "2022-03", pytest.approx(-2 / 3), 2),
                     "new": ("H", "service", "2022-03", pytest.approx((-2 / 3 * 3 + 2 / 3 + 1 / 2) / 5), 4)}
