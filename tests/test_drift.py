"""Trend slope, seasonal leave-one-out check and summary."""

import numpy as np
import pytest

from staylens.operators import drift


def _feed(spark, rows):
    return spark.createDataFrame(rows, "hotel_id string, aspect string, year_month string, "
                                       "avg_sentiment_score double, review_count bigint")


def test_weighted_slope_example(spark):
    rows = [("H1", "value", "2021-01", 0.1, 4), ("H1", "value", "2021-02", 0.2, 1),
            ("H1", "value", "2021-04", -0.3, 9), ("H1", "value", "2021-05", 0.4, 2),
            ("H2", "value", "2021-01", 0.5, 3), ("H2", "value", "2021-06", 0.25, 8),
            ("H3", "value", "2021-01", 0.9, 5), ("H3", "value", "Unknown", 0.1, 5)]
    trend = {r.hotel_id: r for r in drift.sentiment_trend(drift.dated_feed(_feed(spark, rows))).collect()}
    assert trend["H1"].trend_slope == pytest.approx(-0.0537878788, abs=1e-10)
    assert trend["H1"].trend_direction == "declining"
    assert trend["H2"].trend_slope == pytest.approx(-0.05, abs=1e-12)
    assert (trend["H3"].trend_slope, trend["H3"].trend_direction) == (0.0, "stable")


def test_slope_matches_weighted_polyfit(spark):
    rng = np.random.default_rng(3)
    rows, expected = [], {}
    for h in range(30):
        months = sorted(rng.choice(60, size=int(rng.integers(2, 20)), replace=False))
        ys = rng.uniform(-1, 1, len(months))
        ns = rng.integers(1, 50, len(months))
        for m, y, n in zip(months, ys, ns):
            rows.append((f"H{h}", "service", f"{2019 + m // 12}-{m % 12 + 1:02d}", float(y), int(n)))
        x = np.array(months) - months[0]
        expected[f"H{h}"] = np.polyfit(x, ys, 1, w=np.sqrt(ns))[0]
    got = {r.hotel_id: r.trend_slope for r in drift.sentiment_trend(drift.dated_feed(_feed(spark, rows))).collect()}
    for h, slope in expected.items():
        assert got[h] == pytest.approx(slope, abs=1e-12)


def _season_rows(spark, scores):
    months = {"Winter": "2021-01", "Spring": "2021-04", "Summer": "2021-07", "Autumn": "2021-10"}
    return _feed(spark, [("H1", "location", months[s], v, 1) for s, v in scores.items()])


def test_seasonal_deviation_example(spark):
    feed = _season_rows(spark, {"Autumn": 0.5, "Spring": 0.2, "Summer": 0.3, "Winter": -0.6})
    dev = {r.season: r for r in drift.seasonal_deviation(drift.season_average(drift.dated_feed(feed))).collect()}
    assert dev["Autumn"].deviation_magnitude == pytest.approx(0.533333, abs=1e-6)
    assert dev["Spring"].deviation_magnitude == pytest.approx(0.133333, abs=1e-6)
    assert dev["Summer"].deviation_magnitude == pytest.approx(0.266667, abs=1e-6)
    assert dev["Winter"].deviation_magnitude == pytest.approx(0.933333, abs=1e-6)
    assert {s for s, r in dev.items() if r.is_anomalous_season} == {"Autumn", "Winter"}
    summary = drift.drift_summary(feed).collect()[0]
    assert summary.flagged_season == "Winter"
    assert summary.deviation_magnitude == pytest.approx(0.933333, abs=1e-6)


@pytest.mark.parametrize("scores,anomalous,deviation", [
    ({"Winter": 0.5, "Spring": 0.1, "Summer": 0.1, "Autumn": 0.1}, set(), None),
    ({"Winter": 0.5, "Spring": -0.5}, set(), {"Winter": 1.0, "Spring": 1.0}),
    ({"Winter": 0.5}, set(), {"Winter": 0.0}),
])
def test_seasonal_edge_cases(spark, scores, anomalous, deviation):
    feed = _season_rows(spark, scores)
    dev = {r.season: r for r in drift.seasonal_deviation(drift.season_average(drift.dated_feed(feed))).collect()}
    assert {s for s, r in dev.items() if r.is_anomalous_season} == anomalous
    if deviation:
        for s, d in deviation.items():
            assert dev[s].deviation_magnitude == pytest.approx(d, abs=1e-12)
    summary = drift.drift_summary(feed).collect()[0]
    assert summary.flagged_season is None and summary.deviation_magnitude == 0.0


def test_tie_goes_to_first_season(spark):
    feed = _season_rows(spark, {"Winter": 1.0, "Summer": -1.0, "Spring": 0.0, "Autumn": 0.0})
    summary = drift.drift_summary(feed).collect()[0]
    assert summary.flagged_season == "Summer"


def test_empty_feed_keeps_schema(spark):
    empty = _feed(spark, [])
    out = drift.drift_summary(empty)
    assert out.columns == ["hotel_id", "aspect", "trend_direction", "trend_slope", "flagged_season",
                           "deviation_magnitude"]
    assert out.count() == 0
