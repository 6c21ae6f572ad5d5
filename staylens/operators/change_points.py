"""Months in which the sentiment about a hotel aspect moved to a new level.

Each series is cut into segments of constant level so that the weighted squared distance
from the levels, plus a penalty for every cut, is least (optimal partitioning by dynamic
programming). A series has at most one row per calendar month, so a group is small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_ROWS = 3
SAME = 1e-9
SEGMENTS = ("hotel_id string, aspect string, segment int, first_month string, last_month string, months bigint, "
            "mean_score double, change double")


def cuts(y: np.ndarray, w: np.ndarray) -> list[int]:
    """Starts of the segments of series ``y`` with weights ``w``. Totals within a relative
    ``SAME`` are equal: fewer segments win, then earlier cuts."""
    n = len(y)
    if n < 2 * MIN_ROWS or y.max() - y.min() <= SAME:
        return [0]
    y, w = y - np.average(y, weights=w), w / w.sum()
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (w, w * y, w * y * y)]
    weight, first, second = (s[None, :] - s[:, None] for s in sums)  # of rows i to j (exclusive)
    allowed = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None] >= MIN_ROWS
    cost = np.where(allowed, np.maximum(second - first ** 2 / np.where(allowed, weight, 1), 0), np.inf)
    penalty = 2 * np.log(n) / n * cost[0, n]
    rest = [cost[:, n]]  # least cost from row i on, by number of segments
    while len(rest) < n // MIN_ROWS:
        rest.append((cost + rest[-1][None, :]).min(1))
    totals = np.array([r[0] for r in rest]) + penalty * np.arange(len(rest))
    segments = int(np.flatnonzero(totals <= totals.min() * (1 + SAME))[0])
    starts, spent = [0], penalty * segments
    for left in range(segments - 1, -1, -1):
        through = spent + cost[starts[-1]] + rest[left]
        starts.append(int(np.flatnonzero(through <= totals.min() * (1 + SAME))[0]))
        spent += cost[starts[-2], starts[-1]]
    return starts


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("year_month")
    y, w = series["avg_sentiment_score"].to_numpy(float), series["review_count"].to_numpy(float)
    months = series["year_month"].to_numpy()
    starts = cuts(y, w)
    ends = [*starts[1:], len(y)]
    levels = [float(np.average(y[a:b], weights=w[a:b])) for a, b in zip(starts, ends, strict=True)]
    return pd.DataFrame({
        "hotel_id": series["hotel_id"].iloc[0], "aspect": series["aspect"].iloc[0], "segment": range(1, len(starts) + 1),
        "first_month": months[starts], "last_month": [months[b - 1] for b in ends],
        "months": [b - a for a, b in zip(starts, ends, strict=True)], "mean_score": levels,
        "change": [None, *np.diff(levels)]})


def change_points(dated: DataFrame) -> DataFrame:
    """Segments of every hotel aspect of a dated, de-duplicated monthly table."""
    series = dated.filter("review_count > 0").select("hotel_id", "aspect", "year_month", "avg_sentiment_score", "review_count")
    return series.groupBy("hotel_id", "aspect").applyInPandas(_segments, SEGMENTS)
