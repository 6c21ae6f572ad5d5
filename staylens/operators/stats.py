"""Exact order statistics without gathering a column into one task.

``percentile`` would merge every distinct value of the column in a single task.
Here an approximate quantile (bounded-memory sketch, partially aggregated) gives a
value whose rank is within n / accuracy of the wanted rank; one counting pass fixes
its exact rank, and the few values between it and the wanted rank are fetched with
an ordered ``limit`` (a per-task top-k). The result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 1_000_000


def value_at_ranks(df: DataFrame, col: str, ranks: list[int]) -> dict[int, float]:
    """Values of ``col`` (nulls excluded) at the given 0-based ascending ranks."""
    values = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    n = values.count()
    if n == 0 or not ranks:
        return {}
    probs = [min(1.0, max(0.0, r / max(n - 1, 1))) for r in ranks]
    approx = values.agg(F.percentile_approx("v", probs, ACCURACY).alias("q")).first()["q"]
    counts = values.agg(*[F.sum((F.col("v") < F.lit(a)).cast("long")).alias(f"lt{i}") for i, a in enumerate(approx)],
                        *[F.sum((F.col("v") <= F.lit(a)).cast("long")).alias(f"le{i}") for i, a in enumerate(approx)]
                        ).first()
    out = {}
    for i, (r, a) in enumerate(zip(ranks, approx)):
        lt, le = counts[f"lt{i}"], counts[f"le{i}"]
        if lt <= r < le:
            out[r] = float(a)
        elif r >= le:
            k = r - le + 1
            out[r] = float(values.filter(F.col("v") > F.lit(a)).orderBy("v").limit(k).agg(F.max("v")).first()[0])
        else:
            k = lt - r
            out[r] = float(values.filter(F.col("v") < F.lit(a)).orderBy(F.desc("v")).limit(k)
                           .agg(F.min("v")).first()[0])
    return out


def exact_percentiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Percentiles with linear interpolation between order statistics (the method of
    numpy's default and of Spark's exact ``percentile``)."""
    n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return [None for _ in probs]
    positions = [(n - 1) * p for p in probs]
    needed = sorted({math.floor(x) for x in positions} | {math.ceil(x) for x in positions})
    at = value_at_ranks(df, col, needed)
    result = []
    for x in positions:
        lo, hi = at[math.floor(x)], at[math.ceil(x)]
        frac = x - math.floor(x)
        result.append(lo + (hi - lo) * frac)
    return result
