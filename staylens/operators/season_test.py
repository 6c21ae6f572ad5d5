"""Whether the seasons of a hotel aspect differ more than chance explains.

Each pair's monthly scores are ranked and compared by season (Kruskal-Wallis test). With
many pairs some differ by chance, so the p-values are adjusted for the number of tests
(Benjamini-Hochberg).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from staylens.operators.drift import PAIR
from staylens.sources.scratch import written

_erfc = np.vectorize(math.erfc, otypes=[float])


@F.pandas_udf(DoubleType())
def chi_squared_tail(h: pd.Series, freedom: pd.Series) -> pd.Series:
    """Upper tail of the chi-squared distribution with 1 to 3 degrees of freedom."""
    half = h / 2
    decay = np.exp(-half)
    odd = _erfc(np.sqrt(half)) + np.where(freedom == 3, 2 * np.sqrt(half / np.pi) * decay, 0)
    return pd.Series(np.where(freedom == 2, decay, odd))


def season_differences(dated: DataFrame) -> DataFrame:
    """One row per pair with at least two seasons: ``months``, ``seasons``, the statistic
    ``h`` corrected for ties, and ``p_value``. Keeps the partitioning of the monthly table."""
    score = "avg_sentiment_score"
    ties = F.count(F.lit(1)).over(Window.partitionBy(*PAIR, score))
    below = F.rank().over(Window.partitionBy(*PAIR).orderBy(score))
    ranked = dated.select(*PAIR, "season", ties.alias("ties"), (below + (ties - 1) / 2).alias("place"))
    seasons = ranked.groupBy(*PAIR, "season").agg(
        F.sum("place").alias("places"), F.count(F.lit(1)).alias("n"), F.sum(F.col("ties") * F.col("ties") - 1).alias("tied"))
    pairs = seasons.groupBy(*PAIR).agg(
        F.sum("n").alias("months"), F.count(F.lit(1)).cast("int").alias("seasons"),
        F.sum(F.col("places") * F.col("places") / F.col("n")).alias("spread"), F.sum("tied").alias("tied")).filter("seasons > 1")
    n = F.col("months")
    most_ties = n * n * n - n
    h = (12 * F.col("spread") / (n * (n + 1)) - 3 * (n + 1)) / (1 - F.col("tied") / most_ties)
    return (pairs.withColumn("h", F.when(F.col("tied") < most_ties, F.greatest(h, F.lit(0.0))).otherwise(0.0))
            .select(*PAIR, "months", "seasons", "h", chi_squared_tail("h", F.col("seasons") - 1).alias("p_value")))


def adjusted_for_tests(tests: DataFrame) -> DataFrame:
    """``tests`` with ``q_value``: the least p_value * tests / rank over this and all higher
    p-values. The rows are dealt into ranges of p_value; a range learns from the others only
    how many rows come before it and the least value after it, so no task sees all rows."""
    ranged = written(tests.repartitionByRange("p_value").withColumn("range", F.spark_partition_id()), "season-tests")
    first, last = Window.unboundedPreceding, Window.unboundedFollowing

    def over_ranges(value: Column, start: int, end: int) -> Column:
        return value.over(Window.orderBy("range").rowsBetween(start, end))
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(over_ranges(F.sum("n"), first, -1), F.lit(0)).alias("before"), over_ranges(F.sum("n"), first, last).alias("total"))
    own = Window.partitionBy("range")
    rank = F.col("before") + F.count(F.lit(1)).over(own.orderBy("p_value"))
    bounds = ranged.join(F.broadcast(sizes), "range").withColumn("bound", F.col("p_value") * F.col("total") / rank)
    after = bounds.groupBy("range").agg(F.min("bound").alias("least")).select(
        "range", over_ranges(F.min("least"), 1, last).alias("after"))
    here = F.min("bound").over(own.orderBy(F.desc("p_value")))
    return bounds.join(F.broadcast(after), "range").select(*tests.columns, F.least(here, "after").alias("q_value"))
