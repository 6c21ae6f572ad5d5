"""Current versions of keyed rows.

Inputs carry re-sent versions (same key, later timestamp) and exact repeats. The
current version of a key is its row with the latest timestamp. It is found with one
aggregation per key: ``max`` over a struct that starts with the timestamp, so the
comparison is lexicographic and the remaining fields break ties between differing
rows deterministically. Keys are review or profile ids, so no group is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` (rows with a null
    key are kept as one group, like any other key value)."""
    others = [c for c in df.columns if c not in (key, order_by)]
    newest = F.max(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_newest")
    return (df.groupBy(key).agg(newest)
              .select(F.col(key), *[F.col(f"_newest.{c}").alias(c) for c in [order_by] + others])
              .select(*df.columns))


def current_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every review (by ingested_at); exact repeats once.

    With ``columns`` only those columns (plus review_id and ingested_at) are kept
    and compared, so a query that needs, say, the hotel name never reads the
    review text. Ties between differing versions with the same ingested_at then
    resolve on the kept columns only; either version is a valid current one.
    """
    if columns is not None:
        reviews = reviews.select("review_id", "ingested_at", *[c for c in columns if c not in
                                                               ("review_id", "ingested_at")])
    return latest_version(reviews, "review_id", "ingested_at")


def current_before_and_now(reviews: DataFrame, since: Column) -> DataFrame:
    """Reviews that are current now or were before the rows ingested from ``since`` on had
    arrived. ``runs`` says which: 'old', 'new' or, for most reviews, both."""
    version = F.struct("ingested_at", *[c for c in reviews.columns if c not in ("review_id", "ingested_at")])
    newest = reviews.groupBy("review_id").agg(F.max(version).alias("new"),
                                              F.max(F.when(F.col("ingested_at") < since, version)).alias("old"))

    def picked(version: str, *runs: str) -> Column:
        return F.struct(F.col(version).alias("v"), F.array(*map(F.lit, runs)).alias("runs"))
    versions = (F.when(F.col("new").eqNullSafe(F.col("old")), F.array(picked("new", "old", "new")))
                 .otherwise(F.array(picked("new", "new"), picked("old", "old"))))
    return (newest.select("review_id", F.explode(versions).alias("p")).filter("p.v IS NOT NULL")
            .select("review_id", "p.v.*", "p.runs"))


# Largest ``n`` whose key list is sent to every task in ``first_current``; above it the
# rows are matched to the keys with a shuffle join.
FIRST_KEYS_BROADCAST_LIMIT = 1_000_000


def first_current(df: DataFrame, key: str, order_by: str, n: int) -> DataFrame:
    """Current versions of the ``n`` smallest keys (nulls first), ordered by key.

    Every key has exactly one current version, so the keys are chosen first: only
    the key column is shuffled (with partial de-duplication) and a top-n picks them;
    then only the rows of those keys are de-duplicated, instead of the whole table.
    """
    keys = df.select(key).distinct().orderBy(F.asc_nulls_first(key)).limit(n)
    side = F.broadcast(keys) if n <= FIRST_KEYS_BROADCAST_LIMIT else keys
    rows = df.join(side, df[key].eqNullSafe(side[key]), "left_semi")
    return latest_version(rows, key, order_by).orderBy(F.asc_nulls_first(key))


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Latest version of every traveller profile (by updated_at)."""
    return latest_version(profiles, "profile_id", "updated_at")


def distinct_feed(feed: DataFrame) -> DataFrame:
    """Monthly feed rows with exact repeats removed.

    The feed is hash-partitioned on hotel_id once; the de-duplication and
    every later per-pair and per-hotel step (trend, seasons, hotel scores, hotel
    matrix) reuse that partitioning,
    so the feed is shuffled a single time. A hotel holds at most one row per aspect
    and calendar month (plus exact copies), so even the busiest hotel is a small key.
    """
    return feed.repartition("hotel_id").dropDuplicates()
