"""Incremental maintenance of the curated tables.

* ``KeyedTable``: reviews or profiles merged batch by batch; the table is the
  latest version per key over all batches (insert new keys, replace older
  versions, exact repeats and reruns change nothing).
* ``IncrementalMonthly``: the monthly aspect sentiment kept up to date from new
  review batches without recomputing history. A batch only touches the reviews it
  carries: for each review whose current version changes, the old version's
  contributions (sum of signed scores, sentence rows, one review per (hotel,
  aspect, month)) are subtracted and the new version's added. Of the history only the
  ids are read, and the full rows of the reviews that were sent again. The stored table is
  the log of these per-(hotel, aspect, month) deltas; summing it gives exactly the
  full recompute, and months whose rows drop to zero disappear.
* ``refresh_recommendations``: recompute recommendations only for profiles that
  changed since the last run, or for all when hotel scores or names changed.

Batch ids order the batches; a batch sees only the batches before it, so any batch
can be rerun with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens import schemas
from staylens.operators import curation, recommend as rc, reviews as rv, scoring
from staylens.operators.monthly import MONTH_KEY, review_contributions, scored_sentences
from staylens.session import optional_checkpoint_dir
from staylens.sources import version_log
from staylens.sources.scratch import written

# Largest number of batch keys sent to every task for the lookup of prior versions;
# larger batches use a shuffle join.
BROADCAST_KEYS = 1_000_000


class KeyedTable:
    """Latest version per key of rows merged in batches."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order_by: str):
        self.spark, self.path, self.schema, self.key, self.order_by = spark, path, schema, key, order_by

    def log(self) -> DataFrame:
        return version_log.read(self.spark, self.path, self.schema)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch (rows kept as sent)."""
        version_log.append(batch.select([f.name for f in self.schema.fields]), self.path, batch_id)

    def current(self, log: DataFrame | None = None) -> DataFrame:
        rows = (self.log() if log is None else log).drop(version_log.BATCH)
        return curation.latest_version(rows, self.key, self.order_by)

    def rows_before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Rows that the batches before ``batch_id`` brought for the given distinct keys. The
        keys that occur there are found first, from the key column alone: they are few, so the
        whole rows of the log are filtered where they are read instead of being shuffled."""
        prior = version_log.before(self.log(), batch_id).drop(version_log.BATCH)
        known = keys.join(prior.select(self.key), self.key, "left_semi")
        if optional_checkpoint_dir(self.spark):
            known = written(known, "known-keys")
        side = F.broadcast(known) if known.count() <= BROADCAST_KEYS else known
        return prior.join(side, self.key, "left_semi")


def review_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.HOTEL_REVIEWS, "review_id", "ingested_at")


def profile_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, schemas.TRAVELER_PROFILES, "profile_id", "updated_at")


DELTA_SCHEMA = T.StructType([
    T.StructField("hotel_id", T.StringType()),
    T.StructField("aspect", T.StringType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("score_sum", T.DoubleType()),
    T.StructField("rows", T.LongType()),
    T.StructField("reviews", T.LongType()),
])


def contributions(reviews: DataFrame, scorer=scoring.lexicon_scorer) -> DataFrame:
    """Per (hotel, aspect, month): sum of signed scores, sentence rows and reviews of
    the given (one per id) review versions."""
    tagged = rv.aspect_sentences(reviews, drop_null_hotel=True)
    per_review = (scoring.score_tagged(tagged, scorer)
                  .groupBy(*MONTH_KEY, "review_id")
                  .agg(F.sum("sentiment_score").alias("score_sum"), F.count(F.lit(1)).alias("rows")))
    return per_review.groupBy(*MONTH_KEY).agg(F.sum("score_sum").alias("score_sum"),
                                              F.sum("rows").alias("rows"),
                                              F.count(F.lit(1)).alias("reviews"))


def _negate(df: DataFrame) -> DataFrame:
    return df.select(*MONTH_KEY, (-F.col("score_sum")).alias("score_sum"), (-F.col("rows")).alias("rows"),
                     (-F.col("reviews")).alias("reviews"))


class IncrementalMonthly:
    """Monthly aspect sentiment maintained from review batches.

    ``adds`` says what a review version adds, from its scored sentences (see
    ``monthly.review_contributions``). It serves the word-count scorer, an expression that
    needs no join; another ``scorer`` scores the distinct sentences of the changed reviews."""

    def __init__(self, spark: SparkSession, base: str, scorer=scoring.lexicon_scorer, adds=review_contributions):
        self.spark = spark
        self.reviews = review_table(spark, f"{base}/reviews")
        self.deltas_path = f"{base}/monthly_deltas"
        self.snapshots_path = f"{base}/monthly_snapshots"
        self.scorer, self.adds = scorer, adds

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of raw reviews: write its deltas, then the reviews."""
        batch = batch.select([f.name for f in schemas.HOTEL_REVIEWS.fields])
        changed = self._changed_versions(batch, batch_id)
        if self.scorer is scoring.lexicon_scorer:
            deltas = self._signed_contributions(changed)
        else:
            deltas = (_negate(contributions(changed.filter("sign < 0").drop("sign"), self.scorer))
                      .unionByName(contributions(changed.filter("sign > 0").drop("sign"), self.scorer)))
        sums = deltas.groupBy(*MONTH_KEY).agg(F.sum("score_sum").alias("score_sum"), F.sum("rows").alias("rows"),
                                              F.sum("reviews").alias("reviews"))
        version_log.append(sums, self.deltas_path, batch_id)
        self.reviews.merge(batch, batch_id)

    def _changed_versions(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Review versions that the batch makes current (``sign`` 1) and those that they
        replace (-1), found with one aggregation per review."""
        others = [c for c in batch.columns if c not in ("review_id", "ingested_at")]
        version = F.struct("ingested_at", *others)
        rows = batch.select("review_id", version.alias("sent"), F.lit(None).cast(batch.select(version).schema[0].dataType).alias("old"))
        if batch_id > 0:
            before = self.reviews.rows_before(batch_id, batch.select("review_id").distinct())
            rows = rows.unionByName(before.select("review_id", version.alias("sent"), version.alias("old")))
        newest = rows.groupBy("review_id").agg(F.max("sent").alias("new"), F.max("old").alias("old"))
        signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")),
                                   F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v"))))
        return (newest.filter(~F.col("new").eqNullSafe(F.col("old"))).select("review_id", signed.alias("s"))
                .filter("s.v IS NOT NULL").select("review_id", "s.sign", "s.v.*"))

    def _signed_contributions(self, versions: DataFrame) -> DataFrame:
        """What the versions add to the table or, with a negative ``sign``, take from it."""
        scored = versions.select("sign", "hotel_id", "review_date", F.unix_micros("ingested_at").alias("ingested_us"),
                                 scored_sentences().alias("sentences"))
        return (scored.select("sign", "hotel_id", F.explode(self.adds(F.col("sentences"))).alias("c"))
                .select("hotel_id", "c.aspect", "c.year_month", (F.col("sign") * F.col("c.score_sum")).alias("score_sum"),
                        (F.col("sign") * F.col("c.rows")).alias("rows"), F.col("sign").cast("long").alias("reviews")))

    def _newest_snapshot(self, through: int | None = None) -> tuple[DataFrame, int]:
        """The newest snapshot (up to batch ``through``) and the batch it covers;
        an empty table and -1 when there is none."""
        snapshots = version_log.read(self.spark, self.snapshots_path, DELTA_SCHEMA)
        if through is not None:
            snapshots = snapshots.filter(F.col(version_log.BATCH) <= F.lit(int(through)))
        newest = snapshots.agg(F.max(version_log.BATCH)).first()[0]
        if newest is None:
            return snapshots.limit(0).drop(version_log.BATCH), -1
        return snapshots.filter(F.col(version_log.BATCH) == F.lit(newest)).drop(version_log.BATCH), int(newest)

    def _sums_through(self, through: int | None = None) -> DataFrame:
        """Summed deltas per (hotel, aspect, month): the newest snapshot plus the
        batches after it (partition pruning skips the batches it covers)."""
        base, covered = self._newest_snapshot(through)
        deltas = version_log.read(self.spark, self.deltas_path, DELTA_SCHEMA)
        deltas = deltas.filter(F.col(version_log.BATCH) > F.lit(covered))
        if through is not None:
            deltas = deltas.filter(F.col(version_log.BATCH) <= F.lit(int(through)))
        return (base.unionByName(deltas.drop(version_log.BATCH))
                .groupBy(*MONTH_KEY).agg(F.sum("score_sum").alias("score_sum"), F.sum("rows").alias("rows"),
                                         F.sum("reviews").alias("reviews")))

    def compact(self, through_batch: int) -> None:
        """Write the summed table as of batch ``through_batch`` as a snapshot. Reads
        then start from the newest snapshot and add only later batches, so reading
        stays proportional to the table plus recent batches however many batches
        have been applied. Writing the same snapshot again replaces it. Nothing is
        deleted: the batches a snapshot covers stay in the log."""
        version_log.append(self.sums(through_batch), self.snapshots_path, through_batch)

    def sums(self, through: int | None = None) -> DataFrame:
        """What the current reviews add up to, as of batch ``through`` or now."""
        return self._sums_through(through).filter((F.col("rows") != 0) | (F.col("reviews") != 0))

    def table(self) -> DataFrame:
        """The monthly table: hotel_id, aspect, year_month, avg_sentiment_score,
        review_count."""
        sums = self._sums_through()
        return (sums.filter(F.col("rows") > 0)
                .select(*MONTH_KEY, (F.col("score_sum") / F.col("rows")).alias("avg_sentiment_score"),
                        F.col("reviews").alias("review_count")))


# --- recommendations ------------------------------------------------------------------

STORED_RECOMMENDATIONS = T.StructType(list(schemas.RECOMMENDATIONS.fields) + [
    T.StructField("profile_version", T.LongType()),
    T.StructField("inputs_version", T.StringType()),
])


def inputs_fingerprint(feed: DataFrame, names: DataFrame) -> str:
    """Order-independent fingerprint of the monthly feed and hotel names. It hashes rows
    as they were stored, since computed averages can differ in their last bits."""
    feed_h = F.xxhash64("hotel_id", "aspect", "year_month", "avg_sentiment_score", "review_count")
    name_h = F.xxhash64("hotel_id", "hotel_name")
    a = feed.agg(F.count(F.lit(1)), F.sum(F.pmod(feed_h, F.lit(2147483647)))).first()
    b = names.agg(F.count(F.lit(1)), F.sum(F.pmod(name_h, F.lit(2147483647)))).first()
    return f"{a[0]}-{a[1]}-{b[0]}-{b[1]}"


def refresh_recommendations(spark: SparkSession, profiles: DataFrame, feed: DataFrame, reviews: DataFrame,
                            store_path: str, run_id: int, recommend) -> int:
    """Refresh the stored recommendations; returns the number of profiles
    recomputed. ``recommend(profiles, feed, reviews)`` returns nested
    recommendations for the given profiles.

    What changed is decided against the runs before ``run_id``, so running it again
    replaces all that it wrote. Profiles that have left the input are stored as rows
    without a version, which takes them out of the table."""
    current = curation.current_profiles(profiles).withColumn(
        "profile_version", F.xxhash64("description", "updated_at"))
    feed_rows = curation.distinct_feed(feed)
    names = rc.hotel_names(curation.current_reviews(reviews, ["hotel_id", "hotel_name"]),
                           rc.hotel_aspect_scores(feed_rows).select("hotel_id"))
    fingerprint = inputs_fingerprint(feed_rows, names)
    stored = _latest(version_log.before(version_log.read(spark, store_path, STORED_RECOMMENDATIONS), run_id))
    valid = stored.filter(F.col("inputs_version") == F.lit(fingerprint))
    changed = current.join(valid.select("profile_id", "profile_version"), ["profile_id", "profile_version"], "left_anti")
    columns = [f.name for f in STORED_RECOMMENDATIONS.fields]
    rows = stored.join(current, "profile_id", "left_anti").select(
        "profile_id", *(F.lit(None).cast(f.dataType).alias(f.name) for f in STORED_RECOMMENDATIONS.fields[1:]))
    n = changed.count()
    if n:
        fresh = (recommend(changed.drop("profile_version"), feed, reviews)
                 .join(changed.select("profile_id", "profile_version"), "profile_id")
                 .withColumn("inputs_version", F.lit(fingerprint)))
        rows = fresh.select(columns).unionByName(rows)
    version_log.append(rows, store_path, run_id)
    return n


def _latest(log: DataFrame) -> DataFrame:
    """Latest row per profile, without profiles that have left."""
    return (curation.latest_version(log, "profile_id", version_log.BATCH).drop(version_log.BATCH)
            .filter(F.col("profile_version").isNotNull()))


def stored_recommendations(spark: SparkSession, store_path: str) -> DataFrame:
    """Latest stored row per current profile."""
    log = version_log.read(spark, store_path, STORED_RECOMMENDATIONS)
    return _latest(log).select([f.name for f in schemas.RECOMMENDATIONS.fields])
