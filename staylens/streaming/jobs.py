"""Streams of raw review files into the curated tables.

Reviews arrive as Parquet files in a folder, in ingestion order. Each job is a
Structured Streaming query with a file source (offsets and the files of every
micro-batch are recorded in the checkpoint folder).

* ``stream_review_dedup``: a ``foreachBatch`` sink merges each micro-batch into the
  batch-keyed review log under its batch id.
* ``stream_monthly_sentiment``: the same kind of sink merges each micro-batch with
  ``IncrementalMonthly``: when a newer version of a review arrives, what the old version
  added to the monthly table is subtracted and the new one's added.
* ``stream_weekly_complaints``: the same with complaints per week of arrival, from which
  ``live_alerts`` reads sudden rises.
* ``monthly_deltas``: the same changes as a stream of rows, for other sinks. It keeps keyed
  state per review_id and calls Python once per review, so it suits small micro-batches.

All sinks are idempotent per batch id, so a restart that replays the last uncommitted
micro-batch gives exactly-once results: no row is lost or counted twice. No watermark is
used: late reviews (stays months before ingestion) and re-sent versions are merged
whenever they arrive.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staylens import schemas
from staylens.operators import complaint_alerts, monthly
from staylens.operators.incremental import DELTA_SCHEMA, IncrementalMonthly, review_table

# A review version: ingestion time (microseconds) first, then the other columns; the
# greatest version is current, nulls ranking lowest (as in the batch de-duplication).
VERSION_COLUMNS = ["ingested_us", "hotel_id", "hotel_name", "rating", "review_date", "review_text"]

STATE_SCHEMA = T.StructType([
    T.StructField("ingested_us", T.LongType()), T.StructField("hotel_id", T.StringType()),
    T.StructField("hotel_name", T.StringType()), T.StructField("rating", T.IntegerType()),
    T.StructField("review_date", T.StringType()), T.StructField("review_text", T.StringType()),
    T.StructField("contributions", T.StringType()),
])


def review_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None):
    reader = spark.readStream.schema(schemas.HOTEL_REVIEWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(stream, merge, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_review_dedup(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Current-review table fed by the stream (latest ingested_at per review_id)."""
    table = review_table(spark, table_path)
    return _run(review_stream(spark, source_dir, files_per_batch),
                lambda df, batch_id: table.merge(df, batch_id), checkpoint, available_now)


def _value(v):
    """A pandas cell as a plain Python value (None for a missing one)."""
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA:
        return None
    return v.item() if hasattr(v, "item") else v


def _rank(version: tuple) -> tuple:
    return tuple((0,) if v is None else (1, v) for v in version)


_DELTA_COLUMNS = [f.name for f in DELTA_SCHEMA.fields]
_RATING = VERSION_COLUMNS.index("rating")


def _add_deltas(out: dict[str, list], hotel_id: str | None, contributions: str, sign: int) -> None:
    for c in json.loads(contributions):
        for name, value in zip(_DELTA_COLUMNS, (hotel_id, c["aspect"], c["year_month"], sign * c["score_sum"],
                                                sign * c["rows"], sign)):
            out[name].append(value)


def merge_review_versions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keyed-state step of one review_id: keep the greatest version seen so far and
    emit the change of the monthly table when it changes (old contributions
    negated, new ones added). Exact repeats and older versions change nothing."""
    best = None
    for pdf in batches:
        columns = [pdf[c].tolist() for c in VERSION_COLUMNS + ["contributions"]]
        for row in zip(*columns):
            row = tuple(_value(v) for v in row)
            if row[_RATING] is not None:
                # an integer column with nulls reaches pandas as floats
                row = row[:_RATING] + (int(row[_RATING]),) + row[_RATING + 1:]
            if best is None or _rank(row[:-1]) > _rank(best[:-1]):
                best = row
    old = tuple(state.get) if state.exists else None
    if best is None or (old is not None and _rank(best[:-1]) <= _rank(old[:-1])):
        return
    out = {name: [] for name in _DELTA_COLUMNS}
    _add_deltas(out, best[1], best[-1], 1)
    if old is not None:
        _add_deltas(out, old[1], old[-1], -1)
    state.update(best)
    if out["aspect"]:
        yield pd.DataFrame(out)


def review_versions(stream: DataFrame, contributions=monthly.review_contributions) -> DataFrame:
    """Raw review rows as versions with their contributions (JSON text)."""
    columns = ["review_id", "ingested_us", "hotel_id", "hotel_name", "rating", "review_date", "review_text"]
    return (stream.select(*columns[:1], F.unix_micros("ingested_at").alias("ingested_us"), *columns[2:],
                          monthly.scored_sentences().alias("_sentences"))
            .select(*columns, F.to_json(contributions(F.col("_sentences"))).alias("contributions")))


def monthly_deltas(stream: DataFrame, contributions=monthly.review_contributions) -> DataFrame:
    """Changes of the monthly table caused by the reviews of the stream (keyed state
    per review_id, updated by every micro-batch)."""
    return review_versions(stream, contributions).groupBy("review_id").applyInPandasWithState(
        merge_review_versions, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def stream_monthly_sentiment(spark: SparkSession, source_dir: str, state_path: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True,
                             compact_every: int | None = 100,
                             contributions=monthly.review_contributions) -> StreamingQuery:
    """Monthly aspect sentiment kept up to date by the stream; read it with
    ``IncrementalMonthly(spark, state_path).table()``. Each micro-batch is merged under
    its batch id, so a replayed batch replaces its own output. Every ``compact_every``
    batches the table is written as a snapshot that later reads start from."""
    table = IncrementalMonthly(spark, state_path, adds=contributions)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(batch_id)

    return _run(review_stream(spark, source_dir, files_per_batch), merge, checkpoint, available_now)


def stream_weekly_complaints(spark: SparkSession, source_dir: str, state_path: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Weekly complaints per hotel and aspect kept up to date by the stream; read the
    warnings with ``live_alerts``, after any micro-batch."""
    return stream_monthly_sentiment(spark, source_dir, state_path, checkpoint, files_per_batch, available_now,
                                    contributions=complaint_alerts.weekly_contributions)


def live_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """Current warnings of ``stream_weekly_complaints``."""
    return complaint_alerts.alerts(IncrementalMonthly(spark, state_path).sums())
