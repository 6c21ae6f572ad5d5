"""Append-only, batch-keyed Parquet logs.

A log is a folder of ``batch_id=<n>`` partitions. Writing a batch replaces exactly
its own partition, so applying the same batch again leaves the log unchanged and a
job stopped half-way can simply be rerun. Readers see every batch; keyed views
(latest version per key) are computed on read with one aggregation, which is the
same de-duplication the batch stages apply to raw input anyway. Appending costs
only the size of the batch, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])


def append(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the log at ``path`` (idempotent)."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={int(batch_id)}")


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches of the log with their ``batch_id``; empty when nothing was
    written yet."""
    full = with_batch(schema)
    try:
        return spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def before(log: DataFrame, batch_id: int) -> DataFrame:
    """Batches strictly before ``batch_id`` (partition pruning on the folder
    names)."""
    return log.filter(F.col(BATCH) < F.lit(int(batch_id)))
