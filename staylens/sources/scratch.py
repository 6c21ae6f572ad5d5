"""Intermediate tables that several branches or stages of a job read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from staylens.session import checkpoint_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the session's checkpoint folder
    and read it back: later branches reuse it, and it survives lost executors. The
    shuffle files behind it are freed at once, so a long job needs the disk of its
    largest step only."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/staylens-{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
