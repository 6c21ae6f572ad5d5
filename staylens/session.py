"""Session settings the jobs are designed for.

The jobs never create a session themselves; callers pass one in. ``tuned_builder``
returns a builder with the settings the plans rely on: adaptive execution (runtime
broadcast choice, partition coalescing, skew-join splitting), UTC session time, a
disk-backed store for streaming state and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # keyed streaming state (one entry per current review) lives on local disk and is
    # checkpointed incrementally, not in executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def tuned_builder(master: str | None = None, app_name: str = "staylens",
                  shuffle_partitions: int | None = None) -> SparkSession.Builder:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Jobs that keep state between runs (merged tables, stream checkpoints, trained
    models) place it under this folder. It must be configured by the caller
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no checkpoint folder configured: set spark.checkpoint.dir to a folder "
            "shared by all executors")
    return found.rstrip("/")


def optional_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder when one is configured, else None."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        return None
