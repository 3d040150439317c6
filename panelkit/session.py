"""Spark session settings suited to panel jobs, and a lineage-cutting helper."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Adaptive execution re-plans joins and partition counts at run time: small lookup tables
# become broadcasts only when their measured size allows it, skewed shuffle partitions of
# large areas are split, and many small post-aggregation partitions are merged.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a post-shuffle partition; with a generous spark.sql.shuffle.partitions the
    # planner merges small partitions up to this size and splits skewed ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "panelkit",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the panel defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse by several later jobs.

    With a checkpoint folder configured (``spark.checkpoint.dir``, a shared file system on a
    cluster) the rows are written there and the lineage is cut, so a lost executor costs a
    re-read rather than a recomputation. Without one the rows are persisted in memory and on
    local disk; lost blocks are then recomputed from the lineage.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or ``None`` when it is not set."""
    return spark.sparkContext.getCheckpointDir()
