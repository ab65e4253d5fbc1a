"""Recommended Spark settings for running the bank's jobs on a cluster.

The jobs are written to be correct under any settings; these make them fast
and resilient at scale.  ``recommended_conf`` returns the settings, and
``apply_recommended`` sets those that the session has not set itself, so a
cluster's own choices always win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED: dict[str, str] = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    # Feed files are split into 256 MB tasks; line numbering works for any split size.
    "spark.sql.files.maxPartitionBytes": "256MB",
    # Streaming aggregations (per-account totals) keep large state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Export times carry no zone and are read as UTC; reports do not depend on this setting.
    "spark.sql.session.timeZone": "UTC",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED)


def apply_recommended(spark: SparkSession) -> dict[str, str]:
    """Set each recommended SQL setting the session leaves unset; returns what was set.

    Settings fixed at session start (such as the state store provider) are
    skipped once a session exists; pass them to the session builder instead.
    """
    applied = {}
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is not None and key in _explicit(spark):
            continue
        try:
            spark.conf.set(key, value)
            applied[key] = value
        except Exception:
            continue
    return applied


def _explicit(spark: SparkSession) -> set[str]:
    return {k for k, _ in spark.sparkContext.getConf().getAll()}
