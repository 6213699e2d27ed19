"""Spark settings suited to these jobs on a cluster, sized from the ledger's size.

The library never changes session settings by itself; a job's launcher applies these
(``SparkSession.builder.config(map=cluster_settings(...))`` or ``--conf``).
"""

from __future__ import annotations

MB = 1024 * 1024


def cluster_settings(ledger_bytes: int, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Adaptive execution with skew handling, and shuffle sizing for ``ledger_bytes``.

    * Initial shuffle partitions aim at ``target_partition_bytes`` of input each; adaptive
      execution then coalesces small ones, so over-provisioning is cheap while too few
      partitions would spill.
    * Skewed join partitions are split at run time; the aggregates themselves are
      combined map-side, so a hub account never needs a single task to see its rows.
    * Broadcasts stay at the default size threshold, checked at run time on actual
      sizes, so a side that grows with the data falls back to a shuffle join.
    """
    partitions = max(200, int(ledger_bytes // target_partition_bytes) * 2)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
    }
