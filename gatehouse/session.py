"""Session settings sized to the input, for running the jobs on a cluster.

Spark's defaults (200 shuffle partitions) fit neither a laptop sample nor a
100 TB history.  The jobs themselves set nothing; callers apply these
settings when they build the session or before a run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MiB = 1024 * 1024


def recommended_settings(input_bytes: int, total_cores: int, target_partition_mib: int = 256) -> dict[str, str]:
    """SQL settings for a job reading about ``input_bytes`` on ``total_cores`` cores.

    Shuffles start with enough partitions for about ``target_partition_mib``
    of input each (never fewer than twice the cores) and adaptive execution
    merges the small ones and splits skewed ones at run time.
    """
    partitions = max(2 * total_cores, -(-input_bytes // (target_partition_mib * MiB)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MiB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * MiB),
        "spark.sql.session.timeZone": "UTC",
        # Keeps what streams remember on disk instead of in the executors' memory.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
