"""Session settings sized for the post lake's jobs.

The jobs leave physical choices to adaptive execution, which needs a sane
starting point: shuffle partitions sized from the input so each holds about
``target_partition_bytes``, skew-join splitting for hot tags and accounts,
and the RocksDB state store for streams whose de-duplication state holds
every distinct row seen.
"""

from __future__ import annotations

import math

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Spark settings for jobs reading about ``input_bytes`` on ``cores`` executor cores in total."""
    partitions = max(2 * cores, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }


def apply_conf(builder, conf: dict[str, str]):
    """Set every entry of ``conf`` on a ``SparkSession.Builder`` and return it."""
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder
