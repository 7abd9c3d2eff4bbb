"""A SparkSession configured for the model."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the model relies on: UTC display, adaptive execution with skew splitting.
MODEL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(app_name: str = "berthwise", master: str | None = None, **conf: str) -> SparkSession:
    """Build or get a session with the model's settings; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**MODEL_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def scale_conf(
    input_bytes: int, partition_bytes: int = 256 << 20, max_partitions: int = 100_000
) -> dict[str, str]:
    """Partition settings for a given input size, to pass to :func:`get_session`.

    Scans split files into ``partition_bytes`` pieces; shuffles start with
    enough partitions for that size (capped) and adaptive execution merges the
    small ones and splits skewed ones. Beyond 25 TB the cap lets tasks grow, to
    about 1 GB at 100 TB, as more partitions would cost more in tiny blocks.
    """
    parts = max(8, min(max_partitions, -(-int(input_bytes) // partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
