"""Streaming maintenance of the hourly weather table from arriving stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from berthwise import schemas
from berthwise.operators import weather as weather_ops

WEATHER_STATE_DDL = (
    "port_id string, time timestamp, latitude double, longitude double, weather_score double, "
    "fetched_at timestamp, response_id bigint"
)


def read_weather_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored weather responses arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(schemas.WEATHER_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _versions(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except Exception:  # no version written yet
        return None


def latest_version_before(spark: SparkSession, table: str, batch_id: int | None = None) -> DataFrame:
    """The newest complete version of the weather state table (before ``batch_id`` when given)."""
    versions = _versions(spark, table)
    if versions is None:
        return spark.createDataFrame([], WEATHER_STATE_DDL)
    if batch_id is not None:
        versions = versions.where(F.col("version") < batch_id)
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return spark.createDataFrame([], WEATHER_STATE_DDL)
    return versions.where(F.col("version") == newest).drop("version")


def merge_weather_batch(spark: SparkSession, batch: DataFrame, table: str, rejects: str, batch_id: int) -> None:
    """Fold one batch of raw responses into the weather state table at ``table``.

    Every micro-batch writes a new version folder (``version=<batch id>``) from
    the newest version before it, so a batch replayed after a failure rebuilds
    exactly its own version and an interrupted write never loses earlier
    winners. Rejected responses of the batch go to their own folder under
    ``rejects``. The merge keeps the latest usable response per port and hour;
    an earlier fetch arriving later never replaces a winner.
    """
    weather_ops.weather_rejects(batch).write.mode("overwrite").parquet(f"{rejects.rstrip('/')}/batch_id={batch_id}")
    existing = latest_version_before(spark, table, batch_id)
    merged = weather_ops.upsert_weather(existing, batch)
    merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/version={batch_id}")


def start_weather_latest(
    stream: DataFrame, table: str, rejects: str, checkpoint: str, available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the weather table current from a stream of stored responses."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_weather_batch(spark, batch, table, rejects, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_weather_table(spark: SparkSession, table: str) -> DataFrame:
    """The maintained weather table (its newest version) in the weather-table columns."""
    return latest_version_before(spark, table).select(*weather_ops.WEATHER_COLUMNS)


def read_weather_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    return spark.read.parquet(rejects).select("response_id", "port_id", "fetched_at", F.col("reason"))
