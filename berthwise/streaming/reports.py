"""Streaming jobs over arriving report rows: alerts and live port risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from berthwise import schemas
from berthwise.functions.risk import severity_band
from berthwise.functions.timefns import parse_time
from berthwise.operators.reporting import risk_alerts
from berthwise.sources.files import WHOLE_TEXT


def report_text_schema() -> T.StructType:
    """The report's CSV schema with ``time`` kept as text, so a bad time can be dropped, not failed."""
    return T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "time" else f.dataType) for f in schemas.REPORT.fields]
    )


def read_report_stream(
    spark: SparkSession, source: str, fmt: str = "csv", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Report rows arriving as files under ``source``; rows whose time does not parse are dropped."""
    reader = spark.readStream.schema(report_text_schema())
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, **WHOLE_TEXT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.format(fmt).load(source)
    return rows.withColumn("time", parse_time("time")).where(F.col("time").isNotNull())


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _write_ordered_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, replaced if the batch is replayed after a failure.
        ordered = batch.orderBy("time", "port_id")
        ordered.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return write


def start_alert_stream(
    reports: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Deliver one alert per report row, ordered by time then port within each micro-batch.

    Each micro-batch lands in its own folder under ``sink`` keyed by batch id;
    a replayed batch replaces its folder, so every alert is delivered once.
    """
    alerts = risk_alerts(reports)
    writer = alerts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_write_ordered_batch(sink))
    return _trigger(writer, available_now, interval).start()


write_alert_stream = start_alert_stream


def read_delivered_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts delivered so far, across micro-batches."""
    return spark.read.parquet(sink).select(*schemas.ALERTS.fieldNames())


def live_port_risk_state(reports: DataFrame, high: float = 0.5, medium: float = 0.3) -> DataFrame:
    """Running row count, peak risk and severity per port over report rows (batch or stream)."""
    agg = reports.groupBy("port_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.when(~F.isnan("total_system_risk"), F.col("total_system_risk"))).alias("peak_risk")
    )
    return agg.withColumn("severity", severity_band("peak_risk", high, medium))


live_port_risk = live_port_risk_state


def start_live_port_risk(
    reports: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep the per-port state table at ``table`` current as report rows arrive.

    The state store keeps one row per port and is checkpointed, so a restart
    continues the exact counts; the small per-port result replaces the table
    after every micro-batch.
    """
    state = live_port_risk_state(reports)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()
