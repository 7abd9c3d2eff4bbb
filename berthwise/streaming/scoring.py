"""Continuous port risk scoring from arriving position reports.

Each micro-batch of raw reports is folded into the stored port-hour features
(only the vessels in the batch are recomputed), then graph risk and the report
are re-scored from the stored features. The fold is keyed by the stream's
checkpoint and batch id, so a micro-batch replayed after a failure is applied
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from berthwise.plans.incremental import upsert_features
from berthwise.plans.pipeline import RiskPipeline


def start_port_risk_scoring(
    stream: DataFrame, pipe: RiskPipeline, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep ``pipe``'s stored features, graph risk and report current as reports arrive."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_features(pipe, batch, batch_id=f"{checkpoint}#{batch_id}")
        pipe.rescore()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
