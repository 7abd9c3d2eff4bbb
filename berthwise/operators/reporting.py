"""Queries over the stored risk report: KPIs, detection, tiers, trends, alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthwise.functions.risk import above, severity_band, threat_label
from berthwise.functions.timefns import hours_between, utc_date
from berthwise.operators.sizing import broadcast_if_small

TIERS = ("STABLE", "ELEVATED", "CRITICAL")


def order_report(df: DataFrame, by: Sequence[str] = ("port_id", "time")) -> DataFrame:
    """Order rows for export (by port and time) or for the feed (by time)."""
    return df.orderBy(*by)


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; pass ``order`` for a repeatable result."""
    return (df.orderBy(*order) if order else df).limit(n)


def _risk_order(risk: str = "total_system_risk") -> list:
    return [F.desc_nulls_last(risk), F.asc("time"), F.asc("port_id")]


def top_risk(df: DataFrame, k: int = 1, risk: str = "total_system_risk") -> DataFrame:
    """The ``k`` highest-risk rows over all history (missing risk last; ties by time, port)."""
    return df.orderBy(*_risk_order(risk)).limit(k)


def top_risk_rows(report: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` port-hours by total risk with their 1-based rank (a top-k sort, no global sort)."""
    top = top_risk(report, k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_risk_order())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "port_id", "time", "total_system_risk", "final_status"
    )


def report_kpis(report: DataFrame) -> DataFrame:
    """One row: the number of scored port-hours and the riskiest port with its risk."""
    n = report.agg(F.count(F.lit(1)).alias("data_points"))
    top = top_risk(report, 1).select(F.col("port_id").alias("top_port"), F.col("total_system_risk").alias("top_risk"))
    return n.join(F.broadcast(top), how="left").select("data_points", "top_port", "top_risk")


def network_induced_risks(report: DataFrame, threshold: float = 0.2, digits: int = 6) -> DataFrame:
    """Distinct ``(port_id, risk, delta)`` where the network term exceeds the threshold.

    Values are rounded before ``distinct`` so subtraction noise does not split a port.
    """
    rows = report.where(above("risk_delta", threshold))
    return rows.select(
        "port_id",
        F.round("total_system_risk", digits).alias("total_system_risk"),
        F.round("risk_delta", digits).alias("risk_delta"),
    ).distinct()


def node_peak_risk(nodes: DataFrame, report: DataFrame) -> DataFrame:
    """Peak total risk per topology node: 0 for a node without report rows, NULL if all its risk is NULL."""
    peaks = report.groupBy("port_id").agg(
        F.max("total_system_risk").alias("peak_risk"), F.count(F.lit(1)).alias("_rows")
    )
    joined = nodes.join(peaks, "port_id", "left")
    return joined.select(
        "port_id", F.when(F.col("_rows").isNull(), F.lit(0.0)).otherwise(F.col("peak_risk")).alias("peak_risk")
    )


def node_severity(nodes: DataFrame, report: DataFrame, high: float = 0.5, medium: float = 0.3) -> DataFrame:
    """Peak risk and a HIGH / MEDIUM / LOW band for every topology node."""
    return node_peak_risk(nodes, report).withColumn("severity", severity_band("peak_risk", high, medium))


def first_detection(report: DataFrame) -> DataFrame:
    """Earliest flagged hour per port (never-flagged ports are absent)."""
    return report.where(F.col("high_risk_flag")).groupBy("port_id").agg(F.min("time").alias("first_detection"))


def hours_to_detection(report: DataFrame) -> DataFrame:
    """Per flagged port: first observed hour, first flagged hour and the hours between.

    One grouped aggregate: no per-port rescan of the report.
    """
    agg = report.groupBy("port_id").agg(
        F.min("time").alias("first_seen"),
        F.min(F.when(F.coalesce(F.col("high_risk_flag"), F.lit(False)), F.col("time"))).alias("first_detection"),
    )
    return agg.where(F.col("first_detection").isNotNull()).withColumn(
        "hours_to_detection", hours_between("first_seen", "first_detection")
    )


def port_risk_summary(report: DataFrame) -> DataFrame:
    """Per-port means of baseline risk, total risk and delta (NULLs skipped)."""
    return report.groupBy("port_id").agg(
        F.avg("baseline_risk").alias("mean_baseline_risk"),
        F.avg("total_system_risk").alias("mean_total_risk"),
        F.avg("risk_delta").alias("mean_risk_delta"),
    )


def current_port_status(report: DataFrame) -> DataFrame:
    """Each port's latest scored hour with its risk, tier, flag and smoothed risk."""
    latest = F.max(
        F.struct("time", "total_system_risk", "final_status", "high_risk_flag", "temporal_risk")
    ).alias("r")
    return report.groupBy("port_id").agg(latest).select(
        "port_id", "r.time", "r.total_system_risk", "r.final_status", "r.high_risk_flag", "r.temporal_risk"
    )


def status_distribution(report: DataFrame) -> DataFrame:
    """Rows and flagged rows per risk tier that occurs."""
    return report.groupBy("final_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("high_risk_flag"), F.lit(1))).alias("flagged")
    )


def port_status_counts(report: DataFrame) -> DataFrame:
    """Per port: hours in each tier and hours flagged high-risk."""
    aggs = [
        F.count(F.when(F.col("final_status") == t, F.lit(1))).alias(f"{t.lower()}_hours") for t in TIERS
    ]
    aggs.append(F.count(F.when(F.col("high_risk_flag"), F.lit(1))).alias("flagged_hours"))
    return report.groupBy("port_id").agg(*aggs)


def status_episodes(report: DataFrame) -> DataFrame:
    """Per port, maximal runs of consecutive scored hours in the same tier."""
    w = Window.partitionBy("port_id").orderBy("time")
    prev = F.lag("final_status").over(w)
    starts = report.select("port_id", "time", "final_status").withColumn(
        "_start", F.when(prev.isNull() | (prev != F.col("final_status")), F.lit(1)).otherwise(F.lit(0))
    )
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("port_id", "_run").agg(
        F.first("final_status").alias("final_status"),
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("rows"),
    ).drop("_run")


def port_smoothed_signal(
    report: DataFrame, rows: int = 5, value: str = "temporal_risk", key: str = "port_id"
) -> DataFrame:
    """Per port, trailing ``rows``-row mean of the smoothed risk (NULLs take a slot, not a weight)."""
    w = Window.partitionBy(key).orderBy("time").rowsBetween(-(rows - 1), 0)
    cols = [key, "time", value] if key == "port_id" else [key, "port_id", "time", value]
    return report.select(*cols, F.avg(value).over(w).alias("smoothed_signal"))


def global_row_numbers(
    df: DataFrame, order: Sequence[str] = ("time", "port_id"), bucket_of: str = "time", max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Add ``rn``, the 1-based position of each row in the total ``order``, without one-task windows.

    Rows are numbered within day buckets of ``bucket_of``; each bucket's offset
    is the running total of the bucket sizes, from a table with one row per day.
    """
    b = df.withColumn("_b", utc_date(bucket_of))
    sizes = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_b", "_off")
    offsets = broadcast_if_small(offsets, max_broadcast_rows)
    numbered = b.join(offsets, "_b").withColumn(
        "rn", F.col("_off") + F.row_number().over(Window.partitionBy("_b").orderBy(*order))
    )
    return numbered.drop("_b", "_off")


#: Rows of the system-wide trend that one task averages.
TREND_BLOCK = 4096


def smoothed_signal(
    report: DataFrame,
    rows: int = 5,
    value: str = "temporal_risk",
    order: Sequence[str] = ("time", "port_id"),
    by: str | None = None,
) -> DataFrame:
    """Trailing ``rows``-row mean of ``value`` across all ports in ``order``, or per ``by``.

    Across ports, rows are numbered in ``order`` and cut into blocks of ``TREND_BLOCK`` rows.
    Each block also gets the last rows of the one before it, so the whole report never sits
    in one task. With ``by`` (for example ``"port_id"``) the mean runs within each group,
    whose rows are bounded by the time span.
    """
    if by is not None:
        return port_smoothed_signal(report, rows, value, key=by)
    numbered = global_row_numbers(report.select("time", "port_id", value), order)
    block = F.floor(F.col("rn") / TREND_BLOCK)
    # The last rows of a block belong to the next one's means as well.
    blocks = F.array_distinct(F.array(block, F.floor((F.col("rn") + rows - 1) / TREND_BLOCK)))
    dealt = numbered.select("*", block.alias("_own"), F.explode(blocks).alias("_block"))
    trailing = Window.partitionBy("_block").orderBy("rn").rowsBetween(-(rows - 1), 0)
    means = dealt.withColumn("smoothed_signal", F.avg(value).over(trailing))
    return means.where("_own = _block").select("time", "port_id", value, "smoothed_signal")


def risk_alerts(df: DataFrame, threshold: float = 0.2) -> DataFrame:
    """One alert per row with a time: emit clock, time, port, risk, tier and threat label.

    Columns absent from the input take the defaults ``UNKNOWN``, ``0.0``, ``N/A`` and
    ``0.0`` (port, risk, status, delta); a missing value in a present column stays
    missing. Stateless, so it runs unchanged on a stream.
    """
    cols = set(df.columns)
    port = F.col("port_id") if "port_id" in cols else F.lit("UNKNOWN")
    risk = F.col("total_system_risk") if "total_system_risk" in cols else F.lit(0.0)
    status = F.col("final_status") if "final_status" in cols else F.lit("N/A")
    delta = F.col("risk_delta") if "risk_delta" in cols else F.lit(0.0)
    return df.where(F.col("time").isNotNull()).select(
        F.current_timestamp().alias("emitted_at"),
        F.col("time"),
        port.cast("string").alias("port_id"),
        risk.cast("double").alias("total_system_risk"),
        status.cast("string").alias("final_status"),
        threat_label(delta, threshold).alias("threat"),
    )


def daily_port_peak_risk(report: DataFrame) -> DataFrame:
    """Per port and UTC day: peak total risk, its hour and tier, hours scored and hours flagged.

    The peak hour is the earliest hour holding the day's largest non-NULL risk;
    a day with only NULL risk has NULL peak fields.
    """
    day = report.withColumn("day", utc_date("time"))
    ranked = F.max(
        F.struct(
            F.col("total_system_risk").isNotNull().alias("_has"),
            F.col("total_system_risk").alias("risk"),
            (-F.unix_micros("time")).alias("_neg_t"),
            F.col("time").alias("time"),
            F.col("final_status").alias("status"),
        )
    ).alias("_p")
    agg = day.groupBy("port_id", "day").agg(
        ranked,
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(F.col("high_risk_flag"), F.lit(1))).alias("flagged_hours"),
    )
    has = F.col("_p._has")
    return agg.select(
        "port_id",
        "day",
        F.when(has, F.col("_p.risk")).alias("peak_risk"),
        F.when(has, F.col("_p.time")).alias("peak_time"),
        F.when(has, F.col("_p.status")).alias("peak_status"),
        "hours",
        "flagged_hours",
    )
