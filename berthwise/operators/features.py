"""Hourly port features and the global dwell anomaly score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURE_COLUMNS = ["port_id", "time", "avg_dwell", "vessel_count", "weather_score", "anomaly_score"]
# Sums behind the features. They are whole numbers, so pings added and taken away again leave no trace.
FEATURE_SUM_COLUMNS = ["port_id", "time", "dwell_seconds", "dwell_n", "vessel_count"]


def attach_global_stats(df: DataFrame, **aggs) -> DataFrame:
    """Make whole-table statistics available on every row (one-row broadcast join)."""
    stats = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
    return df.crossJoin(F.broadcast(stats))


def port_hour_sums(gaps: DataFrame, sign: Column | None = None) -> DataFrame:
    """Per port and hour: seconds and number of the dwell times that are known, and the ping count.

    Each ping counts ``sign`` times (once by default), so that one pass can add and take away.
    """
    one = (F.lit(1) if sign is None else sign).cast("long")
    seconds = F.when((F.col("is_stationary") == 1) & F.col("time_diff").isNotNull(), F.col("time_diff")).otherwise(0)
    return gaps.groupBy("port_id", "time").agg(
        F.sum(one * seconds).alias("dwell_seconds"),
        F.sum(F.when(F.col("dwell_time").isNotNull(), one).otherwise(0)).alias("dwell_n"),
        F.sum(one).alias("vessel_count"),
    )


def features_from_sums(sums: DataFrame, weather: DataFrame) -> DataFrame:
    """``avg_dwell`` (NULL when all dwell is NULL), ping count and weather score, 0 where no weather is known.

    ``vessel_count`` counts pings, not vessels.
    """
    joined = sums.join(weather.select("port_id", "time", "weather_score"), ["port_id", "time"], "left")
    return joined.select(
        "port_id",
        "time",
        F.when(F.col("dwell_n") > 0, F.col("dwell_seconds") / F.lit(3600.0) / F.col("dwell_n")).alias("avg_dwell"),
        "vessel_count",
        F.coalesce("weather_score", F.lit(0.0)).alias("weather_score"),
    )


def dwell_anomaly(features: DataFrame, column: str = "avg_dwell", out: str = "anomaly_score") -> DataFrame:
    """Global z-score of ``column`` with the sample deviation over all rows, unweighted.

    NULL for a NULL value, or when the deviation is NULL (one row) or zero.
    """
    with_stats = attach_global_stats(
        features, _m=F.avg(column), _s=F.stddev_samp(column)
    )
    z = F.when(F.col("_s") != 0, (F.col(column) - F.col("_m")) / F.col("_s"))
    return with_stats.withColumn(out, z).drop("_m", "_s")


def top_dwell_anomalies(features: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` port-hours with the highest anomaly score (ties by time, then port), ranked."""
    order = [F.desc("anomaly_score"), F.asc("time"), F.asc("port_id")]
    top = features.where(F.col("anomaly_score").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "port_id",
        "time",
        "avg_dwell",
        "vessel_count",
        "anomaly_score",
    )
