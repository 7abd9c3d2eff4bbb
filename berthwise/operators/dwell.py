"""Per-ping gaps, weather fusion, stationary flag and dwell time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.functions.timefns import epoch_seconds
from berthwise.operators.sequences import previous_values
from berthwise.operators.sizing import broadcast_if_small

# Ping order within a vessel: time, then speed, then port (ties are otherwise unordered).
PING_ORDER = ("timestamp", "speed", "port_id")

DWELL_COLUMNS = [
    "port_id",
    "vessel_id",
    "timestamp",
    "time",
    "speed",
    "weather_score",
    "time_diff",
    "time_diff_hours",
    "is_stationary",
    "dwell_time",
]


def ping_gaps(zoned: DataFrame, key: str = "vessel_id", order: tuple[str, ...] = PING_ORDER) -> DataFrame:
    """Add ``time_diff`` (whole seconds since the vessel's previous in-port ping) and hours.

    Timestamps are floored to whole seconds before subtracting; the first ping
    of a vessel gets NULL. Sea pings must already be removed, so a gap may span
    a voyage. The sequence is cut into hour buckets (see ``sequences``).
    """
    df = zoned.withColumn("_sec", epoch_seconds("timestamp"))
    df = previous_values(df, key, "time", list(order), ["_sec"], monotone=True)
    diff = F.col("_sec") - F.col("prev__sec")
    return df.withColumns({"time_diff": diff, "time_diff_hours": diff / F.lit(3600.0)}).drop("_sec", "prev__sec")


def join_weather(pings: DataFrame, weather: DataFrame, max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """Left join on exact ``(port_id, time)``; never adds rows. Unmatched score is left NULL.

    The weather table has one row per port-hour, so it grows with ports and the
    time span only; it is broadcast after a size check.
    """
    w = broadcast_if_small(weather.select("port_id", "time", "weather_score"), max_broadcast_rows)
    return pings.join(w, ["port_id", "time"], "left")


def fill_missing_weather(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Unmatched weather counts as zero risk."""
    return df.withColumn("weather_score", F.coalesce(F.col("weather_score"), F.lit(value)))


def flag_stationary(df: DataFrame, below: float = 1.0) -> DataFrame:
    """``is_stationary`` is 1 when ``speed < below`` (speed 1 is moving), else 0."""
    return df.withColumn("is_stationary", F.when(F.col("speed") < F.lit(below), F.lit(1)).otherwise(F.lit(0)))


def dwell_time(df: DataFrame) -> DataFrame:
    """The gap in hours when stationary, else 0; NULL for a stationary first ping."""
    return df.withColumn(
        "dwell_time", F.when(F.col("is_stationary") == 1, F.col("time_diff_hours")).otherwise(F.lit(0.0))
    )


def stationary_gaps(zoned: DataFrame, speed_cut: float = 1.0, key: str = "vessel_id") -> DataFrame:
    """Each ping's gap to the one before, whether it is stationary, and its dwell time."""
    return dwell_time(flag_stationary(ping_gaps(zoned, key), speed_cut))


def dwell_pings(zoned: DataFrame, weather: DataFrame, speed_cut: float = 1.0) -> DataFrame:
    """Zoned pings fused with hourly port weather, with stationary flag and dwell time.

    The whole gap goes to the later ping's port and hour.
    """
    gaps = stationary_gaps(zoned.select("vessel_id", "timestamp", "time", "speed", "port_id"), speed_cut)
    return fill_missing_weather(join_weather(gaps, weather)).select(*DWELL_COLUMNS)
