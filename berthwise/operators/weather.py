"""Stored weather-service responses to an hourly weather score per port.

The winner of a port and hour is the latest usable response (by ``fetched_at``,
then the larger ``response_id``). It is chosen with ``max`` over a struct, which
Spark aggregates partially on each executor before the shuffle, so one busy
port-hour never gathers its responses in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.functions.timefns import utc_hour
from berthwise.functions.weather import reject_reason, weather_fields, weather_score

WEATHER_COLUMNS = ["port_id", "latitude", "longitude", "time", "weather_score"]
WEATHER_STATE_COLUMNS = ["port_id", "time", "latitude", "longitude", "weather_score", "fetched_at", "response_id"]


def parse_weather_payloads(responses: DataFrame) -> DataFrame:
    """Per response: ``usable``, ``wind_speed``, ``rain_1h`` and ``message``, ids copied."""
    f = weather_fields("payload")
    return responses.select(
        "response_id",
        "port_id",
        "fetched_at",
        f["usable"].alias("usable"),
        f["wind_speed"].alias("wind_speed"),
        f["rain_1h"].alias("rain_1h"),
        f["message"].alias("message"),
    )


def classify_weather_responses(responses: DataFrame) -> DataFrame:
    """All response columns plus the parsed fields and a ``reject_reason`` (NULL when usable)."""
    parsed = responses.withColumn("_f", weather_fields("payload"))
    return parsed.select(
        *responses.columns,
        F.col("_f")["usable"].alias("usable"),
        F.col("_f")["wind_speed"].alias("wind_speed"),
        F.col("_f")["rain_1h"].alias("rain_1h"),
        F.col("_f")["message"].alias("message"),
        reject_reason("_f").alias("reject_reason"),
    )


def weather_rejects(responses: DataFrame) -> DataFrame:
    """Responses that cannot be scored, with the reason."""
    c = classify_weather_responses(responses)
    return c.where(~F.col("usable")).select(
        "response_id", "port_id", "fetched_at", F.col("reject_reason").alias("reason")
    )


def scored_candidates(responses: DataFrame) -> DataFrame:
    """Every usable response as a scored candidate row for its port and hour."""
    c = classify_weather_responses(responses).where(F.col("usable"))
    return c.select(
        "port_id",
        utc_hour("fetched_at").alias("time"),
        "latitude",
        "longitude",
        weather_score("wind_speed", "rain_1h").alias("weather_score"),
        "fetched_at",
        "response_id",
    )


def latest_per_port_hour(candidates: DataFrame) -> DataFrame:
    """Keep the latest candidate per ``(port_id, time)``: max ``fetched_at``, then ``response_id``."""
    best = F.max(
        F.struct("fetched_at", "response_id", "latitude", "longitude", "weather_score")
    ).alias("w")
    return candidates.groupBy("port_id", "time").agg(best).select(
        "port_id",
        "time",
        F.col("w.latitude").alias("latitude"),
        F.col("w.longitude").alias("longitude"),
        F.col("w.weather_score").alias("weather_score"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.response_id").alias("response_id"),
    )


def weather_state(responses: DataFrame) -> DataFrame:
    """The weather table with the winner's ``fetched_at`` and ``response_id`` kept (for merges)."""
    return latest_per_port_hour(scored_candidates(responses))


def ingest_weather(responses: DataFrame) -> DataFrame:
    """One scored row per port and hour with a usable response: the weather table."""
    return weather_state(responses).select(*WEATHER_COLUMNS)


def upsert_weather(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw responses into a weather state table.

    Each port-hour keeps the latest usable response among the existing winner and
    the batch; port-hours outside the batch stay as they were. The merge is a
    max, so applying the same batch again changes nothing.
    """
    candidates = scored_candidates(batch).select(*WEATHER_STATE_COLUMNS)
    return latest_per_port_hour(existing.select(*WEATHER_STATE_COLUMNS).unionByName(candidates)).select(
        *WEATHER_STATE_COLUMNS
    )


def latest_weather_by_port(weather: DataFrame) -> DataFrame:
    """Each port's most recent scored weather hour."""
    w = F.max(F.struct("time", "weather_score")).alias("w")
    return weather.groupBy("port_id").agg(w).select(
        "port_id", F.col("w.time").alias("time"), F.col("w.weather_score").alias("weather_score")
    )
