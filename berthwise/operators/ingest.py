"""Ingestion of raw position reports: validation, clean pings, quarantine and feed quality."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise.functions.timefns import parse_event_time, seconds_between, utc_date, utc_hour
from berthwise.operators.sizing import broadcast_if_small

# Raw report columns and the clean ping columns they become.
POSITION_RENAMES = {
    "mmsi": "vessel_id",
    "base_date_time": "timestamp",
    "lat": "latitude",
    "lon": "longitude",
    "sog": "speed",
}

# Validation reasons, in the order they are checked.
MISSING_VESSEL = "missing_vessel"
BAD_TIME = "bad_time"
MISSING_POSITION = "missing_position"
BAD_SPEED = "bad_speed"


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def rejection_reason(
    mmsi: str = "mmsi", time_text: str = "base_date_time", lat: str = "lat", lon: str = "lon", sog: str = "sog",
    min_speed: float = 0.0,
) -> Column:
    """The first failing validation check of a raw report, or NULL when it passes."""
    return (
        F.when(F.col(mmsi).isNull(), F.lit(MISSING_VESSEL))
        .when(parse_event_time(time_text).isNull(), F.lit(BAD_TIME))
        .when(_missing(F.col(lat)) | _missing(F.col(lon)), F.lit(MISSING_POSITION))
        .when(_missing(F.col(sog)) | (F.col(sog) < F.lit(min_speed)), F.lit(BAD_SPEED))
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = POSITION_RENAMES) -> DataFrame:
    """Rename columns; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any required field is NULL or, for floating columns, NaN."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    cond = F.lit(True)
    for name in required:
        c = F.col(name)
        cond = cond & c.isNotNull()
        if name in floating:
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def add_lineage(df: DataFrame, source: str = "AIS", at: dt.datetime | None = None) -> DataFrame:
    """Add ``source`` and ``ingestion_time``; ``at`` pins the clock, else one run clock for all rows."""
    clock = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumns({"source": F.lit(source), "ingestion_time": clock})


def filter_valid_speed(df: DataFrame, min_speed: float = 0.0, speed: str = "speed") -> DataFrame:
    """Keep ``speed >= min_speed``; there is no upper bound and no coordinate check."""
    return df.where(F.col(speed) >= F.lit(min_speed))


def swap_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude", where: Column | None = None) -> DataFrame:
    """Exchange latitude and longitude on every row, or on rows that meet ``where`` (for longitude-first sources)."""
    if where is None:
        return df.withColumns({lat: F.col(lon), lon: F.col(lat)})
    exchanged = {to: F.when(where, F.col(of)).otherwise(F.col(to)) for to, of in ((lat, lon), (lon, lat))}
    return df.withColumns(exchanged)


def clean_positions(
    raw: DataFrame, source: str = "AIS", at: dt.datetime | None = None, min_speed: float = 0.0, more: Sequence[Column] = ()
) -> DataFrame:
    """Typed, validated pings with lineage and an hour key.

    Columns are taken by name (never swapped); a report is dropped without error
    when its identifier or time is missing or invalid, its position or speed is
    NULL or NaN, or its speed is below ``min_speed``. Repeated reports stay
    repeated. One narrow projection and filter: no shuffle. Columns in ``more`` are added.
    """
    ts = parse_event_time("base_date_time")
    clock = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return raw.where(rejection_reason(min_speed=min_speed).isNull()).select(
        F.col("mmsi").alias("vessel_id"),
        ts.alias("timestamp"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("sog").alias("speed"),
        F.lit(source).alias("source"),
        clock.alias("ingestion_time"),
        utc_hour(ts).alias("time"),
        *more,
    )


def station(source_file: str = "source_file") -> Column:
    """The receiving station: the collector file's name up to its first ``/``."""
    return F.substring_index(source_file, "/", 1)


def positions_to_store(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Clean pings with their ``station`` and the UTC ``day`` by which they are stored."""
    return clean_positions(raw, at=at, more=[station().alias("station")]).withColumn("day", utc_date("timestamp"))


QUARANTINE_COLUMNS = ["mmsi", "base_date_time", "lon", "lat", "sog", "received_at", "source_file"]


def position_quarantine(raw: DataFrame, min_speed: float = 0.0) -> DataFrame:
    """Every raw report that :func:`clean_positions` drops, with the first failing check."""
    reason = rejection_reason(min_speed=min_speed)
    return raw.select(*QUARANTINE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def ingest_quality_by_file(raw: DataFrame, min_speed: float = 0.0) -> DataFrame:
    """Per collector file: raw rows, rows kept and rows dropped by validation."""
    kept = rejection_reason(min_speed=min_speed).isNull()
    return (
        raw.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(kept, F.lit(1))).alias("clean_rows"),
        )
        .withColumn("dropped_rows", F.col("total_rows") - F.col("clean_rows"))
    )


MESSAGE_KEY = ["mmsi", "base_date_time", "lon", "lat", "sog"]


def _grouping_value(df: DataFrame, name: str) -> Column:
    """A column as grouping sees it: every NaN alike and -0.0 equal to 0.0."""
    c = F.col(name)
    if df.schema[name].dataType.typeName() in ("double", "float"):
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def duplicate_messages(raw: DataFrame, key: Sequence[str] = MESSAGE_KEY, max_broadcast_rows: int = 10_000_000) -> DataFrame:
    """Messages occurring more than once (NULL equals NULL, NaN equals NaN), with copies and files.

    Most messages are unique, so a first pass counts an 8-byte hash of each
    message (partially aggregated) and keeps the hashes seen twice, stored once
    with ``checkpoint()`` so the size check and the join read it instead of
    recomputing it; only rows with such a hash are grouped exactly. A hash
    collision only adds a candidate, which the exact grouping then drops.
    """
    hashed = raw.withColumn("_h", F.xxhash64(*[_grouping_value(raw, k) for k in key]))
    repeated = hashed.groupBy("_h").count().where(F.col("count") > 1).select("_h").checkpoint()
    candidates = hashed.join(broadcast_if_small(repeated, max_broadcast_rows), "_h", "left_semi")
    return (
        candidates.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
        .where(F.col("copies") > 1)
    )


def arrival_lag_quantiles(
    raw: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per receiving station: how late valid reports reach the collector, in seconds.

    The station is the ``source_file`` prefix before the first ``/``. Quantiles
    come from a mergeable sketch (``percentile_approx``), so no station's lags are
    ever held in one task; the count and maximum are exact.
    """
    ts = parse_event_time("base_date_time")
    valid = raw.where(rejection_reason().isNull()).select(
        station().alias("station"),
        seconds_between(ts, F.col("received_at")).alias("lag"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return (
        valid.groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("lag").alias("max_lag"),
            F.percentile_approx("lag", list(quantiles), accuracy).alias("_q"),
        )
        .select("station", "n", "max_lag", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
