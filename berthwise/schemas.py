"""Declared schemas of every dataset the model reads or writes. All fields are nullable."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw positions as CSV, bound by position: identifier, time text, latitude, longitude, speed.
RAW_POSITIONS_CSV = T.StructType(
    [
        T.StructField("mmsi", T.StringType()),
        T.StructField("base_date_time", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("sog", T.DoubleType()),
    ]
)

# Position reports as collected, one row per received message.
POSITION_REPORTS = T.StructType(
    [
        T.StructField("mmsi", T.StringType()),
        T.StructField("base_date_time", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("vessel_name", T.StringType()),
        T.StructField("nav_status", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

CLEAN_POSITIONS = T.StructType(
    [
        T.StructField("vessel_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("time", T.TimestampType()),
    ]
)

# Clean positions as stored: with the station that received them, in one folder per UTC day.
STORED_POSITIONS = T.StructType(
    [*CLEAN_POSITIONS.fields, T.StructField("station", T.StringType()), T.StructField("day", T.DateType())]
)

# The last in-port ping of each vessel, day and station.
LAST_PINGS = T.StructType(
    [
        T.StructField("vessel_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("port_id", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)

WEATHER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("port_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

WEATHER = T.StructType(
    [
        T.StructField("port_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("weather_score", T.DoubleType()),
    ]
)

PORT_ZONES = T.StructType(
    [
        T.StructField("port_id", T.StringType()),
        T.StructField("port_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("lat_min", T.DoubleType()),
        T.StructField("lat_max", T.DoubleType()),
        T.StructField("priority", T.IntegerType()),
    ]
)

SEA_ROUTES = T.StructType(
    [
        T.StructField("route_id", T.LongType()),
        T.StructField("src_port", T.StringType()),
        T.StructField("dst_port", T.StringType()),
        T.StructField("distance_nm", T.DoubleType()),
        T.StructField("lane_class", T.StringType()),
    ]
)

FEATURES = T.StructType(
    [
        T.StructField("port_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("avg_dwell", T.DoubleType()),
        T.StructField("vessel_count", T.LongType()),
        T.StructField("weather_score", T.DoubleType()),
        T.StructField("anomaly_score", T.DoubleType()),
    ]
)

GRAPH_RISK = T.StructType(
    [
        T.StructField("port_id", T.StringType()),
        T.StructField("final_risk", T.DoubleType()),
    ]
)

REPORT_COLUMNS = [
    "port_id",
    "time",
    "avg_dwell",
    "vessel_count",
    "weather_score",
    "anomaly_score",
    "graph_risk",
    "A_norm",
    "G_norm",
    "E_norm",
    "baseline_risk",
    "total_system_risk",
    "risk_delta",
    "high_risk_flag",
    "final_status",
    "temporal_risk",
]

REPORT = T.StructType(
    [
        T.StructField("port_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("avg_dwell", T.DoubleType()),
        T.StructField("vessel_count", T.LongType()),
        T.StructField("weather_score", T.DoubleType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("graph_risk", T.DoubleType()),
        T.StructField("A_norm", T.DoubleType()),
        T.StructField("G_norm", T.DoubleType()),
        T.StructField("E_norm", T.DoubleType()),
        T.StructField("baseline_risk", T.DoubleType()),
        T.StructField("total_system_risk", T.DoubleType()),
        T.StructField("risk_delta", T.DoubleType()),
        T.StructField("high_risk_flag", T.BooleanType()),
        T.StructField("final_status", T.StringType()),
        T.StructField("temporal_risk", T.DoubleType()),
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("port_id", T.StringType()),
        T.StructField("total_system_risk", T.DoubleType()),
        T.StructField("final_status", T.StringType()),
        T.StructField("threat", T.StringType()),
    ]
)
