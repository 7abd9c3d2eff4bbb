"""A nine-ping example with values checked by hand at every stage.

All rows are made up for the test. Three ports with latitude bands, three
routes, and two weather responses; coordinates are latitude-first already.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from berthwise import schemas
from berthwise.plans.pipeline import Inputs, RiskPipeline
from berthwise.plans.store import TableStore

UTC = dt.timezone.utc
DAY = "2024-01-01"

# (vessel, HH:MM, latitude, speed)
PINGS = [
    ("v1", "00:00", 51.5, 0.2),
    ("v1", "00:30", 51.5, 0.4),
    ("v1", "01:30", 53.0, 0.0),
    ("v2", "00:10", 40.7, 5.0),
    ("v2", "01:10", 40.7, 1.0),
    ("v2", "01:40", 39.0, 0.5),
    ("v3", "00:00", 34.0, 0.3),
    ("v3", "01:00", 20.0, 12.0),
    ("v3", "02:00", 34.0, 0.1),
]

ZONES = [
    ("PORT_A", "Port A", 51.6, -0.2, 50.0, 53.0, 1),
    ("PORT_B", "Port B", 40.6, -74.1, 39.0, 42.0, 2),
    ("PORT_C", "Port C", 34.1, -118.3, 33.0, 35.0, 3),
]

ROUTES = [(1, "PORT_C", "PORT_B", None, "coastal"), (2, "PORT_B", "PORT_A", None, "coastal"), (3, "PORT_C", "PORT_A", None, "coastal")]


def at(hhmm: str) -> dt.datetime:
    h, m = hhmm.split(":")
    return dt.datetime(2024, 1, 1, int(h), int(m), tzinfo=UTC)


def raw_positions(spark: SparkSession, pings=PINGS):
    rows = [
        (v, f"{DAY}T{t}:00", -10.0, lat, spd, None, None, None, None, at(t), f"rx/20240101/{t[:2]}.csv")
        for v, t, lat, spd in pings
    ]
    return spark.createDataFrame(rows, schemas.POSITION_REPORTS)


def responses(spark: SparkSession):
    rows = [
        (1, "PORT_A", 51.5, -0.12, at("00:05"), json.dumps({"wind": {"speed": 8.0}})),
        (2, "PORT_B", 40.7, -74.0, at("01:20"), json.dumps({"wind": {"speed": 20.0}})),
    ]
    return spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)


def example_pipeline(spark: SparkSession, store_root: str, pings=PINGS) -> RiskPipeline:
    inputs = Inputs(
        positions=raw_positions(spark, pings),
        weather_responses=responses(spark),
        port_zones=spark.createDataFrame(ZONES, schemas.PORT_ZONES),
        sea_routes=spark.createDataFrame(ROUTES, schemas.SEA_ROUTES),
    )
    return RiskPipeline(spark, inputs, TableStore(spark, store_root))
