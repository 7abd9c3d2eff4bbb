"""Where vessels come close to each other, and where they really stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.functions.geo import great_circle_nm, on_globe, space_point
from berthwise.functions.timefns import utc_date

#: Size of the boxes of space and time in which pings are compared, relative to the largest distance that counts.
BOX = 4
#: A cell's number is its latitude part times this, plus its longitude part: numbers sort like the two parts.
CELL_ROW = 10_000


def close_encounters(clean: DataFrame, within_nm: float = 1.0, within_seconds: int = 600, moving: float = 1.0) -> DataFrame:
    """Per pair of moving vessels and UTC day, the place and time at which they were closest, if that was too close.

    Each ping lies in one box of space and time, and is copied to those boxes that its
    surroundings touch. Pings meet in an equi-join on boxes, each pair once, so a busy
    port is many small groups. Only each pair's nearest meeting is kept, from the first
    partial aggregate on. Repeated pings count once.
    """
    pings = clean.where((F.col("speed") >= moving) & on_globe(F.col("latitude"), F.col("longitude")))
    pings = pings.select(F.trim("vessel_id").alias("vessel"), "timestamp", "latitude", "longitude").distinct()
    places = space_point(F.col("latitude"), F.col("longitude")) | {"t": F.unix_micros("timestamp") / 1e6}
    reach = {"x": within_nm, "y": within_nm, "z": within_nm, "t": within_seconds}
    pings = pings.withColumns(places)

    a = pings.select(
        F.col("vessel").alias("vessel_a"), F.col("timestamp").alias("at"), F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
        *[F.floor(F.col(c) / (BOX * r)).alias(f"box_{c}") for c, r in reach.items()],
    )
    b = pings
    for c, r in reach.items():
        # A little more than the reach, so that rounding loses no pair.
        ends = [F.floor((F.col(c) + side * r * 1.000001) / (BOX * r)) for side in (-1, 1)]
        b = b.withColumn(f"box_{c}", F.explode(F.array_distinct(F.array(*ends))))
    b = b.select(
        F.col("vessel").alias("vessel_b"), F.col("timestamp").alias("at_b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
        *[f"box_{c}" for c in reach],
    )

    apart = F.abs(F.unix_micros("at") - F.unix_micros("at_b"))
    met = a.join(b, [f"box_{c}" for c in reach]).where((F.col("vessel_a") < F.col("vessel_b")) & (apart <= within_seconds * 1_000_000))
    met = met.withColumn("distance", great_circle_nm(*map(F.col, ("lat_a", "lon_a", "lat_b", "lon_b")))).where(F.col("distance") <= within_nm)
    nearest = F.min(F.struct("distance", "at", "lat_a", "lon_a")).alias("n")
    return met.groupBy("vessel_a", "vessel_b", utc_date("at").alias("day")).agg(nearest).select(
        "vessel_a", "vessel_b", "day", F.col("n.distance").alias("distance_nm"), F.col("n.at").alias("encountered_at"),
        F.col("n.lat_a").alias("latitude"), F.col("n.lon_a").alias("longitude"),
    )


def linked_cells(cells: DataFrame) -> DataFrame:
    """``cell`` numbers with ``area``, the smallest cell that each reaches over touching ones.

    Each round takes the smallest area of a cell's neighbours, then that area's own
    area, so distances double from round to round. The grid bounds the table, however many pings there are.
    """
    steps = F.explode(F.array(*[F.lit(row * CELL_ROW + column) for row in (-1, 0, 1) for column in (-1, 0, 1)]))
    touching = cells.select("cell", steps.alias("step")).select("cell", (F.col("cell") + F.col("step")).alias("next"))
    areas = cells.select("cell", F.col("cell").alias("area"))
    before = None
    while (total := areas.agg(F.sum("area")).first()[0]) != before:
        before = total
        near = touching.join(areas.withColumnRenamed("cell", "next"), "next").groupBy("cell").agg(F.min("area").alias("area"))
        beyond = near.select(F.col("cell").alias("area"), F.col("area").alias("further"))
        areas = near.join(beyond, "area").select("cell", F.col("further").alias("area")).checkpoint()
    return areas


def port_areas(clean: DataFrame, port_zones: DataFrame, stopped: float = 1.0, least_vessels: int = 3) -> DataFrame:
    """Areas of touching cells, a tenth of a degree wide, in which several vessels stop, with the nearest known port.

    Pings are summed up per cell and vessel first, and all else works on these sums.
    """
    part = lambda c: F.floor(F.col(c) * 10).cast("long")
    pings = clean.where((F.col("speed") < stopped) & on_globe(F.col("latitude"), F.col("longitude")))
    stops = pings.groupBy((part("latitude") * CELL_ROW + part("longitude")).alias("cell"), "vessel_id").agg(
        F.count(F.lit(1)).alias("pings"),
        *[f(c).alias(f"{name}_{c[:3]}") for c in ("latitude", "longitude") for name, f in (("min", F.min), ("max", F.max))],
    ).checkpoint()
    busy = stops.groupBy("cell").count().where(F.col("count") >= least_vessels).select("cell").checkpoint()
    found = stops.join(linked_cells(busy), "cell")
    areas = found.groupBy("area").agg(
        F.countDistinct("cell").alias("cells"), F.sum("pings").alias("pings"), F.countDistinct("vessel_id").alias("vessels"),
        F.min("min_lat").alias("lat_min"), F.max("max_lat").alias("lat_max"), F.min("min_lon").alias("lon_min"), F.max("max_lon").alias("lon_max"),
    )
    # All ports are one row, which every area looks through.
    ports = port_zones.agg(F.collect_list(F.struct("port_id", "latitude", "longitude")).alias("ports"))
    middle = [(F.col("lat_min") + F.col("lat_max")) / 2, (F.col("lon_min") + F.col("lon_max")) / 2]
    away = lambda p: F.struct(great_circle_nm(*middle, p["latitude"], p["longitude"]).alias("nm"), p["port_id"].alias("port_id"))
    row = F.floor((F.col("area") + CELL_ROW // 2) / CELL_ROW)
    return areas.crossJoin(F.broadcast(ports)).select(
        row.cast("int").alias("cell_lat"), (F.col("area") - row * CELL_ROW).cast("int").alias("cell_lon"),
        "cells", "pings", "vessels", "lat_min", "lat_max", "lon_min", "lon_max",
        F.array_min(F.transform("ports", away))["port_id"].alias("nearest_port"),
    )
