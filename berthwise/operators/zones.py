"""Port zones: closed latitude bands (longitude ignored) and the ping labels they give.

Overlapping bands are resolved once, on the small zone table, into disjoint
pieces labelled with the winning zone (smallest priority, then smallest
port_id). Each piece is keyed by the whole degrees it covers, so labelling a
ping is one equi-join on ``floor(latitude)`` plus a range check against at most
a few candidates: no per-ping de-duplication and no shuffle of the pings when
the piece table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthwise.operators.sizing import broadcast_if_small

SEA = "SEA"


def _cells_of(lo: str, hi: str):
    """Whole-degree cells touched by the closed range ``[lo, hi]``."""
    return F.explode(F.sequence(F.floor(lo), F.floor(hi)))


def zone_pieces(zones: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Disjoint latitude pieces ``(lo, hi, closed, port_id)`` covering every zone.

    A piece is either one edge value (``closed``, ``lo = hi``) or the open interval
    between two consecutive edges. A zone with a NULL or NaN edge contains nothing.
    Pieces find the zones covering them by an equi-join on the whole-degree
    cells both touch, so each piece meets only the few zones of its cells.
    """
    z = zones.where(
        F.col("lat_min").isNotNull()
        & F.col("lat_max").isNotNull()
        & ~F.isnan("lat_min")
        & ~F.isnan("lat_max")
        & (F.col("lat_min") <= F.col("lat_max"))
    ).select("port_id", "lat_min", "lat_max", "priority")
    edges = z.select(F.explode(F.array("lat_min", "lat_max")).alias("lo")).distinct()
    # The edge list has two rows per zone at most; one ordered pass is enough.
    nxt = F.lead("lo").over(Window.orderBy("lo"))
    points = edges.select("lo", F.col("lo").alias("hi"), F.lit(True).alias("closed"))
    gaps = (
        edges.select("lo", nxt.alias("hi"), F.lit(False).alias("closed"))
        .where(F.col("hi").isNotNull())
    )
    pieces = points.unionByName(gaps).withColumn("cell", _cells_of("lo", "hi"))
    zone_cells_ = broadcast_if_small(z.withColumn("cell", _cells_of("lat_min", "lat_max")), max_broadcast_rows)
    covering = pieces.join(
        zone_cells_,
        (pieces["cell"] == zone_cells_["cell"])
        & (zone_cells_["lat_min"] <= pieces["lo"])
        & (pieces["hi"] <= zone_cells_["lat_max"]),
        "inner",
    )
    return covering.groupBy("lo", "hi", "closed").agg(
        F.min(F.struct("priority", "port_id"))["port_id"].alias("port_id")
    )


def zone_cells(zones: DataFrame) -> DataFrame:
    """Zone pieces keyed by every whole degree ``cell`` they touch (the zone index).

    An index passed in again is returned as it is, so callers that label many
    tables can build it once.
    """
    if "cell" in zones.columns:
        return zones
    return zone_pieces(zones).select(_cells_of("lo", "hi").alias("cell"), "lo", "hi", "closed", "port_id")


def assign_port(
    pings: DataFrame,
    zones: DataFrame,
    default: str = SEA,
    latitude: str = "latitude",
    out: str = "port_id",
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Label each ping with the zone its latitude falls in, else ``default``.

    ``zones`` is the zone table or an index from :func:`zone_cells`. Both band
    edges are inclusive. Row count is preserved. The index grows with the zone
    count only; it is broadcast after a size check and joined by a shuffle
    (with adaptive skew handling) beyond that.
    """
    cells = broadcast_if_small(zone_cells(zones), max_broadcast_rows)
    lat = F.col(latitude)
    cond = (
        (F.floor(lat) == cells["cell"])
        & (
            (cells["closed"] & (lat == cells["lo"]))
            | (~cells["closed"] & (lat > cells["lo"]) & (lat < cells["hi"]))
        )
    )
    joined = pings.join(cells, cond, "left")
    return joined.select(
        *[pings[c] for c in pings.columns if c != out],
        F.coalesce(cells["port_id"], F.lit(default)).alias(out),
    )


def keep_port_pings(df: DataFrame, default: str = SEA, column: str = "port_id") -> DataFrame:
    """Drop pings labelled as at sea."""
    return df.where(F.col(column) != F.lit(default))


ZONE_PING_COLUMNS = ["vessel_id", "timestamp", "time", "latitude", "longitude", "speed", "port_id"]


def zone_span(zones: DataFrame) -> tuple[float, float] | None:
    """The lowest and highest latitude any zone covers (None when no zone has a band)."""
    lo, hi = zone_cells(zones).agg(F.min("lo"), F.max("hi")).first()
    return None if lo is None else (lo, hi)


def zone_pings(clean: DataFrame, zones: DataFrame, span: tuple[float, float] | None = None) -> DataFrame:
    """Clean pings inside a port zone, with their port label; repeated pings kept.

    The zones' overall latitude span is applied as a plain range filter first,
    which reaches the Parquet scan and skips row groups wholly outside every
    band; the zone join then labels what remains. Pass ``span`` (from
    :func:`zone_span`) when labelling many tables with one index.
    """
    pings = clean.select(*ZONE_PING_COLUMNS[:-1])
    span = span or zone_span(zones)
    if span is None:
        return pings.withColumn("port_id", F.lit(SEA)).limit(0)
    pings = pings.where(F.col("latitude").between(F.lit(span[0]), F.lit(span[1])))
    labelled = assign_port(pings, zones)
    return keep_port_pings(labelled).select(*ZONE_PING_COLUMNS)


def zone_ping_counts(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean pings per zone label, at-sea pings included under ``SEA``."""
    labelled = assign_port(clean.select("latitude"), zones)
    return labelled.groupBy("port_id").agg(F.count(F.lit(1)).alias("pings"))
