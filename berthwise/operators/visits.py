"""Vessel tracks as port visits, movements between ports and per-vessel activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthwise.functions.timefns import seconds_between, utc_hour
from berthwise.operators.quantiles import exact_quantiles
from berthwise.operators.sequences import label_runs, previous_values
from berthwise.operators.zones import SEA, assign_port

VISIT_ORDER = ("timestamp", "speed", "port_id")
VISIT_COLUMNS = ["vessel_id", "port_id", "arrival", "departure", "pings", "duration_hours"]
#: Consecutive runs of a vessel that are taken together when visits are compared with the ones before.
RUNS_TOGETHER = 1000


def vessel_port_visits(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Maximal runs of consecutive pings of a vessel in the same port zone.

    Pings are labelled with at-sea pings kept; a sea ping or another port ends
    a run. Runs are numbered in one bucketed window pass (see ``label_runs``),
    so a vessel's track is never held in one task; the per-visit totals are
    partial aggregates. ``run`` grows along a vessel's track.
    """
    labelled = assign_port(clean.select("vessel_id", "timestamp", "time", "speed", "latitude"), zones).drop(
        "latitude"
    )
    runs = label_runs(labelled, "vessel_id", "time", list(VISIT_ORDER), "port_id", "_run")
    visits = (
        runs.where(F.col("port_id") != F.lit(SEA))
        .groupBy("vessel_id", "_run")
        .agg(
            F.first("port_id").alias("port_id"),
            F.min("timestamp").alias("arrival"),
            F.max("timestamp").alias("departure"),
            F.count(F.lit(1)).alias("pings"),
        )
    )
    return visits.select(
        "vessel_id",
        "port_id",
        "arrival",
        "departure",
        "pings",
        (seconds_between("arrival", "departure") / F.lit(3600.0)).alias("duration_hours"),
        F.col("_run").alias("run"),
    )


def port_occupancy(visits: DataFrame) -> DataFrame:
    """Per port, the periods in which the number of vessels in port stays the same and is above 0.

    A sweep over arrivals (+1) and departures (-1). It runs hour by hour; one row per
    port and hour carries the number in port and the next change across the hours, so
    the visits of a busy port are never in one task.
    """
    changes = visits.select(
        "port_id", F.explode(F.array(F.struct(F.col("arrival").alias("at"), F.lit(1).alias("by")), F.struct(F.col("departure").alias("at"), F.lit(-1).alias("by")))).alias("c")
    )
    changes = changes.groupBy("port_id", F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by")).where("by != 0")
    changes = changes.withColumn("hour", utc_hour("at"))
    hours = changes.groupBy("port_id", "hour").agg(F.sum("by").alias("total"), F.min("at").alias("first"))
    port = Window.partitionBy("port_id").orderBy("hour")
    hours = hours.select(
        "port_id", "hour", (F.sum("total").over(port) - F.col("total")).alias("before"), F.lead("first").over(port).alias("later")
    )
    within = Window.partitionBy("port_id", "hour").orderBy("at")
    swept = changes.withColumns({"so_far": F.sum("by").over(within), "next": F.lead("at").over(within)}).join(hours, ["port_id", "hour"])
    return swept.select(
        "port_id",
        F.col("at").alias("period_start"),
        F.coalesce("next", "later").alias("period_end"),
        (F.col("before") + F.col("so_far")).alias("vessels"),
    ).where("vessels > 0")


def voyages(visits: DataFrame) -> DataFrame:
    """Every movement of a vessel from one port to another, with its sailing time in hours."""
    v = visits.withColumns({"_b": F.floor(F.col("run") / RUNS_TOGETHER), "from_port": F.col("port_id"), "departed": F.col("departure")})
    v = previous_values(v.select("vessel_id", "_b", "run", "port_id", "arrival", "from_port", "departed"), "vessel_id", "_b", ["run"], ["from_port", "departed"])
    moved = v.where(F.col("prev_from_port") != F.col("port_id"))
    return moved.select(
        "vessel_id",
        F.col("prev_from_port").alias("from_port"),
        F.col("port_id").alias("to_port"),
        F.col("prev_departed").alias("departed"),
        F.col("arrival").alias("arrived"),
        (seconds_between("prev_departed", "arrival") / F.lit(3600.0)).alias("hours"),
    )


def voyage_delays(moved: DataFrame) -> DataFrame:
    """Voyages with the median sailing time between their two ports, and how much longer each took."""
    usual = exact_quantiles(moved, "hours", (0.5,), by=["from_port", "to_port"])
    usual = usual.select("from_port", "to_port", F.col("quantiles")[0].alias("usual_hours"))
    return moved.join(usual, ["from_port", "to_port"]).select(
        "vessel_id", "from_port", "to_port", "departed", "arrived", "hours", "usual_hours", (F.col("hours") - F.col("usual_hours")).alias("delay_hours")
    )


def visit_transitions(visits: DataFrame) -> DataFrame:
    """Consecutive visit pairs per vessel (ordered by arrival, then port): ``from_port -> to_port``."""
    v = visits.select("vessel_id", "arrival", "port_id").withColumn("_b", utc_hour("arrival"))
    with_prev = previous_values(v, "vessel_id", "_b", ["arrival", "port_id"], ["port_id"])
    return with_prev.where(F.col("prev_port_id").isNotNull()).select(
        "vessel_id", F.col("prev_port_id").alias("from_port"), F.col("port_id").alias("to_port")
    )


def port_transitions(visits: DataFrame) -> DataFrame:
    """Movements from one port to the next: count and distinct vessels per ``(from, to)``."""
    return visit_transitions(visits).groupBy("from_port", "to_port").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("vessel_id").alias("vessels")
    )


def route_usage(routes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Declared routes next to observed movements.

    One row per declared pair (both ends known) or observed movement between two
    different ports; ``transitions`` is the pair's count among the movements
    (returns to the same port for a declared self-loop), 0 when it never occurs.
    """
    declared = (
        routes.where(F.col("src_port").isNotNull() & F.col("dst_port").isNotNull())
        .select("src_port", "dst_port", F.lit(True).alias("declared"))
    )
    observed = transitions.where(F.col("from_port") != F.col("to_port")).select(
        F.col("from_port").alias("src_port"), F.col("to_port").alias("dst_port"), F.lit(False).alias("declared")
    )
    pairs = declared.unionByName(observed).groupBy("src_port", "dst_port").agg(F.max("declared").alias("declared"))
    t = transitions.select(
        F.col("from_port").alias("src_port"), F.col("to_port").alias("dst_port"), "transitions"
    )
    return pairs.join(t, ["src_port", "dst_port"], "left").select(
        "src_port", "dst_port", "declared", F.coalesce("transitions", F.lit(0)).cast("long").alias("transitions")
    )


def transition_edges(transitions: DataFrame, state: DataFrame) -> DataFrame:
    """Observed movements between two different observed ports, weighted by the origin's load."""
    s = F.broadcast(state.select("port_id", "normalized_load"))
    moves = transitions.where(F.col("from_port") != F.col("to_port")).select("from_port", "to_port").distinct()
    moves = moves.join(s.select(F.col("port_id").alias("to_port")), "to_port", "left_semi")
    return moves.join(s, moves["from_port"] == s["port_id"], "inner").select(
        F.col("from_port").alias("src"), F.col("to_port").alias("dst"), F.col("normalized_load").alias("weight")
    )


def vessel_activity_summary(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Per vessel: pings, in-port pings, first and last seen, and distinct ports visited."""
    labelled = assign_port(clean.select("vessel_id", "timestamp", "latitude"), zones)
    in_port = F.col("port_id") != F.lit(SEA)
    return labelled.groupBy("vessel_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count(F.when(in_port, F.lit(1))).alias("port_pings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.countDistinct(F.when(in_port, F.col("port_id"))).alias("ports_visited"),
    )


def port_turnaround_times(visits: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Per port: number of visits, mean visit duration and sketch quantiles of it (hours).

    Durations come from :func:`vessel_port_visits`; a single-ping visit lasts 0 hours.
    """
    names = [f"p{int(round(q * 100))}_hours" for q in quantiles]
    return (
        visits.groupBy("port_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.avg("duration_hours").alias("mean_hours"),
            F.percentile_approx("duration_hours", list(quantiles), accuracy).alias("_q"),
        )
        .select("port_id", "visits", "mean_hours", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
