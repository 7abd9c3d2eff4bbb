"""Forecasts of how many vessels each port will see, and of where departing vessels go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise.functions.timefns import utc_date
from berthwise.operators.sequences import label_runs
from berthwise.operators.visits import RUNS_TOGETHER

#: How much the last day may weigh against all earlier ones; 1 repeats the last day.
WEIGHTS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def daily_vessels(zoned: DataFrame, last: dt.date) -> DataFrame:
    """Per port, its distinct vessels on each UTC day from its first one to ``last``, in order; 0 without pings."""
    counts = zoned.select("port_id", utc_date("timestamp").alias("day"), "vessel_id").distinct().groupBy("port_id", "day").count()
    seen = counts.groupBy("port_id").agg(F.min("day").alias("first"), F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("seen"))
    days = F.sequence("first", F.greatest("first", F.lit(last)))
    vessels = F.transform(days, lambda d: F.coalesce(F.try_element_at("seen", d), F.lit(0).cast("long")))
    return seen.select("port_id", "first", vessels.alias("vessels"))


def levels(vessels: Column, weight: float) -> Column:
    """The forecast for each day but the first: a mean of all days before it in which later ones weigh more."""
    start = F.struct(F.get(vessels, F.lit(0)).cast("double").alias("level"), F.array().cast("array<double>").alias("all"))
    step = lambda s, y: F.struct((s["level"] + (y - s["level"]) * weight).alias("level"), F.array_append(s["all"], s["level"]).alias("all"))
    past = F.aggregate(F.slice(vessels, F.lit(2), F.size(vessels)), start, step)
    return past["all"]


def next_day_forecast(zoned: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per port with pings before ``first``, and each day from ``first`` to ``last``: ``forecast`` and ``actual`` vessels.

    Exponential smoothing. How fast a port forgets is fitted to it, by the squared errors
    of its days before ``first``. A day's forecast uses earlier days only.
    """
    ports = daily_vessels(zoned, last).where(F.col("first") < F.lit(first))
    known = F.date_diff(F.lit(first), F.col("first"))

    def fit(weight: float) -> Column:
        forecasts = levels(F.col("vessels"), weight)
        truth = F.slice("vessels", F.lit(2), F.greatest(known - 1, F.lit(0)))
        errors = F.zip_with(truth, F.slice(forecasts, F.lit(1), F.size(truth)), lambda y, f: (y - f) * (y - f))
        total = F.aggregate(errors, F.lit(0.0), lambda a, b: a + b)
        return F.struct(total.alias("error"), F.lit(-weight).alias("less"), forecasts.alias("forecasts"))

    best = ports.select("port_id", "first", "vessels", F.least(*[fit(w) for w in WEIGHTS])["forecasts"].alias("forecasts"))
    days = best.select("port_id", "first", "vessels", "forecasts", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    at = F.date_diff(F.col("day"), F.col("first"))
    return days.select("port_id", "day", F.get("forecasts", at - 1).alias("forecast"), F.get("vessels", at).alias("actual"))


#: What a departing vessel's next port is told from, and how much each of these habits weighs.
HABITS = {
    ("port_id",): 0.1,
    ("came_from", "port_id"): 1.0,
    ("vessel_id", "port_id"): 1.0,
    ("vessel_id", "came_from", "port_id"): 0.2,
}
#: Made-up departures to nowhere that each habit starts with, so that a few real ones don't count as a rule.
UNKNOWN_DEPARTURES = 2
#: Visits whose vessels' own habits one task looks up, about.
VISITS_TOGETHER = 100_000


def visits_in_context(visits: DataFrame) -> DataFrame:
    """Visits with ``came_from`` and ``next_port``, the different ports before and after, and when the next was ``reached``.

    Successive visits to one port are a stay. Stays are numbered along a vessel's track,
    so its neighbours are found by number.
    """
    stays = label_runs(visits.withColumn("_b", F.floor(F.col("run") / RUNS_TOGETHER)), "vessel_id", "_b", ["run"], "port_id", "stay")
    ports = stays.groupBy("vessel_id", "stay").agg(F.first("port_id").alias("port"), F.min("arrival").alias("reached"))
    before = ports.select("vessel_id", (F.col("stay") + 1).alias("stay"), F.col("port").alias("came_from"))
    after = ports.select("vessel_id", (F.col("stay") - 1).alias("stay"), F.col("port").alias("next_port"), "reached")
    out = stays.join(before, ["vessel_id", "stay"], "left").join(after, ["vessel_id", "stay"], "left")
    return out.withColumn("came_from", F.coalesce("came_from", F.lit("")))


def habit_shares(contexts: DataFrame, learnt: DataFrame, habit: tuple[str, ...], tasks: int) -> DataFrame:
    """How often vessels went on to each ``next_port`` from each of the ``contexts``, as far as ``habit`` tells them apart.

    A vessel's own habits are as many as there are vessels, and so alike that they take little room when
    shuffled: they are dealt out over ``tasks``, as by their size too many of them would end in one task.
    """
    if "vessel_id" in habit:
        contexts, learnt = contexts.repartition(tasks, *habit), learnt.repartition(tasks, *habit)
    counts = learnt.groupBy(*habit, "next_port").agg(F.sum("count").alias("n"))
    totals = learnt.groupBy(*habit).agg(F.sum("count").alias("all"))
    share = F.col("n") / (F.col("all") + UNKNOWN_DEPARTURES)
    return contexts.join(totals, [*habit]).join(counts, [*habit]).select(*contexts.columns, "next_port", share.alias("share"))


def next_port_prediction(visits: DataFrame, port_zones: DataFrame, since: dt.date) -> DataFrame:
    """For each visit that ends on ``since`` or later, the port that the vessel is expected to call at next, and the true one.

    Learns from visits whose next port was reached before ``since``: how often vessels
    went on to each port from here, from here after the same port before, and how often
    this vessel did. Ports unknown to all of these go to the most common destination.
    """
    known = visits_in_context(visits)
    habit_columns = ["vessel_id", "came_from", "port_id"]
    learnt = known.where(F.col("reached") < F.lit(since)).groupBy(*habit_columns, "next_port").count()
    asked = known.where(F.col("departure") >= F.lit(since))
    contexts = asked.select(*habit_columns).distinct()
    tasks = max(visits.sparkSession.sparkContext.defaultParallelism, -(-visits.count() // VISITS_TOGETHER))
    votes = None
    for habit, weight in HABITS.items():
        found = habit_shares(contexts, learnt, habit, tasks).withColumn("share", weight * F.col("share"))
        votes = found if votes is None else votes.unionByName(found)
    # Rounded, so that the order of a sum decides no tie.
    sums = votes.groupBy(*habit_columns, "next_port").agg(F.round(-F.sum("share"), 12).alias("less"))
    chosen = sums.groupBy(*habit_columns).agg(F.min(F.struct("less", "next_port"))["next_port"].alias("predicted_port"))

    popular = learnt.groupBy(F.col("next_port").alias("port_id")).agg(F.sum("count").alias("n"))
    popular = port_zones.select("port_id").distinct().join(popular, "port_id", "left")
    order = F.array_sort(F.collect_list(F.struct((-F.coalesce("n", F.lit(0))).alias("less"), "port_id"))).alias("ports")
    elsewhere = F.get(F.filter("ports", lambda p: p["port_id"] != F.col("port_id")), F.lit(0))["port_id"]
    # The ports in order are one row.
    out = asked.join(chosen, habit_columns, "left").crossJoin(F.broadcast(popular.agg(order)))
    return out.select(
        "vessel_id", "port_id", "arrival", "departure", F.coalesce("predicted_port", elsewhere).alias("predicted_port"), F.col("next_port").alias("actual_port")
    )
