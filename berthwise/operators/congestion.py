"""Congestion views over zoned and dwell pings: counts, distinct vessels, top lists, coverage.

Exact distinct counts are grouped aggregates (Spark first groups by the pair
``(group, vessel)``, partially on each executor), and the approximate ones use
mergeable sketches, so no group's pings are gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthwise.functions.timefns import utc_date
from berthwise.operators.sizing import broadcast_if_small


def port_hour_distinct_vessels(zoned: DataFrame) -> DataFrame:
    """Per port and hour: distinct vessels and pings (repeated pings counted)."""
    return zoned.groupBy("port_id", "time").agg(
        F.countDistinct("vessel_id").alias("vessels"), F.count(F.lit(1)).alias("pings")
    )


def port_daily_congestion(dwell: DataFrame) -> DataFrame:
    """Per port and UTC day: pings, distinct vessels, stationary pings and mean dwell."""
    return dwell.withColumn("day", utc_date("timestamp")).groupBy("port_id", "day").agg(
        F.count(F.lit(1)).alias("pings"),
        F.countDistinct("vessel_id").alias("vessels"),
        F.count(F.when(F.col("is_stationary") == 1, F.lit(1))).alias("stationary_pings"),
        F.avg("dwell_time").alias("avg_dwell"),
    )


def approx_distinct_vessels(zoned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per port and UTC day: estimated distinct vessels (HyperLogLog++) and exact pings."""
    return zoned.withColumn("day", utc_date("timestamp")).groupBy("port_id", "day").agg(
        F.approx_count_distinct("vessel_id", rsd).alias("vessels_est"), F.count(F.lit(1)).alias("pings")
    )


def top_n_per_group(df: DataFrame, group: str, order: Sequence, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with a 1-based rank.

    The ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n).withColumn(
        rank, F.col(rank).cast("int")
    )


def busiest_port_hours(features: DataFrame, n: int = 3) -> DataFrame:
    """Each port's ``n`` port-hours with the most pings (ties by earlier hour)."""
    top = top_n_per_group(features, "port_id", [F.desc("vessel_count"), F.asc("time")], n)
    return top.select("port_id", "rank", "time", "vessel_count")


def top_dwelling_vessels(dwell: DataFrame, n: int = 5) -> DataFrame:
    """Per port, the ``n`` vessels with the most accumulated dwell hours there."""
    per_vessel = (
        dwell.where(F.col("dwell_time").isNotNull())
        .groupBy("port_id", "vessel_id")
        .agg(F.sum("dwell_time").alias("dwell_hours"))
    )
    top = top_n_per_group(per_vessel, "port_id", [F.desc("dwell_hours"), F.asc("vessel_id")], n)
    return top.select("port_id", "rank", "vessel_id", "dwell_hours")


def approx_dwell_quantiles(
    dwell: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per port: exact count and sketch quantiles of stationary, non-NULL dwell gaps."""
    stationary = dwell.where((F.col("is_stationary") == 1) & F.col("dwell_time").isNotNull())
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return (
        stationary.groupBy("port_id")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("dwell_time", list(quantiles), accuracy).alias("_q"))
        .select("port_id", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    )


def weather_coverage(zoned: DataFrame, weather: DataFrame, max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """Per port: observed port-hours and pings, and how many of them found a weather score."""
    hours = zoned.groupBy("port_id", "time").agg(F.count(F.lit(1)).alias("_pings"))
    w = broadcast_if_small(weather.select("port_id", "time").distinct().withColumn("_w", F.lit(True)), max_broadcast_rows)
    matched = hours.join(w, ["port_id", "time"], "left")
    has = F.coalesce(F.col("_w"), F.lit(False))
    return matched.groupBy("port_id").agg(
        F.count(F.lit(1)).alias("port_hours"),
        F.count(F.when(has, F.lit(1))).alias("weather_hours"),
        F.sum("_pings").alias("pings"),
        F.coalesce(F.sum(F.when(has, F.col("_pings"))), F.lit(0)).cast("long").alias("pings_with_weather"),
    )


def port_hourly_profile(features: DataFrame) -> DataFrame:
    """Per port and UTC hour of day: observed port-hours, mean pings and mean dwell in them."""
    hour_of_day = F.pmod(F.floor(F.unix_seconds("time") / F.lit(3600)), F.lit(24)).cast("int")
    return features.withColumn("hour_of_day", hour_of_day).groupBy(
        "port_id", "hour_of_day"
    ).agg(
        F.count(F.lit(1)).alias("port_hours"),
        F.avg("vessel_count").alias("mean_pings"),
        F.avg("avg_dwell").alias("mean_dwell"),
    )


def port_weather_impact(features: DataFrame, rough: float = 0.5) -> DataFrame:
    """Per port: port-hours and mean dwell in rough weather (score >= ``rough``) and in calm weather."""
    is_rough = F.col("weather_score") >= F.lit(rough)
    return features.groupBy("port_id").agg(
        F.count(F.when(is_rough, F.lit(1))).alias("rough_hours"),
        F.avg(F.when(is_rough, F.col("avg_dwell"))).alias("rough_mean_dwell"),
        F.count(F.when(~is_rough, F.lit(1))).alias("calm_hours"),
        F.avg(F.when(~is_rough, F.col("avg_dwell"))).alias("calm_mean_dwell"),
    )


def congestion_spillover(features: DataFrame, most_hours: int = 72, least_pairs: int = 24) -> DataFrame:
    """How closely mean dwell at one port follows that at another, for each lag of 0 to ``most_hours`` hours.

    ``hours`` counts the hours at which both ports have a value. The correlation is NULL
    for fewer than ``least_pairs`` of them and where either side never changes.
    """
    hour = F.floor(F.unix_seconds("time") / 3600)
    known = features.where(F.col("avg_dwell").isNotNull()).select("port_id", hour.alias("hour"), "avg_dwell")
    lags = F.explode(F.sequence(F.lit(0), F.lit(most_hours))).alias("lag_hours")
    earlier = known.select(F.col("port_id").alias("from_port"), "hour", F.col("avg_dwell").alias("x"), lags)
    earlier = earlier.withColumn("hour", F.col("hour") + F.col("lag_hours"))
    later = known.select(F.col("port_id").alias("to_port"), "hour", F.col("avg_dwell").alias("y"))
    pairs = earlier.join(later, "hour").where("from_port <> to_port").groupBy("from_port", "to_port", "lag_hours")
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    found = pairs.agg(F.count(F.lit(1)).alias("hours"), r.alias("r"), varies.alias("varies"))
    usable = F.col("varies") & (F.col("hours") >= least_pairs) & F.col("r").isNotNull()
    rounded_in = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))
    return found.select("from_port", "to_port", "lag_hours", "hours", F.when(usable, rounded_in).alias("correlation"))
