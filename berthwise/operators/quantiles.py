"""Exact quantiles of any number of values, without sorting them all in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n`` known values and ``quantiles``, the exact, linearly interpolated ones at ``qs``.

    Equal values are counted first and the counts dealt out by ranges of the group and
    value, so a large group fills many ranges. How many values lie in front of each range
    follows from one total per range. Only the ranges that hold a wanted rank are
    then put in order. NULL and NaN don't count; groups without values have no row.
    """
    by = list(by)
    key = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    known = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(key.alias("k"), F.col(value).cast("double").alias("v"))
    counts = known.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that a value's range is the same each time it is read.
    ranges = counts.repartitionByRange("k", "v").withColumn("part", F.spark_partition_id()).checkpoint()

    group = Window.partitionBy("k")
    totals = ranges.groupBy("k", "part").agg(F.sum("n").alias("inside"))
    totals = totals.withColumns(
        {"n": F.sum("inside").over(group), "end": F.sum("inside").over(group.orderBy("part"))}
    )
    place = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(q)).alias("q")) for i, q in enumerate(qs)]))
    wanted = totals.select("*", place.alias("w")).withColumn("place", F.col("w.q") * (F.col("n") - 1))
    ranks = F.array(F.floor("place"), F.ceil("place"))
    wanted = wanted.select(
        "k", "part", "n", (F.col("end") - F.col("inside")).alias("before"), "end", F.col("w.i").alias("i"),
        (F.col("place") - F.floor("place")).alias("share"), F.posexplode(ranks).alias("upper", "rank"),
    ).where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("end")))

    ordered = ranges.join(wanted.select("k", "part", "before").distinct(), ["k", "part"])
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("k", "part").orderBy("v"))
    ordered = ordered.select("k", "part", "v", (upto - F.col("n")).alias("from"), upto.alias("to"))
    found = wanted.join(ordered, ["k", "part"]).where((F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("to")))
    ends = found.groupBy("k", "i").agg(
        F.max("n").alias("n"), F.max("share").alias("share"), F.min("v").alias("low"), F.max("v").alias("high")
    )
    quantile = F.col("low") + (F.col("high") - F.col("low")) * F.col("share")
    out = ends.groupBy("k").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("i", quantile.alias("q")))).alias("q"))
    return out.select(*[F.col("k")[c].alias(c) for c in by], "n", F.transform("q", lambda x: x["q"]).alias("quantiles"))
