"""Blended hourly port risk: scaling, weights, quantile cuts, tiers and the EWMA.

The report is at port-hour grain: it grows with ports and the time span, not
with the ping volume. Per-port windows therefore hold at most one port's
hours.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthwise.functions.risk import DEFAULT_WEIGHTS, above, baseline_risk, risk_delta, risk_tier, total_system_risk
from berthwise.operators.quantiles import exact_quantiles
from berthwise.schemas import REPORT_COLUMNS

NORMALIZED = {"anomaly_score": "A_norm", "graph_risk": "G_norm", "weather_score": "E_norm"}
STATUS_CUTS = (0.33, 0.66)
HIGH_RISK_QUANTILE = 0.9
DEFAULT_DECAY = 0.7


def join_graph_risk(features: DataFrame, graph_risk: DataFrame) -> DataFrame:
    """Every feature row gets its port's one graph risk (NULL when the port has none).

    The graph risk has one row per port, so it is broadcast.
    """
    g = F.broadcast(graph_risk.select("port_id", F.col("final_risk").alias("graph_risk")))
    return features.join(g, "port_id", "left")


def minmax_normalize(df: DataFrame, columns: Mapping[str, str] = NORMALIZED, eps: float = 1e-6) -> DataFrame:
    """``(x - min) / (max - min + eps)`` per column, min and max over non-NULL values.

    All minima and maxima come from one aggregate, broadcast as one row.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    stats = df.agg(*aggs)
    out = df.crossJoin(F.broadcast(stats))
    out = out.withColumns(
        {
            name: (F.col(c) - F.col(f"_min_{c}")) / (F.col(f"_max_{c}") - F.col(f"_min_{c}") + F.lit(eps))
            for c, name in columns.items()
        }
    )
    return out.drop(*[f"_{k}_{c}" for c in columns for k in ("min", "max")])


def blend_risk(df: DataFrame, weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Add ``baseline_risk``, ``total_system_risk`` and ``risk_delta``."""
    wa, _, we = weights
    out = df.withColumns(
        {
            "baseline_risk": baseline_risk("A_norm", "E_norm", wa, we),
            "total_system_risk": total_system_risk("A_norm", "G_norm", "E_norm", weights),
        }
    )
    return out.withColumn("risk_delta", risk_delta("total_system_risk", "baseline_risk"))


def _qname(q: float) -> str:
    return f"q{int(round(q * 100))}"


def risk_quantiles(
    df: DataFrame, qs: Sequence[float] = (0.33, 0.66, 0.9), column: str = "total_system_risk"
) -> DataFrame:
    """One row: ``n`` non-NULL values and their exact, linearly interpolated quantiles."""
    found = exact_quantiles(df, column, qs).agg(F.max("n").alias("n"), F.max("quantiles").alias("_q"))
    return found.select(F.coalesce("n", F.lit(0).cast("long")).alias("n"), *[F.col("_q")[i].alias(_qname(q)) for i, q in enumerate(qs)])


def approx_quantiles(
    df: DataFrame, qs: Sequence[float] = (0.33, 0.66, 0.9), column: str = "total_system_risk", accuracy: int = 10_000
) -> DataFrame:
    """Like :func:`risk_quantiles` but from a mergeable sketch, for very large inputs."""
    v = F.col(column)
    clean = F.when(~F.isnan(v), v)
    return df.agg(
        F.count(clean).alias("n"), F.percentile_approx(clean, list(qs), accuracy).alias("_q")
    ).select("n", *[F.col("_q")[i].alias(_qname(q)) for i, q in enumerate(qs)])


def flag_and_tier(
    scored: DataFrame, cuts: tuple[float, float] = STATUS_CUTS, high_q: float = HIGH_RISK_QUANTILE
) -> DataFrame:
    """``high_risk_flag`` (total strictly above its ``high_q`` quantile) and ``final_status``.

    NULL totals give an unflagged ``STABLE`` row. ``scored`` should be a stored
    table, so that rows and cuts come from the same evaluation.
    """
    qs = risk_quantiles(scored, (cuts[0], cuts[1], high_q))
    lo, hi, hq = _qname(cuts[0]), _qname(cuts[1]), _qname(high_q)
    out = scored.crossJoin(F.broadcast(qs.select(F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), F.col(hq).alias("_hq"))))
    out = out.withColumns(
        {
            "high_risk_flag": above("total_system_risk", F.col("_hq")),
            "final_status": risk_tier("total_system_risk", F.col("_lo"), F.col("_hi")),
        }
    )
    return out.drop("_lo", "_hi", "_hq")


def flag_high_risk(df: DataFrame, q: float = HIGH_RISK_QUANTILE) -> DataFrame:
    """``high_risk_flag`` only: total strictly above its global ``q`` quantile."""
    qs = risk_quantiles(df, (q,))
    t = qs.select(F.col(_qname(q)).alias("_t"))
    return df.crossJoin(F.broadcast(t)).withColumn("high_risk_flag", above("total_system_risk", F.col("_t"))).drop("_t")


def risk_status(df: DataFrame, cuts: tuple[float, float] = STATUS_CUTS) -> DataFrame:
    """``final_status`` only, from the global quantile cuts."""
    qs = risk_quantiles(df, cuts).select(F.col(_qname(cuts[0])).alias("_lo"), F.col(_qname(cuts[1])).alias("_hi"))
    out = df.crossJoin(F.broadcast(qs))
    return out.withColumn("final_status", risk_tier("total_system_risk", F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


#: Rows whose running sums are taken together; their weights stay far from the limits of a double.
EWMA_BLOCK = 64


def temporal_risk(
    df: DataFrame,
    decay: float = DEFAULT_DECAY,
    value: str = "total_system_risk",
    key: str = "port_id",
    order: str = "time",
    out: str = "temporal_risk",
) -> DataFrame:
    """Per-key adjusted exponentially weighted mean over rows ordered by ``order``.

    ``y(t) = sum decay^(t-i) x(i) / sum decay^(t-i)`` over non-NULL ``x(i)``, ``i <= t``
    (``t`` counts rows). A NULL row ages earlier rows equally in both sums, so
    it repeats the previous output: ``y`` is evaluated at non-NULL rows only
    and carried forward. All history counts.

    Rows are summed in blocks: a running sum within each block, and for each
    key one pass over its blocks' totals for what earlier blocks carry over.
    """
    if not 0.0 <= decay < 1.0:
        raise ValueError("decay must be in [0, 1)")
    # A tiny decay gets shorter blocks, as weights within one reach decay ** -block.
    block = EWMA_BLOCK if decay > 1e-3 else 1
    w = Window.partitionBy(key).orderBy(order)
    has_value = F.col(value).isNotNull() & ~F.isnan(value)
    row = F.row_number().over(w) - 1
    indexed = df.withColumn("_t", row).withColumns({"_b": F.floor(F.col("_t") / block), "_p": F.col("_t") % block})
    growth = F.when(has_value, F.pow(F.lit(float(decay)), -F.col("_p")) if decay else F.lit(1.0)).otherwise(0.0)
    inside = Window.partitionBy(key, "_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    summed = indexed.withColumns(
        {"_num": F.sum(growth * F.when(has_value, F.col(value)).otherwise(0.0)).over(inside), "_den": F.sum(growth).over(inside)}
    )
    at_end = F.lit(float(decay) ** (block - 1))
    totals = summed.groupBy(key, "_b").agg(F.max_by(F.struct("_num", "_den"), "_t").alias("_s"))
    totals = totals.select(key, F.struct("_b", (F.col("_s._num") * at_end).alias("num"), (F.col("_s._den") * at_end).alias("den")).alias("_s"))
    per_key = totals.groupBy(key).agg(F.array_sort(F.collect_list("_s")).alias("_s"))
    past = "array<struct<_b: bigint, _cnum: double, _cden: double>>"
    start = F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den"), F.array().cast(past).alias("past"))
    carry = F.aggregate(
        "_s",
        start,
        lambda s, b: F.struct(
            (b["num"] + s["num"] * decay**block).alias("num"),
            (b["den"] + s["den"] * decay**block).alias("den"),
            F.concat(s["past"], F.array(F.struct(b["_b"].alias("_b"), s["num"].alias("_cnum"), s["den"].alias("_cden")))).alias("past"),
        ),
    )
    carried_over = per_key.select(F.col(key).alias("_key"), F.inline(carry["past"])).withColumnRenamed("_b", "_cb")
    joined = summed.join(carried_over, summed[key].eqNullSafe(F.col("_key")) & (F.col("_b") == F.col("_cb")))
    # Both sums are scaled to the start of the block, which cancels out in the mean.
    at_value = F.when(has_value, (F.col("_num") + F.col("_cnum") * decay) / (F.col("_den") + F.col("_cden") * decay))
    carried = F.last("_y", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return joined.withColumn("_y", at_value).withColumn(out, carried).select(*df.columns, out)


def scored_rows(
    features: DataFrame, graph_risk: DataFrame, weights: tuple[float, float, float] = DEFAULT_WEIGHTS, eps: float = 1e-6
) -> DataFrame:
    """Features with graph risk, scaled terms and blended risks (before cuts and smoothing)."""
    return blend_risk(minmax_normalize(join_graph_risk(features, graph_risk), NORMALIZED, eps), weights)


def finish_report(
    scored: DataFrame,
    cuts: tuple[float, float] = STATUS_CUTS,
    high_q: float = HIGH_RISK_QUANTILE,
    decay: float = DEFAULT_DECAY,
) -> DataFrame:
    """Flags, tiers and the smoothed risk on top of stored scored rows; the 16 report columns."""
    return temporal_risk(flag_and_tier(scored, cuts, high_q), decay).select(*REPORT_COLUMNS)


def risk_report(
    features: DataFrame,
    graph_risk: DataFrame,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
    cuts: tuple[float, float] = STATUS_CUTS,
    high_q: float = HIGH_RISK_QUANTILE,
    decay: float = DEFAULT_DECAY,
) -> DataFrame:
    """The whole report in one plan. For stable tier cuts, store :func:`scored_rows`
    first and call :func:`finish_report` on the stored table, as the pipeline does."""
    return finish_report(scored_rows(features, graph_risk, weights), cuts, high_q, decay)
