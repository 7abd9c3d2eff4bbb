"""Risk formulas of the scoring model, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from berthwise.functions.timefns import col

# Blend weights of the anomaly, network and weather terms.
DEFAULT_WEIGHTS = (0.5, 0.3, 0.2)
CASCADING_RISK = "CASCADING RISK"
NORMAL = "NORMAL"


def baseline_risk(a: str | Column, e: str | Column, wa: float = 0.5, we: float = 0.2) -> Column:
    """Risk without the network term: ``0.5 A + 0.2 E`` (not rescaled)."""
    return F.lit(wa) * col(a) + F.lit(we) * col(e)


def total_system_risk(
    a: str | Column, g: str | Column, e: str | Column, weights: tuple[float, float, float] = DEFAULT_WEIGHTS
) -> Column:
    """``0.5 A + 0.3 G + 0.2 E``; NULL when any term is NULL."""
    wa, wg, we = weights
    return F.lit(wa) * col(a) + F.lit(wg) * col(g) + F.lit(we) * col(e)


def risk_delta(total: str | Column, baseline: str | Column) -> Column:
    """Network-induced part of the risk, by subtraction."""
    return col(total) - col(baseline)


def above(value: str | Column, threshold: float | Column) -> Column:
    """``value > threshold`` that is false for NULL and NaN values."""
    v = col(value)
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.coalesce((v > t) & ~F.isnan(v), F.lit(False))


def threat_label(delta: str | Column, threshold: float = 0.2) -> Column:
    """``CASCADING RISK`` when the delta exceeds the threshold, else ``NORMAL``."""
    return F.when(above(delta, threshold), F.lit(CASCADING_RISK)).otherwise(F.lit(NORMAL))


def severity_band(peak: str | Column, high: float = 0.5, medium: float = 0.3) -> Column:
    """``HIGH`` above 0.5, ``MEDIUM`` above 0.3, else ``LOW`` (NULL is ``LOW``)."""
    return (
        F.when(above(peak, high), F.lit("HIGH"))
        .when(above(peak, medium), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def risk_tier(total: str | Column, lower: Column, upper: Column) -> Column:
    """``CRITICAL`` above the upper cut, ``ELEVATED`` above the lower, else ``STABLE``."""
    return (
        F.when(above(total, upper), F.lit("CRITICAL"))
        .when(above(total, lower), F.lit("ELEVATED"))
        .otherwise(F.lit("STABLE"))
    )
