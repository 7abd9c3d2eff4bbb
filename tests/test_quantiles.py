"""Exact quantiles against NumPy, and the trend over blocks of rows against pandas. All values are made up."""

import math
import random

import numpy as np
import pytest

from berthwise.operators import reporting
from berthwise.operators.quantiles import exact_quantiles
from berthwise.operators.scoring import risk_quantiles

QS = (0.0, 0.33, 0.5, 0.66, 0.9, 1.0)


def test_quantiles_of_groups(spark):
    rng = random.Random(6)
    groups = {
        "ties": [0.25] * 400 + [0.5],
        "two": [3.0, -1.0],
        "one": [7.5],
        None: [rng.gauss(0, 1) for _ in range(37)],
        "large": [rng.choice([rng.random(), rng.random() * 1e9, 0.1]) for _ in range(5000)],
        "unknown": [None, math.nan],
    }
    rows = [(k, v) for k, values in groups.items() for v in [*values, None, math.nan]]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "port string, risk double").repartition(5)
    got = {r.port: (r.n, r.quantiles) for r in exact_quantiles(df, "risk", QS, by=["port"]).collect()}
    assert set(got) == set(groups) - {"unknown"}
    for k, (n, quantiles) in got.items():
        assert n == len(groups[k])
        assert quantiles == pytest.approx(np.quantile(groups[k], QS).tolist(), rel=1e-12, abs=1e-12)


def test_equal_values_give_that_value(spark):
    """A flag compares rows with a quantile, so it must not differ from the values around it by rounding."""
    df = spark.createDataFrame([(0.1 + 0.2,)] * 10, "total_system_risk double")
    assert tuple(risk_quantiles(df).first()) == (10, *[0.1 + 0.2] * 3)


def test_no_values(spark):
    df = spark.createDataFrame([(None,)], "total_system_risk double")
    assert tuple(risk_quantiles(df).first()) == (0, None, None, None)


@pytest.mark.parametrize("block", [4, 7, 4096])
def test_trend_over_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(reporting, "TREND_BLOCK", block)
    import datetime as dt

    values = [None if i % 6 == 4 else float(i * i % 17) for i in range(60)]
    rows = [(dt.datetime(2025, 1, 1 + i // 20, i // 2 % 10), f"P{i % 2}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "time timestamp, port_id string, temporal_risk double").repartition(4)
    got = [r.smoothed_signal for r in reporting.smoothed_signal(df).orderBy("time", "port_id").collect()]
    window = lambda i: [v for v in values[max(0, i - 4) : i + 1] if v is not None]
    assert got == pytest.approx([sum(window(i)) / len(window(i)) for i in range(60)])
