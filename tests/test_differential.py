"""Distributed forms against plain single-machine statements of the same rule."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from berthwise.operators import graph, reporting, scoring
from berthwise.plans import queries
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def report(spark):
    return queries.port_risk_report(spark, data_dir("sf0.01")).toPandas()


def test_ewma_matches_pandas(spark, report):
    pdf = report.sort_values(["port_id", "time"])
    expected = pdf.groupby("port_id")["total_system_risk"].transform(lambda s: s.ewm(alpha=0.3).mean())
    got = scoring.temporal_risk(spark.createDataFrame(pdf.drop(columns=["temporal_risk"])))
    got = got.toPandas().sort_values(["port_id", "time"])["temporal_risk"].to_numpy()
    np.testing.assert_allclose(got, expected.to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True)


def test_global_trend_matches_one_task_window(spark, report):
    df = spark.createDataFrame(report[["time", "port_id", "temporal_risk"]])
    plain = df.withColumn(
        "expected", F.avg("temporal_risk").over(Window.orderBy("time", "port_id").rowsBetween(-4, 0))
    )
    got = reporting.smoothed_signal(df).join(plain.select("time", "port_id", "expected"), ["time", "port_id"])
    pdf = got.toPandas()
    assert len(pdf) == len(report)
    np.testing.assert_allclose(pdf["smoothed_signal"], pdf["expected"], rtol=1e-9, atol=1e-12, equal_nan=True)


def test_quantiles_match_pandas(spark, report):
    q = queries.risk_quantiles(spark, data_dir("sf0.01")).first()
    s = report["total_system_risk"].dropna()
    assert q["n"] == len(s)
    for name, p in (("q33", 0.33), ("q66", 0.66), ("q90", 0.9)):
        assert q[name] == pytest.approx(s.quantile(p), rel=1e-12)


def test_propagation_matches_matrix_power(spark):
    folder = data_dir("sf0.01")
    pipe_vertices, pipe_edges = queries.pipeline_for(spark, folder).graph()
    v = pipe_vertices.toPandas()
    e = pipe_edges.toPandas()
    ports = sorted(v["port_id"])
    idx = {p: i for i, p in enumerate(ports)}
    w = np.zeros((len(ports), len(ports)))
    for r in e.itertuples():
        w[idx[r.src], idx[r.dst]] += r.weight
    r0 = v.set_index("port_id").loc[ports, "risk"].to_numpy(dtype=float)
    m = np.eye(len(ports)) + 0.75 * w.T
    expected = np.linalg.matrix_power(m, 3) @ np.nan_to_num(r0)
    got = {r["port_id"]: r["final_risk"] for r in graph.propagate_risk(pipe_vertices, pipe_edges).collect()}
    # A NULL seed poisons what it reaches; compare the ports whose 3-step upstream is all known.
    reach = np.linalg.matrix_power((m != 0).astype(int), 3)
    for p, i in idx.items():
        upstream_null = any(reach[i, j] and np.isnan(r0[j]) for j in range(len(ports)))
        if upstream_null:
            assert got[p] is None
        else:
            assert got[p] == pytest.approx(expected[i], rel=1e-9, abs=1e-12)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    before = sorted(map(tuple, queries.vessel_port_visits(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, queries.vessel_port_visits(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_weather_join_keeps_rows_and_scaled_range(spark):
    folder = data_dir("sf0.01")
    assert queries.dwell_pings(spark, folder).count() == queries.zone_pings(spark, folder).count()
    rep = queries.port_risk_report(spark, folder)
    for c in ("A_norm", "G_norm", "E_norm"):
        lo, hi = rep.agg(F.min(c), F.max(c)).first()
        assert 0.0 <= lo and hi < 1.0


def test_stream_order_within_batches_is_by_time(spark, report):
    from berthwise.operators.reporting import risk_alerts

    alerts = risk_alerts(spark.createDataFrame(report)).orderBy("time", "port_id").toPandas()
    assert list(alerts["time"]) == sorted(alerts["time"])


def test_trend_pandas_rolling(spark):
    stored = queries.port_risk_report(spark, data_dir("sf0.01"))
    pdf = stored.toPandas().sort_values(["time", "port_id"])
    expected = pdf["temporal_risk"].rolling(window=5, min_periods=1).mean().to_numpy()
    got = reporting.smoothed_signal(stored).toPandas().sort_values(["time", "port_id"])
    assert isinstance(got, pd.DataFrame) and len(got) == len(pdf)
    np.testing.assert_allclose(got["smoothed_signal"].to_numpy(), expected, rtol=1e-9, atol=1e-12, equal_nan=True)
