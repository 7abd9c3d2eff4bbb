"""Sketch-based queries stay within their stated error against exact answers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from berthwise.plans import queries
from tests.conftest import data_dir


def rank_ok(values: np.ndarray, estimate: float, q: float, slack: float) -> bool:
    """Some rank of ``estimate`` among ``values`` is within ``slack`` of ``q * n``."""
    below = int((values < estimate).sum())
    at_or_below = int((values <= estimate).sum())
    target = q * len(values)
    return estimate in set(values.tolist()) and (below - slack <= target <= at_or_below + slack)


@pytest.mark.parametrize("inputs", ["sf0.01", "odd"])
def test_approx_distinct_vessels(spark, inputs):
    folder = data_dir(inputs)
    est = queries.approx_distinct_vessels(spark, folder).toPandas()
    zoned = queries.zone_pings(spark, folder).toPandas()
    zoned["day"] = pd.to_datetime(zoned["timestamp"]).dt.date
    exact = zoned.groupby(["port_id", "day"]).agg(vessels=("vessel_id", "nunique"), pings=("vessel_id", "size")).reset_index()
    merged = est.merge(exact, on=["port_id", "day"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["pings_x"] == merged["pings_y"]).all()
    err = (merged["vessels_est"] - merged["vessels"]).abs()
    assert (err <= np.maximum(2, 0.15 * merged["vessels"])).all()


def test_approx_dwell_quantiles(spark):
    folder = data_dir("sf0.01")
    est = queries.approx_dwell_quantiles(spark, folder).toPandas()
    d = queries.dwell_pings(spark, folder).toPandas()
    d = d[(d["is_stationary"] == 1) & d["dwell_time"].notna()]
    for r in est.itertuples():
        vals = d.loc[d["port_id"] == r.port_id, "dwell_time"].to_numpy()
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, v, q, 0.01 * len(vals) + 1)


def test_arrival_lag_quantiles(spark):
    folder = data_dir("sf0.01")
    est = queries.arrival_lag_quantiles(spark, folder).toPandas()
    raw = pd.read_parquet(f"{folder}/position_reports.parquet")
    clean = queries.clean_positions(spark, folder).count()
    assert est["n"].sum() == clean
    assert set(est["station"]) == set(raw["source_file"].str.split("/").str[0])
    assert (est["p50"] <= est["p95"]).all() and (est["p95"] <= est["p99"]).all() and (est["p99"] <= est["max_lag"]).all()


def test_approx_risk_quantiles(spark):
    folder = data_dir("sf0.01")
    est = queries.approx_risk_quantiles(spark, folder).first()
    vals = queries.port_risk_report(spark, folder).toPandas()["total_system_risk"].dropna().to_numpy()
    assert est["n"] == len(vals)
    for q, v in ((0.33, est["q33"]), (0.66, est["q66"]), (0.9, est["q90"])):
        assert rank_ok(vals, v, q, 0.01 * len(vals))


def test_port_turnaround_times(spark):
    folder = data_dir("sf0.01")
    got = queries.port_turnaround_times(spark, folder).toPandas().set_index("port_id")
    visits = queries.vessel_port_visits(spark, folder).toPandas()
    exact = visits.groupby("port_id")["duration_hours"]
    assert (got["visits"] == exact.size().loc[got.index]).all() and len(got) == exact.ngroups
    np.testing.assert_allclose(got["mean_hours"], exact.mean().loc[got.index], rtol=1e-9)
    for port, r in got.iterrows():
        vals = visits.loc[visits["port_id"] == port, "duration_hours"].to_numpy()
        assert rank_ok(vals, r["p50_hours"], 0.5, 0.01 * len(vals) + 1)
