"""The worked example through every stage of the pipeline."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from berthwise.operators import graph, reporting
from tests.worked_example import example_pipeline

H = [dt.datetime(2024, 1, 1, h) for h in range(3)]

EXPECTED = {
    # (port, hour): avg_dwell, vessel_count, weather, anomaly, baseline, total, delta, flag, status, temporal, smoothed
    ("PORT_A", 0): (0.5, 2, 0.4, -0.316228, 0.205, 0.505, 0.3, False, "ELEVATED", 0.505, 0.505),
    ("PORT_A", 1): (1.0, 1, 0.0, 0.316228, 0.25, 0.55, 0.3, False, "CRITICAL", 0.531470, 0.345490),
    ("PORT_B", 0): (0.0, 1, 0.0, -0.948683, 0.0, 0.0, 0.0, False, "STABLE", 0.0, 0.2525),
    ("PORT_B", 1): (0.25, 2, 1.0, -0.632456, 0.2625, 0.2625, 0.0, False, "STABLE", 0.154412, 0.297720),
    ("PORT_C", 0): (None, 1, 0.0, None, None, None, None, False, "STABLE", None, 0.2525),
    ("PORT_C", 2): (2.0, 1, 0.0, 1.581139, 0.5, 0.651724, 0.151724, True, "CRITICAL", 0.651724, 0.334402),
}


def close(a, b, tol=1e-5):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (bool, str)):
        return a == b
    return abs(a - b) <= tol


@pytest.fixture(scope="module")
def pipe(spark, tmp_path_factory):
    p = example_pipeline(spark, str(tmp_path_factory.mktemp("worked")))
    p.run()
    return p


def test_dwell_per_ping(pipe):
    got = {(r["vessel_id"], r["timestamp"].strftime("%H:%M")): (r["port_id"], r["dwell_time"]) for r in pipe.dwell().collect()}
    assert got == {
        ("v1", "00:00"): ("PORT_A", None),
        ("v1", "00:30"): ("PORT_A", 0.5),
        ("v1", "01:30"): ("PORT_A", 1.0),
        ("v2", "00:10"): ("PORT_B", 0.0),
        ("v2", "01:10"): ("PORT_B", 0.0),
        ("v2", "01:40"): ("PORT_B", 0.5),
        ("v3", "00:00"): ("PORT_C", None),
        ("v3", "02:00"): ("PORT_C", 2.0),
    }


def test_graph_risk_and_loads(pipe):
    risk = {r["port_id"]: r["final_risk"] for r in pipe.graph_risk().collect()}
    assert close(risk["PORT_A"], 2.006070) and close(risk["PORT_B"], 1.146326) and close(risk["PORT_C"], 1.581139)
    loads = {r["port_id"]: r["normalized_load"] for r in graph.latest_port_state(pipe.features()).collect()}
    assert loads == {"PORT_A": 0.5, "PORT_B": 1.0, "PORT_C": 0.5}


def test_report_rows(pipe):
    report = pipe.report()
    trend = {(r["port_id"], r["time"]): r["smoothed_signal"] for r in reporting.smoothed_signal(report).collect()}
    rows = report.collect()
    assert len(rows) == len(EXPECTED)
    for r in rows:
        key = (r["port_id"], r["time"].hour)
        exp = EXPECTED[key]
        got = (
            r["avg_dwell"], r["vessel_count"], r["weather_score"], r["anomaly_score"], r["baseline_risk"],
            r["total_system_risk"], r["risk_delta"], r["high_risk_flag"], r["final_status"], r["temporal_risk"],
            trend[(r["port_id"], r["time"])],
        )
        assert all(close(g, e) for g, e in zip(got, exp)), (key, got, exp)


def test_quantiles_detection_alerts_severity(pipe):
    from berthwise.operators import scoring

    q = scoring.risk_quantiles(pipe.report()).first()
    assert q["n"] == 5 and close(q["q33"], 0.340100) and close(q["q66"], 0.533800) and close(q["q90"], 0.611034)
    det = reporting.hours_to_detection(pipe.report()).collect()
    assert [(r["port_id"], r["first_detection"].hour, r["hours_to_detection"]) for r in det] == [("PORT_C", 2, 2.0)]
    threats = {(r["port_id"], r["time"].hour): r["threat"] for r in reporting.risk_alerts(pipe.report()).collect()}
    assert threats[("PORT_A", 0)] == threats[("PORT_A", 1)] == "CASCADING RISK"
    assert sum(t == "CASCADING RISK" for t in threats.values()) == 2
    nodes = graph.topology_nodes(pipe.inputs.sea_routes)
    sev = {r["port_id"]: r["severity"] for r in reporting.node_severity(nodes, pipe.report()).collect()}
    assert sev == {"PORT_A": "HIGH", "PORT_B": "LOW", "PORT_C": "HIGH"}
    top = reporting.report_kpis(pipe.report()).first()
    assert top["data_points"] == 6 and top["top_port"] == "PORT_C" and close(top["top_risk"], 0.651724)


def test_graph_risk_is_the_same_on_every_hour_of_a_port(pipe):
    per_port = pipe.report().groupBy("port_id").agg(F.countDistinct("graph_risk").alias("n"), F.count("*").alias("rows"))
    rows = {r["port_id"]: (r["n"], r["rows"]) for r in per_port.collect()}
    assert rows == {"PORT_A": (1, 2), "PORT_B": (1, 2), "PORT_C": (1, 2)}


def test_rerun_replaces_tables(pipe):
    before = pipe.report().count()
    pipe.run()
    assert pipe.report().count() == before
    assert pipe.store.read("clean_positions").count() == 9
    assert pipe.features().where(F.col("port_id") == "PORT_C").count() == 2
