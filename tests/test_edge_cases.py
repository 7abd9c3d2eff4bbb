"""Edge cases of validation, zones, weather, dwell, propagation, scoring and the feed.

Every input row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from berthwise import schemas
from berthwise.functions.risk import threat_label
from berthwise.operators import features, graph, ingest, reporting, scoring, weather, zones
from berthwise.operators.dwell import ping_gaps
from berthwise.plans.pipeline import Inputs, RiskPipeline
from berthwise.plans.store import TableStore
from berthwise.sources.audit import audit_datasets
from berthwise.sources.files import read_positions_csv
from tests.worked_example import ROUTES, ZONES

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def raw(spark, rows):
    full = [(m, t, lon, lat, sog, None, None, None, None, T0, "rx/20240101/00.csv") for m, t, lon, lat, sog in rows]
    return spark.createDataFrame(full, schemas.POSITION_REPORTS)


def test_csv_binds_by_position(spark, tmp_path):
    path = tmp_path / "p.csv"
    path.write_text("id,when,a,b,c,extra1,extra2\n123,2024-01-01T00:00:00,51.0,-1.0,0.5,x,y\n124,bad,oops,2,3,x,y\n")
    rows = read_positions_csv(spark, str(path)).collect()
    assert rows[0] == Row(mmsi="123", base_date_time="2024-01-01T00:00:00", lat=51.0, lon=-1.0, sog=0.5)
    assert rows[1]["lat"] is None and rows[1]["lon"] == 2.0


def test_validation_drops_without_error(spark):
    rows = [
        ("1", "2025-03-03T10:00:00", 1.0, 51.0, 0.0),
        ("2", "2025-03-03 10:00:00.123456", 1.0, 51.0, 102.3),
        ("3", "2025-03-03T10:00:00.1234567", 1.0, 51.0, 1.0),
        ("4", "2025-02-30T10:00:00", 1.0, 51.0, 1.0),
        ("5", "2025-03-03T25:00:00", 1.0, 51.0, 1.0),
        ("6", "05/03/2025 14:22", 1.0, 51.0, 1.0),
        ("7", "1741000000", 1.0, 51.0, 1.0),
        (None, "2025-03-03T10:00:00", 1.0, 51.0, 1.0),
        ("9", "2025-03-03T10:00:00", float("nan"), 51.0, 1.0),
        ("10", "2025-03-03T10:00:00", 1.0, 91.0, -1.0),
        ("11", "2025-03-03T10:00:00", 181.0, 91.0, float("nan")),
        ("12 ", "2025-03-03T10:00:00", 1.0, 91.0, 5.0),
    ]
    df = raw(spark, rows)
    kept = {r["vessel_id"] for r in ingest.clean_positions(df).collect()}
    assert kept == {"1", "2", "12 "}
    reasons = {r["mmsi"]: r["reason"] for r in ingest.position_quarantine(df).collect()}
    assert reasons == {
        "3": "bad_time", "4": "bad_time", "5": "bad_time", "6": "bad_time", "7": "bad_time",
        None: "missing_vessel", "9": "missing_position", "10": "bad_speed", "11": "bad_speed",
    }
    clean = {r["vessel_id"]: r for r in ingest.clean_positions(df).collect()}
    assert clean["2"]["timestamp"] == dt.datetime(2025, 3, 3, 10, 0, 0, 123456)
    assert clean["2"]["time"] == dt.datetime(2025, 3, 3, 10)


def test_zone_edges_priority_and_longitude(spark):
    z = spark.createDataFrame(
        ZONES + [("PORT_X", "Overlap", 0.0, 0.0, 52.0, 60.0, 0), ("PORT_N", "No band", 0.0, 0.0, None, None, 9)],
        schemas.PORT_ZONES,
    )
    pings = spark.createDataFrame(
        [(1, 51.0, 170.0), (2, 53.0001, 0.0), (3, 52.5, 0.0), (4, 50.0, -179.0), (5, 42.0, 0.0), (6, -5.0, 0.0)],
        "id int, latitude double, longitude double",
    )
    got = {r["id"]: r["port_id"] for r in zones.assign_port(pings, z).collect()}
    assert got == {1: "PORT_A", 2: "PORT_X", 3: "PORT_X", 4: "PORT_A", 5: "PORT_B", 6: "SEA"}
    only_abc = spark.createDataFrame(ZONES, schemas.PORT_ZONES)
    assert {r["id"]: r["port_id"] for r in zones.assign_port(pings, only_abc).collect()}[2] == "SEA"


def test_zone_ties_on_priority_take_smaller_port(spark):
    z = spark.createDataFrame(
        [("PORT_Q", "q", 0.0, 0.0, 10.0, 20.0, 5), ("PORT_P", "p", 0.0, 0.0, 15.0, 25.0, 5)], schemas.PORT_ZONES
    )
    pings = spark.createDataFrame([(1, 16.0), (2, 12.0), (3, 22.0)], "id int, latitude double")
    assert {r["id"]: r["port_id"] for r in zones.assign_port(pings, z).collect()} == {1: "PORT_P", 2: "PORT_Q", 3: "PORT_P"}


def test_weather_scores_and_rejects(spark):
    payloads = [
        (1, json.dumps({"wind": {"speed": 4}, "rain": {"1h": 2}})),
        (2, json.dumps({"wind": {"speed": 30}})),
        (3, json.dumps({"wind": {}})),
        (4, json.dumps({"rain": {"1h": 2}})),
        (5, '{"wind": {"speed": 3.0}, "rain": {"1'),
        (6, json.dumps({"status": 401, "message": "denied"})),
        (7, None),
        (8, ""),
        (9, json.dumps({"wind": {"speed": None}, "rain": {"3h": 5}})),
    ]
    rows = [(i, "PORT_A", 51.0, 0.0, T0 + dt.timedelta(hours=i), p) for i, p in payloads]
    resp = spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)
    scores = {r["time"].hour: r["weather_score"] for r in weather.ingest_weather(resp).collect()}
    assert scores == {1: pytest.approx(0.4), 2: 1.0, 3: 0.0, 9: 0.0}
    reasons = {r["response_id"]: r["reason"] for r in weather.weather_rejects(resp).collect()}
    assert reasons == {4: "No wind data", 5: "invalid JSON", 6: "denied", 7: "invalid JSON", 8: "invalid JSON"}


def test_later_response_wins_and_join_keeps_rows(spark):
    t = T0 + dt.timedelta(minutes=5)
    resp = spark.createDataFrame(
        [
            (1, "PORT_A", 1.0, 1.0, t, json.dumps({"wind": {"speed": 2}})),
            (2, "PORT_A", 2.0, 2.0, t + dt.timedelta(minutes=30), json.dumps({"wind": {"speed": 10}})),
            (3, "PORT_A", 3.0, 3.0, t + dt.timedelta(minutes=30), json.dumps({"wind": {"speed": 4}})),
        ],
        schemas.WEATHER_RESPONSES,
    )
    w = weather.ingest_weather(resp).collect()
    assert len(w) == 1 and w[0]["weather_score"] == pytest.approx(0.2) and w[0]["latitude"] == 3.0


def test_gap_floors_to_whole_seconds(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    pings = spark.createDataFrame(
        [("v", base + dt.timedelta(milliseconds=900), 0.1, "PORT_A"), ("v", base + dt.timedelta(seconds=1), 0.1, "PORT_A")],
        "vessel_id string, timestamp timestamp, speed double, port_id string",
    ).withColumn("time", F.date_trunc("hour", "timestamp"))
    diffs = sorted((r["time_diff"] is None, r["time_diff"]) for r in ping_gaps(pings).collect())
    assert diffs == [(False, 1), (True, None)]


def test_gaps_cross_hour_buckets_and_days(spark):
    base = dt.datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC)
    stamps = [base, base + dt.timedelta(seconds=2), base + dt.timedelta(hours=5), base + dt.timedelta(days=3)]
    pings = spark.createDataFrame(
        [("v", s, 0.1, "PORT_A") for s in stamps], "vessel_id string, timestamp timestamp, speed double, port_id string"
    ).withColumn("time", F.date_trunc("hour", "timestamp"))
    got = sorted((r["timestamp"], r["time_diff"]) for r in ping_gaps(pings).collect())
    assert [d for _, d in got] == [None, 2, 5 * 3600 - 2, 3 * 86400 - 5 * 3600]


def test_anomaly_null_for_single_or_constant(spark):
    one = spark.createDataFrame([("P", T0, 1.0)], "port_id string, time timestamp, avg_dwell double")
    assert features.dwell_anomaly(one).first()["anomaly_score"] is None
    const = spark.createDataFrame(
        [("P", T0, 2.0), ("Q", T0, 2.0), ("R", T0, None)], "port_id string, time timestamp, avg_dwell double"
    )
    assert [r["anomaly_score"] for r in features.dwell_anomaly(const).collect()] == [None, None, None]


def test_propagation_null_rule_isolated_and_unknown_ports(spark):
    v = spark.createDataFrame([("A", 1.0), ("B", None), ("C", 2.0), ("D", 3.0), ("E", 1.0)], "port_id string, risk double")
    e = spark.createDataFrame(
        [("B", "C", 1.0), ("C", "E", 1.0), ("A", "A", 0.5)], "src string, dst string, weight double"
    )
    out = {r["port_id"]: r["final_risk"] for r in graph.propagate_risk(v, e, gamma=0.75, steps=2).collect()}
    assert out["B"] is None and out["C"] is None and out["E"] is None
    assert out["D"] == 3.0
    assert out["A"] == pytest.approx(1.0 * (1 + 0.75 * 0.5) ** 2)
    routes = spark.createDataFrame(
        [(1, "A", "Z", None, "feeder"), (2, "A", None, None, "feeder"), (3, "A", "C", 1.0, "feeder"), (4, "A", "C", 2.0, "x")],
        schemas.SEA_ROUTES,
    )
    act = graph.active_routes(routes, v).collect()
    assert [(r["src_port"], r["dst_port"]) for r in act] == [("A", "C")]


def test_gamma_zero_keeps_seeds(spark):
    v = spark.createDataFrame([("A", 1.0), ("B", -2.0)], "port_id string, risk double")
    e = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 1.0)], "src string, dst string, weight double")
    assert {r["port_id"]: r["final_risk"] for r in graph.propagate_risk(v, e, gamma=0.0).collect()} == {"A": 1.0, "B": -2.0}


def test_constant_weather_scales_to_zero(spark):
    df = spark.createDataFrame([(0.3, 1.0, 2.0), (0.3, 2.0, 3.0)], "weather_score double, anomaly_score double, graph_risk double")
    assert {r["E_norm"] for r in scoring.minmax_normalize(df).collect()} == {0.0}


def test_nan_and_null_risk_are_quiet(spark):
    df = spark.createDataFrame(
        [("P", T0, float("nan"), float("nan")), ("P", T0 + dt.timedelta(hours=1), 0.5, 0.5),
         ("P", T0 + dt.timedelta(hours=2), None, None), ("P", T0 + dt.timedelta(hours=3), 0.1, 0.1)],
        "port_id string, time timestamp, total_system_risk double, risk_delta double",
    )
    out = scoring.flag_and_tier(df).collect()
    by_hour = {r["time"].hour: r for r in out}
    assert by_hour[0]["high_risk_flag"] is False and by_hour[0]["final_status"] == "STABLE"
    assert by_hour[2]["high_risk_flag"] is False and by_hour[2]["final_status"] == "STABLE"
    labels = {r["time"].hour: r["threat"] for r in df.select("time", threat_label("risk_delta").alias("threat")).collect()}
    assert labels == {0: "NORMAL", 1: "CASCADING RISK", 2: "NORMAL", 3: "NORMAL"}


def test_value_equal_to_cut_takes_lower_tier(spark):
    vals = [0.0, 1.0, 1.0, 1.0, 2.0]
    df = spark.createDataFrame(
        [("P", T0 + dt.timedelta(hours=i), v) for i, v in enumerate(vals)], "port_id string, time timestamp, total_system_risk double"
    )
    q = scoring.risk_quantiles(df).first()
    assert q["q33"] == 1.0 and q["q66"] == 1.0
    tiers = [r["final_status"] for r in scoring.flag_and_tier(df).orderBy("time").collect()]
    assert tiers == ["STABLE", "STABLE", "STABLE", "STABLE", "CRITICAL"]


def test_detection_never_flagged_and_first_hour(spark):
    rows = [("A", T0, True), ("A", T0 + dt.timedelta(hours=1), False), ("B", T0, False), ("C", T0, False),
            ("C", T0 + dt.timedelta(hours=3), True)]
    df = spark.createDataFrame(rows, "port_id string, time timestamp, high_risk_flag boolean")
    got = {r["port_id"]: r["hours_to_detection"] for r in reporting.hours_to_detection(df).collect()}
    assert got == {"A": 0.0, "C": 3.0}


def test_ewma_matches_adjusted_form_with_nulls(spark):
    vals = [None, 1.0, None, 3.0, 5.0]
    df = spark.createDataFrame(
        [("P", T0 + dt.timedelta(hours=i), v) for i, v in enumerate(vals)], "port_id string, time timestamp, total_system_risk double"
    )
    got = [r["temporal_risk"] for r in scoring.temporal_risk(df).orderBy("time").collect()]
    assert got[0] is None and got[1:] == pytest.approx([1.0, 1.0, 2.342282, 3.643172], abs=1e-6)


def test_rolling_mean_with_null_slots(spark):
    vals = [None, 1.0, None, 3.0, 5.0]
    df = spark.createDataFrame(
        [("P", T0 + dt.timedelta(hours=i), v) for i, v in enumerate(vals)], "port_id string, time timestamp, temporal_risk double"
    )
    for out in (reporting.smoothed_signal(df), reporting.port_smoothed_signal(df)):
        got = [r["smoothed_signal"] for r in out.orderBy("time").collect()]
        assert got[0] is None and got[1:] == [1.0, 1.0, 2.0, 3.0]


def test_node_without_rows_is_zero_and_low(spark):
    routes = spark.createDataFrame(ROUTES + [(9, "PORT_Z", "PORT_A", None, "feeder")], schemas.SEA_ROUTES)
    report = spark.createDataFrame(
        [("PORT_A", 0.6), ("PORT_B", None), ("PORT_C", 0.31)], "port_id string, total_system_risk double"
    )
    got = {r["port_id"]: (r["peak_risk"], r["severity"]) for r in reporting.node_severity(graph.topology_nodes(routes), report).collect()}
    assert got == {"PORT_A": (0.6, "HIGH"), "PORT_B": (None, "LOW"), "PORT_C": (0.31, "MEDIUM"), "PORT_Z": (0.0, "LOW")}


def test_alert_defaults_apply_to_absent_columns_only(spark):
    df = spark.createDataFrame([(T0, "A", None), (None, "B", 0.5)], "time timestamp, port_id string, final_status string")
    out = reporting.risk_alerts(df).collect()
    assert len(out) == 1
    assert out[0]["final_status"] is None and out[0]["total_system_risk"] == 0.0 and out[0]["threat"] == "NORMAL"
    bare = spark.createDataFrame([(T0,)], "time timestamp")
    r = reporting.risk_alerts(bare).first()
    assert (r["port_id"], r["final_status"], r["total_system_risk"]) == ("UNKNOWN", "N/A", 0.0)


def test_no_usable_weather_keeps_old_table(spark, tmp_path):
    from tests.worked_example import example_pipeline

    pipe = example_pipeline(spark, str(tmp_path / "store"))
    pipe.run(until="weather_scores")
    before = pipe.weather().count()
    bad = spark.createDataFrame([(9, "PORT_A", 0.0, 0.0, T0, json.dumps({"message": "denied"}))], schemas.WEATHER_RESPONSES)
    later = RiskPipeline(spark, Inputs(pipe.inputs.positions, bad, pipe.inputs.port_zones, pipe.inputs.sea_routes), TableStore(spark, str(tmp_path / "store")))
    later.run(until="weather_scores")
    assert later.weather().count() == before == 2
    assert later.store.read("weather_rejects").count() == 1


def test_audit_survives_missing_dataset(spark, tmp_path):
    good = str(tmp_path / "good")
    spark.range(3).write.parquet(good)
    empty = str(tmp_path / "empty")
    spark.range(0).write.parquet(empty)
    out = {r["dataset"]: (r["readable"], r["rows"], r["empty"]) for r in audit_datasets(
        spark, [("good", good), ("gone", str(tmp_path / "nothing")), ("empty", empty)]).collect()}
    assert out == {"good": (True, 3, False), "gone": (False, None, None), "empty": (True, 0, True)}


def test_swap_twice_is_identity(spark):
    df = spark.createDataFrame([(1.0, 2.0, "x")], "latitude double, longitude double, k string")
    assert ingest.swap_coordinates(ingest.swap_coordinates(df)).collect() == df.collect()
    assert ingest.swap_coordinates(df).first()["latitude"] == 2.0


def test_label_runs_across_hour_buckets_with_ties(spark):
    from berthwise.operators.sequences import label_runs

    base = dt.datetime(2024, 1, 1, 0, 50, tzinfo=UTC)
    # Made-up track: A A | A(dup) A B | B | A, crossing three hour buckets.
    track = [
        (0, "A"), (5, "A"), (15, "A"), (15, "A"), (20, "B"), (75, "B"), (130, "A"),
    ]
    rows = [("v", base + dt.timedelta(minutes=m), lab) for m, lab in track]
    df = spark.createDataFrame(rows, "vessel_id string, timestamp timestamp, port_id string").withColumn(
        "time", F.date_trunc("hour", "timestamp")
    )
    out = label_runs(df, "vessel_id", "time", ["timestamp", "port_id"], "port_id").orderBy("timestamp").collect()
    assert [r["run"] for r in out] == [1, 1, 1, 1, 2, 2, 3]


def test_duplicates_group_nan_null_and_signed_zero_alike(spark):
    nan = float("nan")
    rows = [
        ("1", "2025-03-03T10:00:00", -0.0, 51.0, 1.0),
        ("1", "2025-03-03T10:00:00", 0.0, 51.0, 1.0),
        (None, "t", 1.0, nan, nan),
        (None, "t", 1.0, nan, nan),
        ("2", None, 1.0, 2.0, None),
        ("2", None, 1.0, 2.0, None),
        ("2 ", None, 1.0, 2.0, None),
        ("3", "2025-03-03T10:00:00", 1.0, 2.0, 3.0),
    ]
    full = [(m, t, lon, lat, sog, None, None, None, None, T0, f"f{i % 2}") for i, (m, t, lon, lat, sog) in enumerate(rows)]
    df = spark.createDataFrame(full, schemas.POSITION_REPORTS)
    got = sorted((r["mmsi"] or "", r["copies"], r["files"]) for r in ingest.duplicate_messages(df).collect())
    assert got == [("", 2, 2), ("1", 2, 2), ("2", 2, 2)]
