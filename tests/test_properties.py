"""Property tests: distributed operators against brute-force Python on random small inputs."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from berthwise import schemas
from berthwise.operators import graph, scoring, zones
from berthwise.operators.dwell import ping_gaps
from berthwise.operators.sequences import label_runs

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

maybe_value = st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False))


def ewma_brute(values, decay):
    """The adjusted form at non-NULL rows; a NULL row repeats the previous output."""
    out = []
    for t in range(len(values)):
        if values[t] is None:
            out.append(out[-1] if out else None)
            continue
        num = den = 0.0
        for i in range(t + 1):
            if values[i] is not None:
                w = decay ** (t - i)
                num += w * values[i]
                den += w
        out.append(num / den)
    return out


@SETTINGS
@given(values=st.lists(maybe_value, min_size=1, max_size=40), decay=st.sampled_from([0.0, 0.3, 0.7, 0.95]))
def test_ewma_matches_brute_force(spark, values, decay):
    df = spark.createDataFrame(
        [("P", T0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)],
        "port_id string, time timestamp, total_system_risk double",
    )
    got = [r["temporal_risk"] for r in scoring.temporal_risk(df, decay=decay).orderBy("time").collect()]
    for g, e in zip(got, ewma_brute(values, decay)):
        assert (g is None and e is None) or math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-12)


track_step = st.tuples(st.integers(min_value=0, max_value=95), st.sampled_from(["A", "B", "SEA"]))


@SETTINGS
@given(steps=st.lists(track_step, min_size=1, max_size=40))
def test_label_runs_and_gaps_match_brute_force(spark, steps):
    # Made-up tracks of two vessels: minutes since start (ties allowed) and a label.
    rows = []
    for n, (m, lab) in enumerate(steps):
        vessel = "v1" if n % 3 else "v2"
        rows.append((vessel, T0 + dt.timedelta(minutes=m), lab))
    df = spark.createDataFrame(rows, "vessel_id string, timestamp timestamp, port_id string").withColumn(
        "time", F.date_trunc("hour", "timestamp")
    ).withColumn("speed", F.lit(0.5))
    got_runs = {}
    for r in label_runs(df, "vessel_id", "time", ["timestamp", "port_id"], "port_id").collect():
        got_runs.setdefault(r["vessel_id"], []).append((r["timestamp"], r["port_id"], r["run"]))
    got_gaps = {}
    for r in ping_gaps(df.select("vessel_id", "timestamp", "time", "speed", "port_id")).collect():
        got_gaps.setdefault(r["vessel_id"], []).append((r["timestamp"], r["port_id"], r["time_diff"]))
    for vessel in {v for v, _, _ in rows}:
        seq = sorted((ts.replace(tzinfo=None), lab) for v, ts, lab in rows if v == vessel)
        runs, run, prev = [], 0, None
        for ts, lab in seq:
            if prev is None or lab != prev:
                run += 1
            runs.append((ts, lab, run))
            prev = lab
        assert sorted(got_runs[vessel]) == runs
        gaps = [(seq[0][0], seq[0][1], None)] + [
            (ts, lab, int((ts - seq[i][0]).total_seconds())) for i, (ts, lab) in enumerate(seq[1:])
        ]
        assert sorted(got_gaps[vessel], key=lambda x: (x[0], x[1], -1 if x[2] is None else x[2])) == sorted(
            gaps, key=lambda x: (x[0], x[1], -1 if x[2] is None else x[2])
        )


band = st.tuples(
    st.floats(min_value=-10, max_value=10, allow_nan=False).map(lambda x: round(x, 1)),
    st.floats(min_value=0, max_value=6, allow_nan=False).map(lambda x: round(x, 1)),
    st.integers(min_value=1, max_value=4),
)


@SETTINGS
@given(bands=st.lists(band, min_size=1, max_size=6), lats=st.lists(st.integers(min_value=-120, max_value=170), min_size=1, max_size=30))
def test_zone_labels_match_brute_force(spark, bands, lats):
    zone_rows = [(f"P{i}", f"p{i}", 0.0, 0.0, lo, lo + width, prio) for i, (lo, width, prio) in enumerate(bands)]
    z = spark.createDataFrame(zone_rows, schemas.PORT_ZONES)
    points = [x / 10 for x in lats] + [lo for lo, _, _ in bands] + [lo + w for lo, w, _ in bands]
    pings = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "id int, latitude double")
    got = {r["id"]: r["port_id"] for r in zones.assign_port(pings, z).collect()}
    for i, p in enumerate(points):
        inside = sorted((prio, pid) for pid, _, _, _, lo, hi, prio in zone_rows if lo <= p <= hi)
        assert got[i] == (inside[0][1] if inside else "SEA"), (p, inside)


@SETTINGS
@given(
    seeds=st.lists(st.one_of(st.none(), st.floats(min_value=-2, max_value=2, allow_nan=False)), min_size=1, max_size=6),
    edges=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), st.floats(0, 1, allow_nan=False)), max_size=10),
    gamma=st.sampled_from([0.0, 0.5, 0.75]),
)
def test_propagation_matches_brute_force(spark, seeds, edges, gamma):
    n = len(seeds)
    ports = [f"P{i}" for i in range(n)]
    edge_map = {}
    for s, d, w in edges:
        if s < n and d < n:
            edge_map[(s, d)] = w
    v = spark.createDataFrame([(ports[i], seeds[i]) for i in range(n)], "port_id string, risk double")
    e = spark.createDataFrame(
        [(ports[s], ports[d], w) for (s, d), w in edge_map.items()], "src string, dst string, weight double"
    )
    got = {r["port_id"]: r["final_risk"] for r in graph.propagate_risk(v, e, gamma=gamma, steps=3).collect()}
    risk = list(seeds)
    for _ in range(3):
        nxt = []
        for t in range(n):
            incoming = [(s, w) for (s, d), w in edge_map.items() if d == t]
            if risk[t] is None or any(risk[s] is None for s, _ in incoming):
                nxt.append(None)
            else:
                nxt.append(risk[t] + gamma * sum(w * risk[s] for s, w in incoming))
        risk = nxt
    for i, p in enumerate(ports):
        assert (got[p] is None and risk[i] is None) or math.isclose(got[p], risk[i], rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(
    values=st.lists(maybe_value, min_size=1, max_size=50),
    ports=st.lists(st.sampled_from(["A", "B", "C"]), min_size=1, max_size=50),
    hours=st.lists(st.integers(min_value=0, max_value=200), min_size=1, max_size=50),
)
def test_global_trend_matches_brute_force(spark, values, ports, hours):
    from berthwise.operators.reporting import smoothed_signal

    keys = sorted({(h, p) for h, p in zip(hours, ports)})
    rows = [(T0 + dt.timedelta(hours=h), p, values[i % len(values)]) for i, (h, p) in enumerate(keys)]
    df = spark.createDataFrame(rows, "time timestamp, port_id string, temporal_risk double")
    got = {(r["time"], r["port_id"]): r["smoothed_signal"] for r in smoothed_signal(df).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    for i, (t, p, _) in enumerate(ordered):
        window = [v for _, _, v in ordered[max(0, i - 4): i + 1] if v is not None]
        expected = sum(window) / len(window) if window else None
        g = got[(t.replace(tzinfo=None), p)]
        assert (g is None and expected is None) or math.isclose(g, expected, rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(
    responses=st.lists(
        st.tuples(
            st.sampled_from(["PORT_A", "PORT_B", "port_a"]),
            st.integers(min_value=0, max_value=180),
            st.one_of(st.none(), st.floats(min_value=0, max_value=40, allow_nan=False)),
            st.booleans(),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_weather_winner_matches_brute_force(spark, responses):
    import json

    from berthwise.operators.weather import ingest_weather

    # Made-up responses: some without wind (unusable), fetch minutes may tie.
    rows = []
    for rid, (port, minute, speed, has_wind) in enumerate(responses):
        body = json.dumps({"wind": {"speed": speed}} if has_wind else {"message": "no data"})
        rows.append((rid, port, 1.0, 2.0, T0 + dt.timedelta(minutes=minute), body))
    df = spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)
    got = {(r["port_id"], r["time"]): r["weather_score"] for r in ingest_weather(df).collect()}
    best = {}
    for rid, port, _, _, fetched, body in rows:
        parsed = json.loads(body)
        if "wind" not in parsed:
            continue
        hour = fetched.replace(minute=0, tzinfo=None)
        score = min((parsed["wind"]["speed"] or 0.0) / 20, 1.0)
        key = (port, hour)
        if key not in best or (fetched, rid) > best[key][0]:
            best[key] = ((fetched, rid), score)
    assert set(got) == set(best)
    for key, (_, score) in best.items():
        assert math.isclose(got[key], score, rel_tol=1e-12, abs_tol=1e-12)
