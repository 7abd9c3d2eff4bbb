"""Encounters, port areas and next ports on small tracks. All positions are made up for the tests."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from berthwise.operators.forecast import habit_shares, next_port_prediction
from berthwise.operators.spatial import close_encounters, port_areas
from berthwise.plans import queries
from tests.conftest import data_dir

PINGS = "vessel_id string, timestamp timestamp, latitude double, longitude double, speed double"


def at(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_encounters_across_midnight_meridian_and_pole(spark):
    rows = [
        ("b ", at(23, 55), 10.0, 179.999, 5.0), ("a", at(0, 5, 2), 10.0, -179.999, 5.0), ("a", at(0, 5, 2), 10.0, -179.999, 5.0),
        ("a ", at(0, 4, 2), 10.0, -179.999, 5.0), ("c", at(5), 89.999, 0.0, 1.0), ("d", at(5, 10), 89.999, 180.0, 1.0),
        ("e", at(5), 0.0, 0.0, 5.0), ("f", at(5, 11), 0.0, 0.0, 5.0), ("g", at(5), 0.0, 0.02, 5.0), ("h", at(5), 0.0, 0.0, 0.5), ("i", at(5), 91.0, 0.0, 5.0),
    ]
    met = close_encounters(spark.createDataFrame(rows, PINGS))
    out = met.select("vessel_a", "vessel_b", F.col("day").cast("string"), F.date_format("encountered_at", "HH:mm"), F.round("distance_nm", 3)).collect()
    assert sorted(map(tuple, out)) == [("a", "b", "2025-03-02", "00:04", 0.118), ("c", "d", "2025-03-01", "05:00", 0.12)]
    assert close_encounters(spark.createDataFrame([], PINGS)).count() == 0


def test_areas_join_touching_cells_only(spark):
    winding = [(0, 0), (1, 1), (2, 0), (3, -1), (3, -2), (2, -3), (-5, 5), (-5, 7), (900, 1800), (899, -1800)]
    rows = [(f"v{n}", at(1), i / 10 + 0.05 if i < 900 else 90.0, j / 10 + 0.05 if j < 1800 else 180.0, 0.2) for i, j in winding for n in range(3)]
    rows += [("v1", at(1), 0.55, 0.55, 0.2), ("v2", at(1), 0.55, 0.55, 0.2), ("v3", at(1), 0.55, 0.55, 2.0)]
    zones = spark.createDataFrame([("P2", 0.0, 0.0), ("P1", 0.0, 0.0), ("P0", -80.0, 0.0)], "port_id string, latitude double, longitude double")
    out = port_areas(spark.createDataFrame(rows, PINGS), zones).collect()
    assert sorted((r.cell_lat, r.cell_lon, r.cells, r.pings, r.vessels) for r in out) == [
        (-5, 5, 1, 3, 3), (-5, 7, 1, 3, 3), (0, 0, 6, 18, 3), (899, -1800, 1, 3, 3), (900, 1800, 1, 3, 3)
    ]
    assert {r.nearest_port for r in out} == {"P1"}
    assert port_areas(spark.createDataFrame([], PINGS), zones).count() == 0


def test_next_ports_beat_the_most_common_one_and_ignore_what_follows(spark):
    folder, since = data_dir("sf0.01"), dt.date(2025, 3, 24)
    pipe = queries.pipeline_for(spark, folder)
    visits = pipe.visits()
    out = queries.next_port_prediction(spark, folder).collect()
    assert len(out) == visits.where(F.col("departure") >= F.lit(since)).count()
    assert all(r.predicted_port and r.predicted_port != r.port_id for r in out)

    tracks, seen, true_next = defaultdict(list), defaultdict(Counter), {}
    for r in visits.orderBy("vessel_id", "run").collect():
        tracks[r.vessel_id].append(r)
    for track in tracks.values():
        for n, v in enumerate(track):
            after = next((w for w in track[n + 1 :] if w.port_id != v.port_id), None)
            true_next[v.vessel_id, v.arrival, v.port_id] = after and after.port_id
            if after and after.arrival < dt.datetime(2025, 3, 24):
                seen[v.port_id][after.port_id] += 1
    assert all(r.actual_port == true_next[r.vessel_id, r.arrival, r.port_id] for r in out)
    common = {p: min(c, key=lambda x: (-c[x], x)) for p, c in seen.items()}
    known = [r for r in out if r.actual_port]
    assert sum(r.predicted_port == r.actual_port for r in known) >= 1.1 * sum(common.get(r.port_id) == r.actual_port for r in known)

    until = dt.datetime(2025, 3, 26)
    past = next_port_prediction(visits.where(F.col("departure") < F.lit(until)), pipe.inputs.port_zones, since).collect()
    later = {(r.vessel_id, r.arrival, r.port_id): r.predicted_port for r in out}
    assert past and all(later[r.vessel_id, r.arrival, r.port_id] == r.predicted_port for r in past)


def test_next_port_without_any_past(spark):
    visits = spark.createDataFrame([("v", "P1", at(1, day=25), at(2, day=25), 0)], "vessel_id string, port_id string, arrival timestamp, departure timestamp, run long")
    zones = spark.createDataFrame([("P1",), ("P3",), ("P2",)], "port_id string")
    r = next_port_prediction(visits, zones, dt.date(2025, 3, 24)).first()
    assert (r.predicted_port, r.actual_port) == ("P2", None)


def test_vessels_habits_are_dealt_out_however_small_they_are(spark):
    seen = spark.range(200).selectExpr("'v' || id % 100 as vessel_id", "'Q' || id % 2 as came_from", "'R' || id % 2 as port_id", "'P' || (3 + id div 100) as next_port", "id div 100 + 1 as count")
    contexts = seen.select("vessel_id", "came_from", "port_id").distinct()
    for habit in (("vessel_id", "port_id"), ("vessel_id", "came_from", "port_id")):
        shares = habit_shares(contexts, seen, habit, tasks=20)
        assert shares.rdd.getNumPartitions() == 20
        assert Counter((r.next_port, round(r.share, 9)) for r in shares.collect()) == {("P3", 0.2): 100, ("P4", 0.4): 100}
