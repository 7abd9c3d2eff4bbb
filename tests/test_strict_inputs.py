"""Odd payloads, broken part files and awkward texts give their defined results."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from berthwise.functions.weather import reject_reason, weather_fields
from berthwise.operators.scoring import temporal_risk
from berthwise.schemas import REPORT
from berthwise.sources.audit import audit_datasets
from berthwise.sources.files import read_result_csv, write_csv
from berthwise.streaming.reports import read_report_stream


@pytest.mark.parametrize(
    ("payload", "expected", "reason"),
    [
        ('{"wind": {"speed": 4}, "rain": {"1h": 2.5}}', (True, 4.0, 2.5, None), None),
        ('{"wind": {"speed": "NaN"}, "rain": {"1h": "3"}}', (True, 0.0, 0.0, None), None),
        ('{"wind": {}}', (True, 0.0, 0.0, None), None),
        ('{"message": 404}', (False, None, None, None), "No wind data"),
        ('{"message": "gone"}', (False, None, None, "gone"), "gone"),
        ('{"wind": {"speed": 4}} and more', (False, None, None, None), "invalid JSON"),
        ('{"wind": {"speed": 4}}, "x": 1', (False, None, None, None), "invalid JSON"),
        ('{"wind": {"speed": 4}', (False, None, None, None), "invalid JSON"),
        (None, (False, None, None, None), "invalid JSON"),
    ],
)
def test_weather_payloads(spark, payload, expected, reason):
    row = spark.createDataFrame([(payload,)], "payload string").select(weather_fields("payload").alias("f")).select("f", reject_reason("f").alias("r")).first()
    assert (row.f.usable, row.f.wind_speed, row.f.rain_1h, row.f.message) == expected
    assert row.r == reason


def test_a_broken_part_file_is_reported(spark, scratch_dir):
    for name in ("good", "broken"):
        spark.range(3).repartition(2).write.parquet(f"{scratch_dir}/{name}")
    part = next(p for p in sorted(os.listdir(f"{scratch_dir}/broken")) if p.endswith(".parquet"))
    # Deliberately corrupted for the test.
    with open(f"{scratch_dir}/broken/zz-{part}", "wb") as out:
        out.write(b"not a table")
    found = audit_datasets(spark, [(n, f"{scratch_dir}/{n}") for n in ("good", "broken", "missing")]).collect()
    assert [tuple(r) for r in found] == [("good", True, 3, False), ("broken", False, None, None), ("missing", False, None, None)]


def test_awkward_texts_survive_csv(spark, scratch_dir):
    rows = [(1, " P "), (2, "a\nb"), (3, 'say "x", y'), (4, None), (5, "back\\slash")]
    write_csv(spark.createDataFrame(rows, "id long, text string"), f"{scratch_dir}/out", order_by=["id"])
    back = read_result_csv(spark, f"{scratch_dir}/out", "id long, text string").orderBy(F.col("id"))
    assert [tuple(r) for r in back.collect()] == rows


def test_awkward_port_names_survive_the_report_stream(spark, scratch_dir):
    ports = ['a"b', "two\nlines", " spaced ", "a,b"]
    rows = [(p, dt.datetime(2025, 1, 1, i), *[None] * (len(REPORT.fields) - 2)) for i, p in enumerate(ports)]
    write_csv(spark.createDataFrame(rows, REPORT), f"{scratch_dir}/reports")
    stream = read_report_stream(spark, f"{scratch_dir}/reports").select("port_id")
    query = stream.writeStream.format("memory").queryName("awkward_ports").trigger(availableNow=True)
    query.option("checkpointLocation", f"{scratch_dir}/progress").start().awaitTermination()
    assert sorted(r.port_id for r in spark.table("awkward_ports").collect()) == sorted(ports)


@pytest.mark.parametrize("decay", [0.7, 0.0, 0.99])
def test_smoothing_takes_all_history(spark, decay):
    rng = random.Random(4)
    rows = [(port, hour, None if rng.random() < 0.1 else rng.random()) for port in ("a", None) for hour in range(1500)]
    table = spark.createDataFrame(rows, "port_id string, time long, total_system_risk double")
    out = temporal_risk(table, decay).toPandas().sort_values("time")
    for _, port in out.groupby(out["port_id"].isna()):
        wanted = port["total_system_risk"].ewm(alpha=1 - decay, adjust=True).mean()
        assert np.allclose(port["temporal_risk"], wanted, rtol=1e-12, equal_nan=True)
