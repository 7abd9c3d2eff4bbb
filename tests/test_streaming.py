"""Library streaming jobs on small made-up files: restarts add nothing twice, state carries over."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from berthwise import schemas
from berthwise.streaming import reports as rstream
from berthwise.streaming import weather as wstream

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def reports_rows(n0: int, n: int):
    # Made-up position reports: a valid one every 10 minutes in the PORT_A band, every fifth invalid.
    rows = []
    for i in range(n0, n0 + n):
        ts = T0 + dt.timedelta(minutes=10 * i)
        text = ts.strftime("%Y-%m-%dT%H:%M:%S") if i % 5 else "not-a-time"
        rows.append(("v1", text, 0.0, 51.0, 0.5, None, None, None, None, ts, f"rx/20240101/{ts:%H}.csv"))
    return rows


def write_files(spark, rows, folder):
    spark.createDataFrame(rows, schemas.POSITION_REPORTS).repartition(2).write.parquet(folder)


def test_alert_stream_orders_each_batch_and_drops_bad_times(spark, tmp_path):
    src, sink, ck = tmp_path / "src", str(tmp_path / "alerts"), str(tmp_path / "ck")
    (src / "a").mkdir(parents=True)
    header = ",".join(schemas.REPORT_COLUMNS)
    lines = [header]
    for h, port, delta in ((2, "B", 0.3), (0, "A", 0.1), (1, "A", None)):
        fields = {c: "" for c in schemas.REPORT_COLUMNS}
        fields.update(port_id=port, time=f"2024-01-01T0{h}:00:00.000000Z", total_system_risk="0.5",
                      risk_delta="" if delta is None else str(delta), final_status="STABLE", high_risk_flag="false")
        lines.append(",".join(fields[c] for c in schemas.REPORT_COLUMNS))
    lines.append(",".join(["C", "garbage"] + [""] * (len(schemas.REPORT_COLUMNS) - 2)))
    (src / "a" / "part-0.csv").write_text("\n".join(lines) + "\n")
    q = rstream.start_alert_stream(rstream.read_report_stream(spark, f"{src}/*"), sink, ck)
    q.awaitTermination()
    batch = spark.read.parquet(f"{sink}/batch_id=0").collect()
    assert [(r["time"].hour, r["port_id"]) for r in batch] == [(0, "A"), (1, "A"), (2, "B")]
    assert [r["threat"] for r in batch] == ["NORMAL", "NORMAL", "CASCADING RISK"]
    rstream.start_alert_stream(rstream.read_report_stream(spark, f"{src}/*"), sink, ck).awaitTermination()
    assert rstream.read_delivered_alerts(spark, sink).count() == 3


def test_weather_stream_keeps_latest_fetch(spark, tmp_path):
    src, table, rej, ck = tmp_path / "src", str(tmp_path / "w"), str(tmp_path / "rej"), str(tmp_path / "ck")
    t = T0 + dt.timedelta(minutes=5)
    late_first = [(2, "PORT_A", 1.0, 1.0, t + dt.timedelta(minutes=30), json.dumps({"wind": {"speed": 10}}))]
    early_later = [(1, "PORT_A", 1.0, 1.0, t, json.dumps({"wind": {"speed": 2}})),
                   (3, "PORT_A", 1.0, 1.0, t, json.dumps({"message": "quota"}))]
    run = lambda: wstream.start_weather_latest(wstream.read_weather_stream(spark, f"{src}/*"), table, rej, ck)
    spark.createDataFrame(late_first, schemas.WEATHER_RESPONSES).write.parquet(str(src / "a"))
    run().awaitTermination()
    spark.createDataFrame(early_later, schemas.WEATHER_RESPONSES).write.parquet(str(src / "b"))
    run().awaitTermination()
    rows = wstream.read_weather_table(spark, table).collect()
    assert len(rows) == 1 and rows[0]["weather_score"] == 0.5
    assert [r["reason"] for r in wstream.read_weather_rejects(spark, rej).collect()] == ["quota"]


def test_live_port_risk_carries_state_across_restart(spark, tmp_path):
    src, table, ck = tmp_path / "src", str(tmp_path / "live"), str(tmp_path / "ck")
    report = spark.createDataFrame(
        [("A", T0, 0.2), ("A", T0 + dt.timedelta(hours=1), 0.6), ("B", T0, None)],
        "port_id string, time timestamp, total_system_risk double",
    )
    full = report.select(*[F.col(c) if c in report.columns else F.lit(None).cast(f.dataType).alias(c)
                           for c, f in zip(schemas.REPORT_COLUMNS, schemas.REPORT.fields)])
    from berthwise.sources.files import write_csv

    write_csv(full.where(F.col("time") == T0), str(src / "a"))
    run = lambda: rstream.start_live_port_risk(rstream.read_report_stream(spark, f"{src}/*"), table, ck)
    run().awaitTermination()
    write_csv(full.where(F.col("time") != T0), str(src / "b"))
    run().awaitTermination()
    got = {r["port_id"]: (r["rows"], r["peak_risk"], r["severity"]) for r in spark.read.parquet(table).collect()}
    assert got == {"A": (2, 0.6, "HIGH"), "B": (1, None, "LOW")}
