"""Sources and sinks: CSV export round trip, guarded Parquet writes, dimension tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from berthwise import schemas
from berthwise.sources.files import dimension_table, read_result_csv, write_csv, write_parquet

UTC = dt.timezone.utc


def test_csv_round_trip_keeps_nulls_precision_and_order(spark, tmp_path):
    # Made-up report rows with NULLs and awkward doubles.
    values = [1 / 3, 1e-300, 123456.789012345678, None]
    rows = []
    for i, v in enumerate(values):
        row = {c: None for c in schemas.REPORT_COLUMNS}
        row.update(port_id=f"P{3 - i}", time=dt.datetime(2024, 1, 1, i, tzinfo=UTC), total_system_risk=v,
                   final_status="STABLE" if v is None else "CRITICAL", high_risk_flag=v is not None, vessel_count=i)
        rows.append(tuple(row[c] for c in schemas.REPORT_COLUMNS))
    df = spark.createDataFrame(rows, schemas.REPORT)
    path = str(tmp_path / "export")
    write_csv(df, path, order_by=["port_id", "time"])
    back = read_result_csv(spark, path, schemas.REPORT).orderBy("port_id", "time").collect()
    assert [r["port_id"] for r in back] == ["P0", "P1", "P2", "P3"]
    by_port = {r["port_id"]: r for r in back}
    assert by_port["P0"]["total_system_risk"] is None and by_port["P0"]["avg_dwell"] is None
    assert by_port["P3"]["total_system_risk"] == 1 / 3
    assert by_port["P2"]["total_system_risk"] == 1e-300
    assert by_port["P1"]["total_system_risk"] == 123456.789012345678
    assert by_port["P3"]["time"] == dt.datetime(2024, 1, 1, 0)
    assert by_port["P3"]["high_risk_flag"] is True
    text = "".join(p.read_text() for p in sorted((tmp_path / "export").glob("part-*.csv")))
    assert "NaN" not in text and text.splitlines()[0].startswith("port_id,time,")
    write_csv(df.limit(1), path)
    assert read_result_csv(spark, path, schemas.REPORT).count() == 1


def test_guarded_parquet_write_keeps_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    assert write_parquet(spark.range(3), path)
    assert not write_parquet(spark.range(0), path, skip_if_empty=True)
    assert spark.read.parquet(path).count() == 3
    assert write_parquet(spark.range(5).withColumn("day", F.lit("d")), path, partition_by=["day"])
    assert spark.read.parquet(path).count() == 5


def test_dimension_table_has_declared_schema(spark):
    ports = dimension_table(spark, [("PORT_A", 51.5, -0.12)], "port_id string, latitude double, longitude double")
    assert ports.schema.simpleString() == "struct<port_id:string,latitude:double,longitude:double>"
