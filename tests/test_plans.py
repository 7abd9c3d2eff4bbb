"""Physical plans: no Python evaluation, partitioned windows, pruned scans, broadcast small sides."""

from __future__ import annotations

import re

from berthwise.operators.dwell import dwell_pings
from berthwise.plans import queries
from berthwise.plans.pipeline import pipeline_for
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_run_without_python_udfs(spark):
    folder = data_dir("sf0.001")
    for name in ("vessel_ping_gaps", "port_hour_features", "port_risk_report", "vessel_port_visits", "risk_trend"):
        text = plan_text(getattr(queries, name)(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text, name


def test_ping_windows_are_partitioned_by_vessel_and_hour(spark):
    folder = data_dir("sf0.001")
    pipe = pipeline_for(spark, folder)
    text = plan_text(dwell_pings(pipe.zoned(), pipe.weather()))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows, text
    assert all(spec.strip() for spec in windows), windows
    assert any("vessel_id" in spec and "time" in spec for spec in windows)


def test_scan_reads_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    df = queries.ingest_quality_by_file(spark, folder)
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "position_reports" in line]
    assert scan
    assert "vessel_name" not in scan[0] and "nav_status" not in scan[0]


def test_weather_and_zone_sides_are_broadcast(spark):
    folder = data_dir("sf0.001")
    pipe = pipeline_for(spark, folder)
    text = plan_text(dwell_pings(pipe.zoned(), pipe.weather()))
    assert "BroadcastHashJoin" in text
    assert text.count("SortMergeJoin") <= 1


def test_zone_span_filter_reaches_the_scan(spark):
    folder = data_dir("sf0.001")
    text = plan_text(queries.zone_pings(spark, folder))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert any("GreaterThanOrEqual(latitude" in line and "LessThanOrEqual(latitude" in line for line in scan), scan
