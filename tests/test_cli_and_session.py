"""The command line and the session helpers."""

from __future__ import annotations

import subprocess
import sys

from berthwise.__main__ import query_names
from berthwise.session import scale_conf


def test_query_names_cover_the_model():
    names = set(query_names())
    assert {"positions_to_report", "port_risk_report", "zone_pings", "risk_trend"} <= names
    assert len(names) >= 50


def test_cli_lists_queries():
    out = subprocess.run([sys.executable, "-m", "berthwise", "list"], capture_output=True, text=True, check=True)
    assert "port_graph_risk" in out.stdout.split()


def test_scale_conf_bounds_partitions():
    small = scale_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = scale_conf(100 * 10**12)
    assert big["spark.sql.shuffle.partitions"] == "100000"
    mid = scale_conf(10 * 2**30)
    assert mid["spark.sql.shuffle.partitions"] == "40"
