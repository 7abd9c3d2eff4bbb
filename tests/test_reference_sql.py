"""Each named query against its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from berthwise.plans import queries
from berthwise.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir


@pytest.mark.parametrize("inputs", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, inputs):
    folder = data_dir(inputs)
    expected = duckdb_result(folder, REFERENCE_SQL[name])
    actual = getattr(queries, name)(spark, folder).toPandas()
    assert_same_rows(actual, expected)
