"""Stored tables across processes, failures and rebuilds, on the worked example."""

import pytest
from pyspark.sql import functions as F
from tests.worked_example import example_pipeline, raw_positions


def pings(pipe):
    return pipe.features().agg(F.sum("vessel_count")).first()[0]


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture()
def built(spark, root):
    pipe = example_pipeline(spark, root)
    pipe.run()
    return pipe


@pytest.fixture()
def batch(spark):
    """One more report of a vessel that the example already has."""
    return raw_positions(spark, [("v1", "02:00", 51.5, 0.1)])


def test_other_inputs_make_stages_stale(built):
    built.store.use_model("another model")
    assert not built.store.is_built("clean_positions")
