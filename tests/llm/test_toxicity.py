"""Held-out accuracy of the toxicity score, and its defined results on odd rows."""

import pytest
from pyspark.sql import functions as F

from berthwise.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def labelled(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    return docs.join(spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet"), "doc_id").where("toxic is not null")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(labelled.where("doc_id % 4 != 0"))


def test_held_out_accuracy(labelled, model):
    held_out = score_toxicity(labelled.where("doc_id % 4 = 0"), model)
    right = (F.col("score") >= 0.5).cast("int") == F.col("toxic")
    accuracy, without_model = held_out.agg(F.avg(right.cast("int")), 1 - F.avg("toxic")).first()
    assert accuracy > 0.92 > without_model


def test_odd_rows(spark, model):
    rows = [(None, "x"), ("", "x"), ("?!", "x"), ("long" * 50_000, "x"), ("the of and", "x"), ("the of and", "x")]
    out = score_toxicity(spark.createDataFrame(rows, "text string, Score string"), model).collect()
    assert all(0 <= r.score < 0.5 for r in out)
    assert out[0].score == out[1].score and out[4] == out[5]
    assert score_toxicity(spark.createDataFrame([], "text string"), model).count() == 0


def test_one_label_is_not_enough(spark):
    with pytest.raises(ValueError, match="both labels"):
        fit_toxicity_model(spark.createDataFrame([("a", 0), ("b", None)], "text string, toxic int"))
