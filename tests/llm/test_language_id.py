"""Held-out accuracy of the language model, and its defined results on odd rows."""

import pytest
from pyspark.sql import functions as F

from berthwise.llm.language_id import fit_language_model, identify_languages, subword_counts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents.where("doc_id % 3 != 0"))


def test_held_out_accuracy(documents, model):
    held_out = identify_languages(documents.where("doc_id % 3 = 0 and lang is not null"), model)
    right, rejected = held_out.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right > 0.98
    assert rejected < 0.02


def test_odd_rows(spark, model):
    rows = [(None, "x"), ("", "x"), ("12 !? 3", "x"), ("é", "x"), ("The thing and the other. " * 60_000, "x"), ("of the", "x"), ("of the", "x")]
    docs = spark.createDataFrame(rows, "text string, score string")
    out = identify_languages(docs, model).collect()
    assert [r.lang_pred == "und" for r in out] == [True, True, True, False, False, False, False]
    assert all(0 <= r.score <= 1 for r in out) and all(r.rejected for r in out[:3])
    assert out[4].lang_pred == "en" and out[5] == out[6]
    assert identify_languages(docs.where("false"), model).count() == 0


def test_pieces_count_every_subword():
    text = b"abcdefgh" * 200_000
    assert subword_counts(text).sum() == sum(len(text) - k for k in (1, 2, 3))


def test_nothing_to_learn_from(spark):
    with pytest.raises(ValueError, match="no labelled text"):
        fit_language_model(spark.createDataFrame([("a", None), (None, "en")], "text string, lang string"))


def test_only_the_model_reaches_the_driver(spark, monkeypatch):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 5, "text string, lang string")
    received = []
    # Whatever a job returns passes through one of these.
    for name in ("collect", "toPandas"):
        def spy(self, fetch=getattr(type(docs), name)):
            rows = fetch(self)
            received.append(len(rows))
            return rows

        monkeypatch.setattr(type(docs), name, spy)
    model = fit_language_model(docs)
    assert model.labels == ("en", "fr") and max(received) == 1
