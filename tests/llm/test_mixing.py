"""Rates bring the domains' expected totals to their targets."""

import pytest
from pyspark.sql import functions as F

from berthwise.llm.mixing import fit_rates, mixing_rates, quality_domains
from berthwise.llm.queries import QUALITY_TARGETS, quality_mixing_rates
from tests.conftest import data_dir


def test_totals_match_targets(spark):
    rows = [(100, [0.9, 0.1])] * 300 + [(50, [0.1, 0.9])] * 100 + [(10, [0.5, 0.5])] * 50
    members = spark.createDataFrame(rows, "n_words long, chances array<double>")
    rated = fit_rates(members, {"a": 0.5, "b": 0.5}, most=20.0, steps=60, pull=0.0)
    a, b = rated.agg(*(F.sum(F.col("n_words") * F.col("rate") * F.col("chances")[k]) for k in (0, 1))).first()
    total = sum(n for n, _ in rows)
    assert abs(a / total - 0.5) < 0.01 and abs(b / total - 0.5) < 0.01
    assert rated.agg(F.min("rate")).first()[0] >= 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_quality_mix_reaches_its_targets(spark, size):
    rated = quality_mixing_rates(spark, data_dir(size))
    used = [F.sum(F.col("n_words") * F.col("rate") * F.col("chances")[d]) / F.sum("n_words") for d in QUALITY_TARGETS]
    for share, target in zip(rated.agg(*used).first(), QUALITY_TARGETS.values(), strict=True):
        assert abs(share - target) <= 0.005 * target


def test_unwanted_domains_go_and_good_documents_stay(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rated = mixing_rates(spark.read.parquet(f"{folder}/documents.parquet"), quality_domains(labels), {"good": 0.98, "poor": 0.02})
    by = {r[0]: r[1] for r in rated.join(quality_domains(labels), F.col("doc_id") == F.col("id")).groupBy("domain").agg(F.avg("rate")).collect()}
    assert by["good"] > 0.99 and by["poor"] < 0.4


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (2, "", 1), (3, "a b " * 50_000, 1), (None, "x", 1)], "doc_id long, text string, rate int")
    labels = spark.createDataFrame([(3, "a"), (None, "a"), (2, None)], "id long, domain string")
    out = mixing_rates(docs, labels, {"a": 1.0, "b": 1.0}).collect()
    assert len(out) == 5 and all(0 <= r.rate <= 1 and abs(sum(r.chances.values()) - 1) < 1e-6 for r in out)
    assert mixing_rates(docs.where("false"), labels, {"a": 1.0}).count() == 0
