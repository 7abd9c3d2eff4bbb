"""The search equals brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from berthwise.llm.top_k import block_top_k, exact_top_k, whole_steps


def brute_force(queries, candidates, k):
    rows = []
    for q, a in queries:
        scored = sorted((-int(np.dot(a, b)), c) for c, b in candidates if c != q)[:k]
        rows += [(q, i + 1, c, -s) for i, (s, c) in enumerate(scored)]
    return sorted(rows)


@pytest.mark.parametrize("spread", [1, 40])
def test_equals_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = [(i, rng.integers(-spread, spread + 1, 8).astype(float).tolist()) for i in range(600)]
    vectors += [(600 + i, vectors[7][1]) for i in range(40)]
    table = spark.createDataFrame(vectors, "id long, vector array<double>")
    found = exact_top_k(table.where("id % 20 = 0"), table, k=5, query_rows=10, candidate_rows=150)
    assert sorted(map(tuple, found.collect())) == brute_force([v for v in vectors if v[0] % 20 == 0], vectors, 5)


def test_stops_early_on_one_strong_component():
    candidates = np.zeros((1000, 3))
    candidates[:, 0] = np.arange(1000)
    out = block_top_k(np.array([-1]), np.array([[2.0, 0, 0]]), np.arange(1000), candidates, 3)
    assert out["vec_id"].tolist() == [999, 998, 997] and out["score"].tolist() == [1998, 1996, 1994]


def test_odd_rows(spark):
    rows = [(1, [0.5, 1.0], 1), (1, [0.5, 1.0], 1), (2, None, 1), (3, [None, 1.0], 1), (4, [float("nan"), 1.0], 1), (5, [float("inf"), 1.0], 1), (6, [], 1), (7, [-0.01], 1)]
    table = spark.createDataFrame(rows, "id long, vector array<float>, score int").withColumn("vector", whole_steps(F.col("vector")))
    assert sorted(map(tuple, exact_top_k(table, table).collect())) == [(1, 1, 7, -32), (7, 1, 1, -32)]
    assert exact_top_k(table.where("false"), table).count() == 0
    assert exact_top_k(table, table.where("false")).count() == 0
