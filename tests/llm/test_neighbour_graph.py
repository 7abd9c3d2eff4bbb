"""Recall against brute force, and defined results on odd rows."""

import numpy as np
from pyspark.sql import functions as F

from berthwise.llm.neighbour_graph import nearest
from berthwise.llm.vectors import every_pair


def test_recall_on_vectors_without_clusters(spark):
    x = np.random.default_rng(2).normal(size=(6000, 64))
    x[5990:] = x[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = nearest(table.where("id % 50 = 0"), table, k=5).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 6000, 50):
        likeness = unit @ unit[q]
        likeness[q] = -1
        best = np.argsort(-likeness.round(12), kind="stable")[:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(likeness[i] - s) < 1e-12 for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(best.tolist()))
    assert hits / 600 >= 0.9


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [2.0, 2.0], 1), (3, None, 1), (4, [0.0, 0.0], 1), (5, [float("nan"), 1.0], 1), (6, [], 1), (7, [None, 1.0], 1)]
    table = spark.createDataFrame(rows, "id long, vector array<float>, score int")
    assert sorted((r.query_id, r.rank, r.vec_id) for r in nearest(table, table).collect()) == [(1, 1, 2), (2, 1, 1)]
    assert nearest(table.where("false"), table).count() == 0
    assert nearest(table, table.where("false")).count() == 0


def test_equal_vectors_go_by_id(spark):
    x = np.random.default_rng(5).normal(size=(1500, 8))
    x[::3] = x[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = nearest(table.where("id % 150 = 0"), table, k=5).collect()
    for q in range(0, 1500, 150):
        mine = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        assert mine == [i for i in range(0, 21, 3) if i != q][:5]


def test_pairs_of_blocks_are_not_broadcast(spark):
    # Each block of queries comes once for every block of candidates.
    queries = spark.createDataFrame([([1], bytearray(8))], "ids array<long>, data binary")
    pairs = every_pair(queries, spark.range(50).select(F.col("id").cast("int").alias("block")), 50)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == 50
