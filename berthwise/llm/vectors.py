"""Vector tables in blocks of bounded size, for work that numpy does on many vectors at once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and has only finite components."""
    x = vector.cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce((F.size(x) > 0) & ~bad, F.lit(False))


def in_blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """``id`` and ``vector`` rows dealt by hash into blocks of about ``rows``; also how many blocks.

    Each result row is a block with its number, its ids in order and its
    vectors as bytes. Rows that repeat an id and a vector count once.
    """
    vectors = vectors.distinct()
    blocks = max(1, -(-vectors.count() // rows))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        matrix = as_matrix(group["vector"])
        return pd.DataFrame({"block": [int(group["block"].iloc[0])], "ids": [group["id"].to_numpy()], "data": [matrix.tobytes()]})

    return dealt.groupBy("block").applyInPandas(pack, "block int, ids array<long>, data binary"), blocks


def as_matrix(vectors: Iterable) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    vectors = [np.asarray(v, dtype=np.float64) for v in vectors]
    matrix = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, v in zip(matrix, vectors, strict=True):
        row[: len(v)] = v
    return matrix


def block_matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.float64).reshape(rows, -1)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (a, b))


def every_pair(queries: DataFrame, candidates: DataFrame, candidate_blocks: int) -> DataFrame:
    """Each block of a stated query set next to each block of candidates.

    All pairs together are far larger than the queries, so they are spread by a shuffle and
    never gathered to be broadcast.
    """
    numbers = F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1)))
    asked = queries.select(F.col("ids").alias("query_ids"), F.col("data").alias("query_data"), numbers.alias("block"))
    return asked.hint("merge").join(candidates, "block")


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ranked from 1, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
