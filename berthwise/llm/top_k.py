"""Exact top-k search by inner product, reading sorted lists without random access.

Each vector component has a list of all candidates in the order of its values. A
query reads the lists of its positive components from the top and those of its
negative ones from the bottom. What has been read gives each candidate a lower and
an upper bound on its score: an unread entry lies between the end of its list and
the value read last. A query stops when its k-th lower bound is above all
outsiders' upper bounds; the scores of those that remain are then resolved.

Candidates are dealt into blocks, each with its own lists, and every query block
meets every candidate block in a task of its own. The best of all blocks are the
best of all candidates, so the result is exact.

Defined results: vectors that are null or empty, or hold null or non-finite
components, take no part. Rows that repeat an id and a vector count once. Equal
scores go to the smaller id. Scores are exact while they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise.llm.vectors import best, block_matrix, every_pair, in_blocks, same_width, usable

#: Shares of the lists that are read before the bounds are compared; after the last, all is read.
DEPTHS = (0.25, 0.5)


def whole_steps(vector: Column, steps: int = 64) -> Column:
    """Each component in whole steps of 1/steps, rounded down; null unless the vector is usable."""
    return F.when(usable(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 20, query_rows: int = 256, candidate_rows: int = 16_384
) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, without the query's own id.

    Both tables have ``id`` and ``vector`` (whole numbers). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.
    """
    asked, _ = in_blocks(queries.where(usable(F.col("vector"))).select("id", "vector"), query_rows)
    offered, blocks = in_blocks(candidates.where(usable(F.col("vector"))).select("id", "vector"), candidate_rows)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                q, c = same_width(block_matrix(pair.query_data, len(pair.query_ids)), block_matrix(pair.data, len(pair.ids)))
                yield block_top_k(pair.query_ids, q, pair.ids, c, k)

    found = every_pair(asked, offered, blocks).mapInPandas(search, "query_id long, vec_id long, score long")
    return best(found, k)


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> pd.DataFrame:
    """The best of one block of candidates; ``ids`` are in ascending order."""
    lists = np.sort(candidates, axis=0)
    lowest, highest = lists[0], lists[-1]
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    found = []
    own = query_ids[:, None] == ids[None, :]
    open_ = np.arange(len(queries))
    for depth in DEPTHS:
        read = int(depth * len(ids))
        if read < k + 1 or not len(open_):
            continue
        from_top, from_bottom = lists[-read], lists[read - 1]
        upper = up[open_] @ np.maximum(candidates, from_top).T + down[open_] @ np.minimum(candidates, from_bottom).T
        lower = up[open_] @ np.where(candidates >= from_top, candidates, lowest).T
        lower += down[open_] @ np.where(candidates <= from_bottom, candidates, highest).T
        lower[own[open_]] = upper[own[open_]] = -np.inf
        bar = np.partition(lower, -k, axis=1)[:, -k]
        qualify = upper >= bar[:, None]
        done = qualify.sum(axis=1) <= 4 * k
        for i, row in zip(open_[done], qualify[done], strict=True):
            found.append(resolved(query_ids[i], queries[i : i + 1], np.flatnonzero(row), ids, candidates, own[i : i + 1], k))
        open_ = open_[~done]
    if len(open_):
        found.append(resolved(query_ids[open_], queries[open_], np.arange(len(ids)), ids, candidates, own[open_], k))
    return pd.concat(found, ignore_index=True)


def resolved(query_ids, queries, remaining, ids, candidates, own, k: int) -> pd.DataFrame:
    """Final scores of the candidates that remain, and the best ``k`` of each query."""
    scores = queries @ candidates[remaining].T
    scores[own[:, remaining]] = -np.inf
    k = min(k, len(remaining))
    bar = np.partition(scores, -k, axis=1)[:, -k]
    query, place = np.nonzero((scores >= bar[:, None]) & np.isfinite(scores))
    value = scores[query, place]
    order = np.lexsort((ids[remaining[place]], -value, query))
    query, place, value = query[order], place[order], value[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    keep = rank < k
    return pd.DataFrame({
        "query_id": np.atleast_1d(query_ids)[query[keep]], "vec_id": ids[remaining[place[keep]]], "score": value[keep].astype(np.int64),
    })
