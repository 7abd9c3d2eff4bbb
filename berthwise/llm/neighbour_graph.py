"""Approximate nearest neighbours by cosine on neighbour graphs.

Vectors are dealt by hash into shards of bounded size, each with a graph that ties
a vector to its near ones. NN-descent builds all graphs at once: from random
neighbours on, each round joins every vector with its neighbours' neighbours and
keeps the nearest. A query walks each shard's graph greedily from a few entry points,
always on from the nearest vectors not yet left, until none of its best ones is
left. The best of all shards are its answer, with exact scores.

Equal vectors are one node, so copies neither fill neighbour lists nor hide each other.
A node answers with its smallest ids, as many as a query may need.

Defined results: vectors that are null, empty or zero, or hold null or non-finite
components, take no part. Of an id with several vectors the smallest one counts. Equal
scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthwise.llm.tables import stored
from berthwise.llm.vectors import best, block_matrix, every_pair, in_blocks, same_width, usable

LISTS = "block int, node int, near array<int>"


def directions(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` rows that have a direction, one for each id."""
    length = F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x)
    usable_ones = vectors.where(usable(F.col("vector"))).where(length > 0)
    return usable_ones.groupBy("id").agg(F.min(F.col("vector").cast("array<double>")).alias("vector"))


def nodes_of(vectors: DataFrame, most: int) -> DataFrame:
    """``node``, ``vec_id`` and ``vector``: each distinct vector's ``most`` smallest ids, the first of which names the node."""
    copies = Window.partitionBy("vector").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = directions(vectors).withColumns({"place": F.row_number().over(copies), "node": F.min("id").over(copies)})
    return ranked.where(F.col("place") <= most).select("node", F.col("id").alias("vec_id"), F.when(F.col("place") == 1, F.col("vector")).alias("vector"))


def normalised(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_graphs(vectors: DataFrame, shard_rows: int = 4096, neighbours: int = 16, rounds: int = 4) -> tuple[DataFrame, int]:
    """Shards with ``ids``, vectors as ``data`` and each one's neighbours as ``graph``; also how many shards.

    ``vectors`` are distinct ``id`` and ``vector`` rows that have a direction.
    """
    packed, shards = in_blocks(vectors, shard_rows)
    packed = stored(packed, "vector-shards")

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (s for frame in frames for s in frame.itertuples(index=False)):
            n = len(shard.ids)
            near = np.random.default_rng(shard.block).integers(0, n, (n, neighbours), dtype=np.int32)
            yield pd.DataFrame({"block": shard.block, "node": np.arange(n, dtype=np.int32), "near": list(near)})

    def keep_nearest(shard: pd.DataFrame, reached: pd.DataFrame) -> pd.DataFrame:
        x = normalised(block_matrix(shard["data"].iloc[0], len(shard["ids"].iloc[0]))).astype(np.float32)
        near = []
        for node, found in zip(reached["node"], reached["reached"], strict=True):
            found = found[found != node]
            likeness = x[found] @ x[node]
            near.append(found[np.argsort(-likeness, kind="stable")[:neighbours]])
        return pd.DataFrame({"block": reached["block"], "node": reached["node"], "near": near})

    lists = stored(packed.mapInPandas(start, LISTS), "neighbour-lists")
    for _ in range(rounds):
        steps = lists.select("block", "node", F.explode("near").alias("via"))
        steps = steps.unionByName(steps.select("block", F.col("via").alias("node"), F.col("node").alias("via"))).distinct()
        beyond = steps.join(lists.withColumnRenamed("node", "via"), ["block", "via"])
        beyond = beyond.select("block", "node", F.concat("near", F.array("via")).alias("near"))
        reached = beyond.groupBy("block", "node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("reached"))
        lists = packed.groupBy("block").cogroup(reached.groupBy("block")).applyInPandas(keep_nearest, LISTS)
        lists = stored(lists, "neighbour-lists")

    def attach(shard: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        edges = [np.stack([np.full(len(found), node, dtype=np.int32), found]) for node, found in zip(near["node"], near["near"], strict=True)]
        return shard.assign(graph=[np.concatenate(edges, axis=1).tobytes() if edges else b""])

    whole = packed.groupBy("block").cogroup(lists.groupBy("block")).applyInPandas(attach, "block int, ids array<long>, data binary, graph binary")
    return stored(whole, "neighbour-graphs"), shards


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 5, beam: int = 64, entries: int = 64, query_rows: int = 256
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` nearest found, without the query's own id."""
    # One of the nodes may be the query's own, so one more than ``k`` nodes and ids is enough.
    members = stored(nodes_of(vectors, k + 1), "vector-nodes")
    graphs, shards = build_graphs(members.where("vector is not null").select(F.col("node").alias("id"), "vector"))
    asked, _ = in_blocks(directions(queries), query_rows)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (p for frame in frames for p in frame.itertuples(index=False)):
            q, x = same_width(block_matrix(pair.query_data, len(pair.query_ids)), block_matrix(pair.data, len(pair.ids)))
            likeness = greedy_walk(normalised(q), normalised(x), np.frombuffer(pair.graph, dtype=np.int32).reshape(2, -1), beam, entries)
            last = max(0, likeness.shape[1] - k - 1)
            bar = np.partition(likeness, last, axis=1)[:, last, None]
            # Parallel vectors tie but for rounding: all that may belong to the best go on.
            query, place = np.nonzero(np.isfinite(likeness) & (likeness >= bar - 1e-12))
            lengths = np.linalg.norm(q[query], axis=1) * np.linalg.norm(x[place], axis=1)
            score = np.einsum("ij,ij->i", q[query], x[place]) / lengths
            yield pd.DataFrame({"query_id": pair.query_ids[query], "vec_id": pair.ids[place], "score": score})

    found = best(every_pair(asked, graphs, shards).mapInPandas(search, "query_id long, vec_id long, score double"), k + 1)
    found = found.select("query_id", F.col("vec_id").alias("node"), "score").join(members.select("node", "vec_id"), "node")
    return best(found.where("vec_id <> query_id"), k)


def greedy_walk(queries: np.ndarray, x: np.ndarray, edges: np.ndarray, beam: int, entries: int, stride: int = 8) -> np.ndarray:
    """Cosines of each query to the vectors its walk came by; the others are minus infinity.

    Edges are walked both ways, so that vectors which are nobody's neighbour are reached too.
    """
    both = np.concatenate([edges, edges[::-1]], axis=1)
    both = both[:, np.argsort(both[0], kind="stable")]
    first = np.searchsorted(both[0], np.arange(len(x) + 1))
    seen = np.full((len(queries), len(x)), -np.inf)
    start = np.random.default_rng(0).permutation(len(x))[:entries]
    seen[:, start] = queries @ x[start].T
    left = np.zeros(seen.shape, dtype=bool)
    active = np.arange(len(queries))
    beam = min(beam, len(x))
    while len(active):
        now = seen[active]
        bar = np.partition(now, -beam, axis=1)[:, -beam]
        now[left[active] | (now < bar[:, None])] = -np.inf
        stride = min(stride, len(x))
        chosen = np.argpartition(-now, stride - 1, axis=1)[:, :stride]
        row, column = np.nonzero(np.isfinite(np.take_along_axis(now, chosen, axis=1)))
        query, node = active[row], chosen[row, column]
        left[query, node] = True
        n = first[node + 1] - first[node]
        query = np.repeat(query, n)
        reached = both[1][np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[node], n)]
        new = np.unique((query * len(x) + reached)[np.isneginf(seen[query, reached])])
        query, reached = np.divmod(new, len(x))
        seen[query, reached] = np.einsum("ij,ij->i", queries[query], x[reached])
        active = active[np.unique(row)]
    return seen
