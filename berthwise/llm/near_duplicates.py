"""Near-duplicate documents by bottom-k sketches of word shingles from one hash function.

Two documents are linked if the Jaccard similarity of their shingle sets reaches a
threshold, and grouped if links connect them.

* Documents with equal sets form a class; one of each goes on.
* A sketch holds a set's ``SKETCH`` smallest hashes. Linked sets share at least
  ``least_shared`` of them (but for a chance of a few in a million), so each
  document is listed only under so many of its rarest retained values that two
  linked ones must meet in a list. Documents whose values are too rarely found
  elsewhere can't be linked and leave.
* Each list is tied to its member with the most common sketch, often the others'
  origin, so the many lists of one group of copies become one group.
* Groups are dealt into blocks. In a block, the smallest values of two sketches together
  estimate their sets' similarity. An estimate as low as linked sets may have lets a
  pair through to the exact comparison of full sets.
* Members that their block doesn't connect with the group's main part are compared with
  the other blocks, by sketches first. Full sets follow only for members of pairs that
  pass, one pair of blocks at a time, so no task holds more than two blocks.

Defined results: texts that are null or have no words have an empty set and are linked
with nothing; texts with fewer words than a shingle have one shingle of them all.
Rows without an id take part in no group. An empty table gives an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.llm.byte_hash import mixed, prefix_sums, stretch_hashes
from berthwise.llm.components import smallest_reachable
from berthwise.llm.fill_in_middle import text_slices
from berthwise.llm.tables import maybe_among, stored

SKETCH = 32
#: Fills the sketches of small sets.
NO_VALUE = np.uint64(2**64 - 1)
#: Members of a group that are compared in one task.
BLOCK = 256
#: Blocks whose sketches are compared together.
PACK = 8
PIECE_BYTES = 1 << 20
#: A member of a large group in packed form. ``visits`` tells that the group's main part doesn't hold it.
MEMBER = np.dtype([("id", "<i8"), ("block", "<i4"), ("root", "<i8"), ("visits", "?"), ("sketch", "<u8", SKETCH)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
IS_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, A-Z in lower case; long texts are read in pieces that end at a space."""
    parts, at = [], 0
    while at < len(text):
        end = len(text) if at + PIECE_BYTES >= len(text) else max(text.rfind(s, at, at + PIECE_BYTES) for s in (b" ", b"\n")) + 1
        end = end if end > at else len(text)
        data = LOWER[np.frombuffer(text[at:end], dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], IS_SPACE[data], [True])).astype(np.int8)))
        parts.append(stretch_hashes(prefix_sums(data), edges[::2], edges[1::2]))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct shingles' hashes in ascending order."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    places = [PLACES[i % len(PLACES)] + np.uint64(2 * (i // len(PLACES))) for i in range(size)]
    total = sum(hashes[i : len(hashes) - size + 1 + i] * p for i, p in enumerate(places))
    return np.unique(mixed(total + np.uint64(size)))


def few_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of a few megabytes of text at a time, so that a task's memory doesn't follow the texts' length."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            yield part.column("id").cast(pa.int64()), [shingle_set(t.as_py(), words) for t in part.column("text")]


def least_shared(size: int, percent: int) -> int:
    """How many of a sketch's values a linked set's sketch holds: five deviations below the mean for full ones."""
    share = percent / 100
    full = SKETCH * share - 5 * math.sqrt(SKETCH * share * (1 - share))
    return max(1, min(math.floor(full), math.ceil(share * size)))


def linked(common: np.ndarray, a: int, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def padded_sketches(sets: list[np.ndarray]) -> np.ndarray:
    sketches = np.full((len(sets), SKETCH), NO_VALUE, dtype=np.uint64)
    for row, s in zip(sketches, sets, strict=True):
        row[: min(SKETCH, len(s))] = s[:SKETCH]
    return sketches


def alike(own: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Which of the padded ``sketches`` may be of sets that are linked with that of ``own``, a padded sketch too.

    Of the smallest values of both sets together, the share that both hold estimates the similarity.
    """
    place = np.searchsorted(own, sketches)
    both = (own[np.minimum(place, SKETCH - 1)] == sketches) & (sketches != NO_VALUE)
    # A common value's rank in the union: those before it in either sketch, less those counted twice.
    rank = place + np.arange(SKETCH) - np.cumsum(both, axis=1) + 1
    union = (own != NO_VALUE).sum() + (sketches != NO_VALUE).sum(axis=1) - both.sum(axis=1)
    least = np.array([least_shared(n, percent) for n in range(SKETCH + 1)])
    return (both & (rank < SKETCH)).sum(axis=1) >= least[np.minimum(union, SKETCH)]


def links_in_block(asked: pd.DataFrame, members: pd.DataFrame, percent: int) -> Iterator[tuple[int, int]]:
    """Links from rows of ``asked`` to ``members``; both have ``id`` and ``shingles``, ascending hashes as bytes."""
    sets = [np.frombuffer(s, dtype=np.uint64) for s in members["shingles"]]
    ids = members["id"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    sketches = padded_sketches(sets)
    for id_, data in zip(asked["id"], asked["shingles"], strict=True):
        own = np.frombuffer(data, dtype=np.uint64)
        near = alike(padded_sketches([own])[0], sketches, percent)
        if not (near & (ids != id_)).any():
            continue
        has = np.zeros(len(values), dtype=np.int32)
        at = np.searchsorted(values, own)
        at = at[at < len(values)]
        has[at[np.isin(values[at], own)]] = 1
        common = np.add.reduceat(has[place], starts)
        for other in ids[near & linked(common, len(own), sizes, percent) & (ids != id_)]:
            yield int(id_), int(other)


def pack_members(frame: pd.DataFrame) -> pd.DataFrame:
    """The members of one pack as a single row."""
    members = np.zeros(len(frame), dtype=MEMBER)
    for name in ("id", "block", "root", "visits"):
        members[name] = frame[name]
    members["sketch"] = padded_sketches([np.asarray(s, dtype=np.int64).view(np.uint64) for s in frame["sketch"]])
    first = frame.iloc[0]
    return pd.DataFrame({"star": [first["star"]], "pack": [first["pack"]], "visitors": [members["visits"].sum()], "members": [members.tobytes()]})


def meetings(pair: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Which members of two packs need an exact comparison, by the two blocks that meet.

    ``pair`` has a row that ``asks``, whose visitors are compared, and one that they are compared with.
    """
    asking, hosts = (np.frombuffer(pair.loc[pair["asks"] == a, "members"].iloc[0], dtype=MEMBER) for a in (True, False))
    found: set[tuple[int, int, int, bool]] = set()
    for own in asking[asking["visits"]]:
        # Two visitors meet once, in the pair that the smaller id asks in.
        open_ = (hosts["root"] != own["root"]) & (hosts["block"] != own["block"]) & (~hosts["visits"] | (hosts["id"] > own["id"]))
        met = hosts[open_]
        met = met[alike(own["sketch"], met["sketch"], percent)]
        for block, id_ in zip(met["block"].tolist(), met["id"].tolist(), strict=True):
            found.add((int(own["block"]), block, int(own["id"]), True))
            found.add((int(own["block"]), block, id_, False))
    out = pd.DataFrame(sorted(found), columns=["block", "other", "id", "visits"])
    return out.assign(star=pair["star"].iloc[0]).astype({"block": "int32", "other": "int32", "id": "int64", "visits": "bool"})


def spanning(links: Iterator[tuple[int, int]]) -> pd.DataFrame:
    """Of a block's links, only as many as connect what they connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for a, b in links:
        if root(a) != root(b):
            parent[root(a)] = root(b)
            kept.append((a, b))
    return pd.DataFrame(kept, columns=["a", "b"], dtype="int64")


def candidate_groups(classes: DataFrame, percent: int) -> DataFrame:
    """``star`` and ``id`` rows; any two linked classes are in a group together."""
    size = F.size("sketch")
    values = classes.select("id", size.alias("size"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = values.join(common, "value")
    table = F.array(*(F.lit(least_shared(n, percent)) for n in range(1, SKETCH + 1)))
    held = F.struct("uses", "value")
    per_class = shared.groupBy("id", "size").agg(F.array_sort(F.collect_list(held)).alias("held"), F.sum(F.log2("uses")).alias("central"))
    needed = F.element_at(table, F.col("size"))
    per_class = per_class.where(F.size("held") >= needed)
    # Values that no other class has are the rarest: they fill the first places without a list.
    listed = F.slice("held", F.lit(1), F.size("held") - needed + 1)
    lists = stored(per_class.select("id", "central", F.explode(listed).alias("entry")).select("id", "central", "entry.value"), "sketch-lists")
    heads = lists.groupBy("value").agg(F.max(F.struct("central", F.negative("id").alias("minus"))).alias("head"), F.count("*").alias("n"))
    heads = heads.where("n > 1").select("value", F.negative("head.minus").alias("star"))
    return lists.join(heads, "value").select("star", "id").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in few_sets(batches, words):
            prints = [int(np.bitwise_xor.reduce(mixed(s + np.uint64(9)))) & (2**63 - 1) if len(s) else 0 for s in sets]
            small = pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"id": ids, "n": [len(s) for s in sets], "print": prints, "sketch": small})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    sketches = stored(texts.mapInArrow(sketch, "id long, n long, print long, sketch array<long>"), "sketches")
    filled = sketches.where("n > 0 and id is not null")
    classes = filled.groupBy("print", "n").agg(F.min(F.struct("id", "sketch")).alias("one")).select("print", "n", "one.*")
    classes = stored(classes, "sketch-classes")
    groups = stored(candidate_groups(classes, percent), "candidate-groups")

    sizes = groups.groupBy("star").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = groups.join(sizes, "star").select("star", "id", blocks.alias("blocks"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in few_sets(batches, words):
            yield pa.RecordBatch.from_pydict({"id": ids, "shingles": [s.tobytes() for s in sets]})

    candidates = groups.select("id").distinct()
    needed = maybe_among(texts, candidates, "id").join(candidates, "id").dropDuplicates(["id"])
    sets = stored(needed.mapInArrow(full_sets, "id long, shingles binary"), "shingle-sets")
    members = dealt.join(sets, "id")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return spanning(links_in_block(block, block, percent))

    def compare_visitors(block: pd.DataFrame) -> pd.DataFrame:
        return spanning(links_in_block(block[block["visits"]], block[~block["visits"]], percent))

    inside = members.groupBy("star", "block").applyInPandas(compare, "a long, b long")
    links = stored(inside, "near-links")
    # Groups of several blocks: members that their own block doesn't connect with the main part meet all other blocks.
    large = dealt.where("blocks > 1").join(smallest_reachable(links), "id", "left")
    large = stored(large.withColumn("root", F.coalesce("root", "id")), "large-groups")
    most = large.groupBy("star", "root").count().groupBy("star").agg(F.max(F.struct("count", "root")).alias("top"))
    packed = large.join(most.select("star", F.col("top.root").alias("main")), "star").join(classes.select("id", "sketch"), "id")
    packed = packed.select("star", F.floor(F.col("block") / PACK).cast("int").alias("pack"), "id", "block", "root", (F.col("root") != F.col("main")).alias("visits"), "sketch")
    packs = stored(packed.groupBy("star", "pack").applyInPandas(pack_members, "star long, pack int, visitors long, members binary"), "packed-groups")
    others = packs.select("star", F.col("pack").alias("other"))
    pairs = packs.where("visitors > 0").select("star", F.col("pack").alias("asking")).join(others, "star")
    sides = F.explode(F.array(*(F.struct(F.col(c).alias("pack"), F.lit(c == "asking").alias("asks")) for c in ("asking", "other"))))
    sides = pairs.select("star", "asking", "other", sides.alias("side")).select("star", "asking", "other", "side.*")
    met = sides.join(packs.select("star", "pack", "members"), ["star", "pack"]).groupBy("star", "asking", "other")
    met = met.applyInPandas(lambda pair: meetings(pair, percent), "block int, other int, id long, visits boolean, star long")
    across = stored(met, "block-meetings").join(sets, "id").groupBy("star", "block", "other").applyInPandas(compare_visitors, "a long, b long")

    roots = smallest_reachable(links.unionByName(stored(across, "near-links")))
    named = classes.select("print", "n", F.col("id").alias("first")).join(roots.withColumnRenamed("id", "first"), "first", "left")
    named = named.select("print", "n", F.coalesce("root", "first").alias("component_id"))
    out = sketches.join(named, ["print", "n"], "left")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    out = out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
