"""Removal of long passages that repeat anywhere in a corpus, found with sorted suffixes.

Every passage of ``min_bytes`` that repeats is found, and each byte it covers is
removed wherever it stands. Work on all suffixes of a corpus would cost many times
its size, so the index holds sampled ones: of all stretches of ``GRAM_BYTES`` inside
a passage, the one with the smallest hash marks where a sampled suffix starts. Equal
passages sample the same place, so none is missed.

* The index is a family of levels. Documents come in batches; a batch's sampled
  suffixes, sorted by the fingerprint of their first bytes, are merge-scanned
  against each level for suffixes that begin alike, and then form a level of their
  own. Two levels of equal size merge into one of twice the size.
* Around each suffix that begins like another, exact tests find which passages
  repeat: first all that share the sample at once, then in cells, then one by one. Only
  what one test leaves open goes to the next. Tests count equal hashes, so a passage
  in a third of all documents costs no more than any other.

Defined results: matches do not cross documents; null texts are empty. Repeated
rows are copies of each other and lose what they share. Columns named like an
added one are replaced. Texts are read as UTF-8 bytes; half characters at a cut go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise.llm.byte_hash import prefix_sums, stretch_hashes
from berthwise.llm.tables import stored

GRAM_BYTES = 128
CELL = 16
#: Passage starts that are looked at together, which bounds the memory a long text takes.
PIECE_STARTS = 1 << 19
#: Texts that are cut before their results are packed.
CUT_ROWS = 256
PLACE_BITS = np.uint64((1 << 20) - 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def sampled_suffixes(text: bytes, min_bytes: int) -> Iterator[dict[str, np.ndarray]]:
    """Each sampled place, the first and last start of passages that sample it, and two hashes.

    ``gram`` is the suffix's fingerprint, ``whole`` that of all those passages together.
    """
    for offset in range(0, max(0, len(text) - min_bytes + 1), PIECE_STARTS):
        data = np.frombuffer(text[offset : offset + PIECE_STARTS + min_bytes - 1], dtype=np.uint8)
        sums = prefix_sums(data)
        places = np.arange(len(data) - GRAM_BYTES + 1)
        grams = stretch_hashes(sums, places, places + GRAM_BYTES)
        # The place in the low bits settles ties between equal stretches for the last one.
        keys = (grams & ~PLACE_BITS) | (PLACE_BITS - places.astype(np.uint64))
        smallest = sliding_minimum(keys, min_bytes - GRAM_BYTES + 1)
        place = (PLACE_BITS - (smallest & PLACE_BITS)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        whole = stretch_hashes(sums, first, last + min_bytes)
        yield {
            "place": place[first] + offset, "first": first + offset, "last": last + offset,
            "gram": grams[place[first]].view(np.int64), "whole": whole.view(np.int64),
        }


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """The rows' values; only one row's are held as Python objects."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield [value.as_py() for value in row]


def in_batches(parts: Iterator[tuple[int, dict[str, np.ndarray]]], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """The parts of many texts, each with its text's key, as few batches of about so many rows."""
    held: list[dict[str, np.ndarray]] = []
    size = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({name: np.concatenate([part[name] for part in held]) for name in held[0]})

    for key, part in parts:
        n = len(part["place"])
        held.append({"key": np.full(n, key, dtype=np.int64)} | part)
        size += n
        if size >= rows:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


class SuffixIndex:
    """Levels of sorted suffix fingerprints whose sizes grow geometrically."""

    def __init__(self) -> None:
        #: Pairs of a level's size, in batches, and its table of distinct fingerprints.
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, grams: DataFrame) -> DataFrame:
        """Take in a batch's ``gram`` rows; returns those that occur twice in it or in an earlier level."""
        counted = stored(grams.groupBy("gram").count().sortWithinPartitions("gram"), "suffix-level")
        found = counted.where("count > 1").select("gram")
        for _, level in self.levels:
            found = found.unionByName(counted.select("gram").join(level, "gram", "left_semi"))
        self.levels.append((1, counted.select("gram")))
        found = stored(found.distinct(), "suffix-matches")
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels[-2:]
            merged = a.unionByName(b).distinct().sortWithinPartitions("gram")
            self.levels[-2:] = [(2 * size, stored(merged, "suffix-level"))]
        return found


def repeated(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).count().where("count > 1").select(key)


def marked(rows: DataFrame, key: str, found: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column that tells whether ``found`` has their key."""
    return rows.join(found.withColumn(name, F.lit(True)), key, "left").fillna(False, [name])


def still_open(tested: DataFrame) -> DataFrame:
    """Ranges that the next, finer test has to decide, with those to test them against.

    Of ranges that are known to repeat, one of each kind goes along if an open one
    has the same core: a part of it may be what the open one repeats.
    """
    place = ["key", "place", "first", "last"]
    undecided = tested.where("not repeats")
    known = tested.where("repeats").groupBy("core", "whole").agg(F.min(F.struct(*place)).alias("one"))
    known = known.join(undecided.select("core").distinct(), "core", "left_semi").select("one.*")
    return undecided.select(place).unionByName(known)


def cells(text: bytes, ranges: list, min_bytes: int, width: int) -> dict[str, np.ndarray]:
    """Cut ranges of passage starts into cells counted from their sampled place, and hash each cell.

    ``core`` is what all passages of a cell share, whether or not the text has
    all of them; ``whole`` is what those in the text cover together.
    """
    place, first, last = np.array([(r["place"], r["first"], r["last"]) for r in ranges], dtype=np.int64).T
    low, high = (place - last) // width, (place - first) // width
    n = high - low + 1
    row = np.repeat(np.arange(len(place)), n)
    cell = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + low[row]
    right = place[row] - cell * width
    left = right - width + 1
    start, end = np.maximum(left, first[row]), np.minimum(right, last[row])
    sums = prefix_sums(np.frombuffer(text, dtype=np.uint8))
    return {
        "place": place[row], "first": start, "last": end,
        "core": stretch_hashes(sums, right, left + min_bytes).view(np.int64),
        "whole": stretch_hashes(sums, start, end + min_bytes).view(np.int64),
    }


def repeated_spans(texts: DataFrame, min_bytes: int, batches: int) -> DataFrame:
    """``key`` and ``spans`` (start and end, sorted) of the bytes that repeated passages cover."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches((key, part) for key, text in one_by_one(batches) for part in sampled_suffixes(text, min_bytes))

    long_enough = texts.where(F.octet_length("text") >= min_bytes)
    ranges = "place long, first long, last long"
    suffixes = stored(long_enough.mapInArrow(sample, f"key long, {ranges}, gram long, whole long"), "suffixes")
    index, found = SuffixIndex(), []
    for batch in range(batches):
        found.append(index.add(suffixes.where(F.pmod("key", F.lit(batches)) == batch).select("gram")))
    alike = found[0]
    for more in found[1:]:
        alike = alike.unionByName(more)
    candidates = stored(suffixes.join(alike.distinct(), "gram").withColumnRenamed("gram", "core"), "suffix-candidates")
    tested = stored(marked(candidates, "whole", repeated(candidates, "whole"), "repeats"), "suffix-tested")
    covered = [tested.where("repeats")]
    undecided = still_open(tested)

    open_texts = None
    for width in (CELL, 1):
        per_text = undecided.groupBy("key").agg(F.collect_list(F.struct("place", "first", "last")).alias("ranges"))
        open_texts = stored((open_texts or long_enough).select("key", "text").join(per_text, "key"), "suffix-open-texts")

        def cut(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            yield from in_batches((key, cells(text, ranges_, min_bytes, width)) for key, text, ranges_ in one_by_one(batches))

        cut_cells = stored(open_texts.mapInArrow(cut, f"key long, {ranges}, core long, whole long"), "suffix-cells")
        if width > 1:
            cut_cells = cut_cells.join(repeated(cut_cells, "core"), "core")
        tested = stored(marked(cut_cells, "whole", repeated(cut_cells, "whole"), "repeats"), "suffix-tested")
        undecided = still_open(tested)
        covered.append(tested.where("repeats"))
    spans = [c.select("key", F.col("first").alias("start"), (F.col("last") + min_bytes).alias("end")) for c in covered]
    spans = spans[0].unionByName(spans[1]).unionByName(spans[2])
    return spans.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def merged(spans: list | None) -> list[tuple[int, int]]:
    """Sorted spans, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for s in spans if spans is not None else ():
        if out and s["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s["end"]))
        else:
            out.append((s["start"], s["end"]))
    return out


def remove_repeats(docs: DataFrame, text_col: str = "text", min_bytes: int = 400, batches: int = 4) -> DataFrame:
    """``docs`` without the bytes that repeated passages cover.

    Adds ``n_bytes`` and ``kept_sha256`` of the old and the new text in bytes, and the
    ``removed`` spans. ``min_bytes`` is at least twice ``GRAM_BYTES``.
    """
    if min_bytes < 2 * GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * GRAM_BYTES}")
    keyed = docs.withColumn("__text", F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")))
    keyed = keyed.withColumn("__key", F.xxhash64(*docs.columns))
    spans = repeated_spans(keyed.select(F.col("__key").alias("key"), F.col("__text").alias("text")), min_bytes, batches)

    def without(text: pa.Scalar, found: pa.Scalar) -> dict:
        data, removed, at, kept = text.as_py(), merged(found.as_py()), 0, []
        for start, end in removed:
            kept.append(data[at:start])
            at = end
        whole = b"".join([*kept, data[at:]])
        return {"text": whole.decode(errors="ignore"), "kept_sha256": hashlib.sha256(whole).hexdigest(), "removed": [{"start": a, "end": b} for a, b in removed]}

    @F.arrow_udf("text string, kept_sha256 string, removed array<struct<start: long, end: long>>")
    def cut(text: pa.Array, found: pa.Array) -> pa.Array:
        span = pa.struct({"start": pa.int64(), "end": pa.int64()})
        kind = pa.struct({"text": pa.string(), "kept_sha256": pa.string(), "removed": pa.list_(span)})
        # Few rows at a time, so that a batch's texts are not all held as Python objects.
        rows = range(0, max(1, len(text)), CUT_ROWS)
        return pa.concat_arrays([pa.array(map(without, text.slice(i, CUT_ROWS), found.slice(i, CUT_ROWS)), kind) for i in rows])

    joined = keyed.join(spans.select(F.col("key").alias("__key"), F.col("spans").alias("__spans")), "__key", "left")
    joined = joined.withColumn("__cut", cut("__text", "__spans")).withColumn("__size", F.octet_length("__text").cast("long"))
    new = {text_col: column("text"), "n_bytes": F.col("__size"), "kept_sha256": column("kept_sha256"), "removed": column("removed")}
    return joined.withColumns(new).drop("__text", "__key", "__spans", "__cut", "__size")


def column(name: str) -> Column:
    return F.col("__cut")[name]
