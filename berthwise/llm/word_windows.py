"""Removal of word sequences that an earlier document already has.

A window is a number of consecutive words of one document. Every word under a window
that also starts in a document with a smaller id goes, so the first document keeps it.

1. Each partition counts its windows in a count-min sketch. The sketches are merged
   block by block; a merged cell is never below the number of its windows.
2. Windows whose cells all say "more than once" are grouped exactly, by a hash of 96
   bits, to find the smallest id of each. No repeated window is lost in step 1, and
   only these few travel. Within a partition just its first document of a window is
   sent, so a window that all documents share costs one entry per partition.
3. The windows found are gathered by document into runs of words, which are cut there.

The merged sketch goes to all tasks. It has about 8 bits for each word, but 64 MB at
most, which suits some hundred million words. Beyond, more windows are grouped that
occur only once; results stay the same and the shuffle grows towards 14 bytes a window.

Defined results: null texts have no words. Rows without an id come after all others.
Documents with equal ids, and repeats within a document, remove nothing from each other.
Columns besides ``doc_id`` and ``text`` are not read; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.llm.byte_hash import mixed, prefix_sums, stretch_hashes
from berthwise.llm.fill_in_middle import text_slices

DEPTH = 2
#: Cells in each row of the sketch, as powers of two: the least, the most, and those merged in one piece.
LEAST_BITS, MOST_BITS, BLOCK_BITS = 18, 28, 22
#: Windows that a partition gathers before it sends them on, and windows of the corpus for each group of the exact count.
GATHERED, GROUPED = 1 << 23, 1 << 22
#: Bytes of text hashed at a time; longer words are hashed by themselves.
CHUNK = 1 << 20
NO_ID = np.iinfo(np.int64).max
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """The words of a slice of documents: where each starts and ends in ``data``, and its document."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    #: The first word of each document, and the number of words at the end.
    first: np.ndarray

    def places(self) -> np.ndarray:
        return np.arange(len(self.doc)) - self.first[self.doc]

    def windows(self, size: int) -> np.ndarray:
        """The words at which a window starts that ends in the same document."""
        n = max(0, len(self.doc) - size + 1)
        return np.flatnonzero(self.doc[:n] == self.doc[len(self.doc) - n :])


def words_of(texts: pa.Array) -> Words:
    """Words are what stands between ASCII spaces and line breaks; they don't cross documents."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space[1:-1] & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(~space[1:-1] & (space[2:] | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def word_hashes(words: Words) -> np.ndarray:
    starts, ends, out = words.starts, words.ends, np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    while at < len(out):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK, side="right")))
        data = words.data[starts[at] : ends[to - 1]]
        if len(data) > CHUNK:
            out[at] = int.from_bytes(hashlib.blake2b(data.tobytes(), digest_size=8).digest(), "little")
        else:
            out[at:to] = stretch_hashes(prefix_sums(data), starts[at:to] - starts[at], ends[at:to] - starts[at])
        at = to
    return out


def window_hashes(hashes: np.ndarray, size: int, factor: np.uint64 = FACTORS[0]) -> np.ndarray:
    """One hash for each run of so many words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * factor + hashes[i : i + n]
    return mixed(out)


def cells(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each window in each row of the sketch."""
    return [((hashes >> np.uint64(row * 32)) & np.uint64((1 << bits) - 1)).astype(np.int64) for row in range(DEPTH)]


def to_gaps(places: np.ndarray, runs: np.ndarray | None = None) -> bytes:
    """Numbers that ascend, if only within runs, as the gaps between them: a byte for each 255 and one for the rest."""
    gaps = np.diff(places, prepend=0)
    if runs is not None:
        gaps[runs] = places[runs]
    full = gaps // 255
    out = np.full(len(gaps) + int(full.sum()), 255, dtype=np.uint8)
    out[np.arange(len(gaps)) + np.cumsum(full)] = gaps % 255
    return out.tobytes()


def from_gaps(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255]


def from_run_gaps(data: bytes, lengths: np.ndarray) -> np.ndarray:
    """Numbers that ascend within runs of these lengths."""
    total = np.concatenate([[0], from_gaps(data)])
    ends = np.cumsum(lengths)
    return total[1:] - np.repeat(total[ends - lengths], lengths)


def partition_sketch(hashes: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """A partition's counts, block by block: its cells in order, each up to twice."""
    block_bits = min(bits, BLOCK_BITS)
    for row, found in enumerate(cells(hashes, bits)):
        found.sort()
        found = found[np.concatenate([found[:2] >= 0, found[2:] != found[:-2]])]
        cuts = np.searchsorted(found, np.arange((1 << (bits - block_bits)) + 1) << block_bits)
        for block, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if end > start:
                counts = to_gaps(found[start:end] - (block << block_bits))
                yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "block": pa.array([block], pa.int32()), "counts": [counts]})


def merged_blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of all partitions, which come block by block; keeps which cells have more than one."""
    here, once, more = None, None, None
    ready = lambda: pa.RecordBatch.from_pydict(
        {"row": pa.array([here[0]], pa.int32()), "block": pa.array([here[1]], pa.int32()), "repeated": [np.packbits(more).tobytes()]}
    )
    for batch in batches:
        for row in batch.to_pylist():
            if here != (row["row"], row["block"]):
                if here is not None:
                    yield ready()
                here = (row["row"], row["block"])
                once, more = (np.zeros(1 << min(bits, BLOCK_BITS), dtype=bool) for _ in range(2))
            found = from_gaps(row["counts"])
            more[found[once[found]]] = True
            more[found[1:][found[1:] == found[:-1]]] = True
            once[found] = True
    if here is not None:
        yield ready()


def repeated_cells(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """The merged sketch as one bit per cell: set where more than one window was counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = words_of(part.column("text"))
                gathered.append(window_hashes(word_hashes(words), size)[words.windows(size)])
                if sum(map(len, gathered)) >= GATHERED:
                    yield from partition_sketch(np.concatenate(gathered), bits)
                    gathered = []
        if gathered:
            yield from partition_sketch(np.concatenate(gathered), bits)

    sketches = docs.select("text").mapInArrow(count, "row int, block int, counts binary")
    by_block = sketches.repartition("row", "block").sortWithinPartitions("row", "block")
    merged = by_block.mapInArrow(lambda batches: merged_blocks(batches, bits), "row int, block int, repeated binary")
    out = np.zeros((DEPTH, 1 << (bits - 3)), dtype=np.uint8)
    for row in merged.collect():
        piece = np.frombuffer(row["repeated"], np.uint8)
        out[row["row"], row["block"] * len(piece) : (row["block"] + 1) * len(piece)] = piece
    return out


def maybe_repeated(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    out = np.ones(len(hashes), dtype=bool)
    for row, found in zip(sketch, cells(hashes, len(sketch[0]).bit_length() + 2), strict=True):
        out &= (row[found >> 3] >> (7 - (found & 7)).astype(np.uint8) & 1).astype(bool)
    return out


@dataclass
class Windows:
    """Windows in question: their hashes, and the document and word at which each starts."""

    hashes: np.ndarray
    more: np.ndarray
    ids: np.ndarray
    keys: np.ndarray
    places: np.ndarray

    def take(self, which: np.ndarray) -> Windows:
        return Windows(*(a[which] for a in vars(self).values()))

    @staticmethod
    def joined(parts: list[Windows]) -> Windows:
        return Windows(*(np.concatenate([getattr(p, name) for p in parts]) for name in Windows.__dataclass_fields__))

    def smallest_ids(self) -> np.ndarray:
        """For each window, the smallest id among those with its words."""
        order = np.lexsort((self.more, self.hashes))
        h, m = self.hashes[order], self.more[order]
        starts = np.flatnonzero(np.concatenate([h[:1] == h[:1], (h[1:] != h[:-1]) | (m[1:] != m[:-1])]))
        out = np.empty_like(self.ids)
        if len(h):
            out[order] = np.repeat(np.minimum.reduceat(self.ids[order], starts), np.diff(starts, append=len(h)))
        return out


    def runs(self) -> np.ndarray:
        """Where the windows of another document, or of another copy of the same row, start."""
        new = (self.ids[1:] != self.ids[:-1]) | (self.keys[1:] != self.keys[:-1]) | (self.places[1:] < self.places[:-1])
        return np.flatnonzero(np.concatenate([self.ids[:1] == self.ids[:1], new]))

    def packed(self, part: int, hashed: bool) -> pa.RecordBatch:
        """All as one row, to be sent to the group ``part``."""
        runs = self.runs()
        row = {
            "hashes": self.hashes.tobytes() if hashed else b"",
            "more": self.more.tobytes() if hashed else b"",
            "ids": self.ids[runs].tobytes(),
            "keys": self.keys[runs].tobytes(),
            "lengths": np.diff(runs, append=len(self.ids)).astype(np.uint32).tobytes(),
            "places": to_gaps(self.places, runs),
        }
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), **{k: [v] for k, v in row.items()}})

    @staticmethod
    def unpacked(row: dict) -> Windows:
        lengths = np.frombuffer(row["lengths"], np.uint32).astype(np.int64)
        ids, keys = (np.repeat(np.frombuffer(row[k], np.int64), lengths) for k in ("ids", "keys"))
        hashes, more = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["more"], np.uint32)
        if not len(hashes):
            hashes, more = np.zeros(len(ids), np.uint64), np.zeros(len(ids), np.uint32)
        return Windows(hashes, more, ids, keys, from_run_gaps(row["places"], lengths))


PACKED = "part long, hashes binary, more binary, ids binary, keys binary, lengths binary, places binary"


def sent_by_hash(found: Windows, groups: int) -> Iterator[pa.RecordBatch]:
    """Sends windows to the group of their hash. Those with an earlier document at hand need no answer."""
    settled = found.ids > found.smallest_ids()
    group = (found.hashes % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((settled, group))
    cuts = np.flatnonzero(np.diff(group[order] * 2 + settled[order], prepend=-1))
    for start, end in zip(cuts, [*cuts[1:], len(order)], strict=True):
        yield found.take(order[start:end]).packed(group[order[start]], hashed=not settled[order[start]])


def sent_by_document(rows: pa.Table, groups: int) -> pa.Table:
    """Of one group of hashes, the windows that an earlier document has, each sent to the group of its own document."""
    parts = [(bool(row["hashes"]), Windows.unpacked(row)) for row in rows.to_pylist()]
    open_ = [w for hashed, w in parts if hashed]
    found = [w for hashed, w in parts if not hashed]
    if open_:
        all_ = Windows.joined(open_)
        found.append(all_.take(all_.ids > all_.smallest_ids()))
    all_ = Windows.joined(found)
    group = all_.keys % groups
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
    sent = [all_.take(order[a:b]).packed(group[order[a]], hashed=False) for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True)]
    return pa.Table.from_batches(sent, rows.schema)


def spans_by_document(rows: pa.Table, size: int) -> pa.Table:
    """One row for each document: where runs of words under its repeated windows start and end."""
    found = Windows.joined([Windows.unpacked(row) for row in rows.to_pylist()])
    found = found.take(np.lexsort((found.places, found.keys, found.ids)))
    runs = found.runs()
    apart = np.diff(found.places, prepend=0) > size
    apart[runs] = True
    first = np.flatnonzero(apart)
    last = np.concatenate([first[1:], [len(apart)]])[: len(first)] - 1
    offsets = pa.array(np.searchsorted(first, np.append(runs, len(apart))), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (found.places[first], found.places[last] + size)]
    return pa.table({"id": found.ids[runs], "key": found.keys[runs], "starts": lists[0], "ends": lists[1]})


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``key``, ``starts`` and ``ends``: for each document with repeated windows, the runs of words under them."""
    n = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    bits = min(MOST_BITS, max(LEAST_BITS, (4 * n).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, size, bits))
    groups = n // GROUPED + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = words_of(part.column("text"))
                by_word = word_hashes(words)
                starts = words.windows(size)
                hashes = window_hashes(by_word, size)[starts]
                maybe = maybe_repeated(hashes, sketch.value)
                starts = starts[maybe]
                more = (window_hashes(by_word, size, FACTORS[1])[starts] >> np.uint64(32)).astype(np.uint32)
                ids, keys = (part.column(c).to_numpy()[words.doc[starts]] for c in ("id", "key"))
                gathered.append(Windows(hashes[maybe], more, ids, keys, words.places()[starts]))
                if sum(len(w.ids) for w in gathered) >= GATHERED:
                    yield from sent_by_hash(Windows.joined(gathered), groups)
                    gathered = []
        if gathered:
            yield from sent_by_hash(Windows.joined(gathered), groups)

    found = docs.select("id", "key", "text").mapInArrow(find, PACKED)
    repeated = found.groupBy("part").applyInArrow(lambda rows: sent_by_document(rows, groups), PACKED)
    return repeated.groupBy("part").applyInArrow(
        lambda rows: spans_by_document(rows, size), "id long, key long, starts array<long>, ends array<long>"
    )


def cut_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Leaves out the runs of words from ``starts`` to ``ends``; a space joins those that stay."""
    words = words_of(batch.column("text"))
    edges = []
    for name in ("starts", "ends"):
        parents = pc.list_parent_indices(batch.column(name)).to_numpy()
        places = pc.list_flatten(batch.column(name)).to_numpy() + words.first[parents]
        edges.append(np.bincount(places, minlength=len(words.doc) + 1))
    kept = np.cumsum(edges[0] - edges[1])[: len(words.doc)] == 0

    starts, ends, doc = words.starts[kept], words.ends[kept], words.doc[kept]
    # Each word but a document's first takes the byte before it along, as a space.
    led = np.concatenate([doc[:1] < 0, doc[1:] == doc[:-1]])
    data = words.data.copy()
    data[starts[led] - 1] = 32
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(edges, starts - led, 1)
    np.add.at(edges, ends, -1)
    text = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    rows = batch.num_rows
    offsets = np.concatenate([[0], np.cumsum(np.bincount(doc, weights=ends - starts + led, minlength=rows))]).astype(np.int64)
    n_words = np.diff(words.first)
    out = {
        "doc_id": batch.column("doc_id"),
        "n_words": n_words,
        "n_removed": n_words - np.bincount(doc, minlength=rows),
        "text": pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(text.tobytes())).cast(pa.string()),
    }
    return pa.RecordBatch.from_pydict(out)


def remove_repeated_windows(docs: DataFrame, size: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words that stay, joined by one space.

    Ids are integers. Windows are judged on the texts as given, not on what is left.
    """
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID)))
    keyed = docs.select("doc_id", "text", id_.alias("id"), F.xxhash64("text").alias("key"))
    joined = keyed.join(repeated_windows(keyed, size), ["id", "key"], "left").select("doc_id", "text", "starts", "ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield cut_words(part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, text string")
