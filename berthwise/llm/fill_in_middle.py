"""Fill-in-the-middle training texts: a document is cut in three and its middle moved to the end.

Texts are cut between units: a run of letters, or any other single character. Two
draws of a hash of the document's id place the cuts, two more choose the form:
``plain`` (left as it is), ``psm`` (prefix, suffix, middle) or ``spm`` (suffix,
prefix, middle), each piece behind its marker.

Each Arrow batch goes through one chain of column functions: split all texts into
lists of units, flatten the lists with the row each unit came from, number the
units within their rows, keep those of one role, rebuild the lists and join them.
It runs over slices of a few megabytes of text; a longer text is a slice of its
own and takes about 40 bytes of memory a byte while it is cut.

Defined results: a null text counts as empty and a null id as an empty one. Empty
texts and texts that hold a marker stay plain. Repeated rows give repeated results,
columns besides ``doc_id`` and ``text`` are not read, an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A run of letters, or one character of one to four bytes in UTF-8.
UNIT = rb"([A-Za-z]+|[\x00-\x7F]|[\xC0-\xFF][\x80-\xBF]*)"
#: Put behind each unit to split by; no text in UTF-8 has this byte.
CUT = b"\xff"
SLICE_BYTES = 4 << 20
OUTPUT = "doc_id {id}, n long, form string, prefix_chars long, middle_chars long, output string"


def draws(doc_id: Column, seed: int, count: int = 4) -> list[Column]:
    """Numbers from 0 to 2**32 - 1 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold at most so many bytes of text, or a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def join_units(units: pa.Array, kept: np.ndarray, parents: np.ndarray, rows: int) -> pa.Array:
    """One text per row from those of its units that are kept."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(parents[kept], minlength=rows))])
    lists = pa.LargeListArray.from_arrays(pa.array(offsets), pc.filter(units, pa.array(kept)))
    return pc.binary_join(lists, pa.scalar(b"", units.type))


def rearranged(batch: pa.RecordBatch, plain_percent: int, spm_percent: int) -> pa.RecordBatch:
    text = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
    lists = pc.split_pattern(pc.replace_substring_regex(text, pattern=UNIT, replacement=rb"\1" + CUT), pattern=CUT)
    # Each list ends with the empty rest behind its last unit.
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64) - 1
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    place = np.arange(len(parents)) - np.concatenate([[0], np.cumsum(n + 1)])[parents]

    first, second, form_draw, order_draw = (batch.column(f"_h{i}").to_numpy() for i in range(4))
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    prefix = join_units(units, place < cuts[0][parents], parents, len(n))
    middle = join_units(units, (place >= cuts[0][parents]) & (place < cuts[1][parents]), parents, len(n))
    suffix = join_units(units, place >= cuts[1][parents], parents, len(n))

    plain = (n == 0) | (form_draw % 100 >= 100 - plain_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= pc.match_substring(text, marker).to_numpy(zero_copy_only=False)
    form = pa.array(np.where(plain, 0, np.where(order_draw % 100 < spm_percent, 2, 1)))
    p, s, m = (pa.scalar(x.encode(), pa.large_binary()) for x in (PREFIX, SUFFIX, MIDDLE))
    none = pa.scalar(b"", pa.large_binary())
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none)
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none)
    chars = lambda piece: pc.if_else(pa.array(plain), pa.scalar(None, pa.int64()), pc.utf8_length(piece.cast(pa.large_string())).cast(pa.int64()))
    columns = {
        "doc_id": batch.column("doc_id"),
        "n": pa.array(n),
        "form": pc.choose(form, "plain", "psm", "spm"),
        "prefix_chars": chars(prefix),
        "middle_chars": chars(middle),
        "output": pc.choose(form, text, psm, spm).cast(pa.large_string()).cast(pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``doc_id``, number of units ``n``, ``form``, lengths of prefix and middle in characters, and ``output``.

    ``plain_percent`` of the texts stay as they are, and ``spm_percent`` of the others
    have their suffix first.
    """
    rows = docs.select("doc_id", "text", *[h.alias(f"_h{i}") for i, h in enumerate(draws(F.col("doc_id"), seed))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield rearranged(part, plain_percent, spm_percent)

    return rows.mapInArrow(run, OUTPUT.format(id=rows.schema["doc_id"].dataType.simpleString()))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    piece = lambda i: F.get(pieces, F.lit(i))
    return (
        F.when(form == "psm", F.concat(piece(1), piece(3), piece(2)))
        .when(form == "spm", F.concat(piece(2), piece(3), piece(1)))
        .otherwise(output)
    )
