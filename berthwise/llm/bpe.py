"""Byte-pair encoding and decoding with forced boundaries.

Some byte pairs never stand next to each other inside any vocabulary token. No
merge can cross such a pair, so it marks a certain cut: the fragments on its two
sides can be encoded on their own and their ids concatenated. White space, which
no token holds, gives the first and cheapest cuts; the pairs table gives the
rest. Fragments repeat a lot, so those of many texts are looked up together, each
once. Plain words are merged together too, in whole arrays; each task keeps the ids
of other fragments that it has seen.

The vocabulary file is the JSON of a word-level BPE: lower-cased text, white
space dropped, and a mark on each word's last piece. Decoding joins the token
strings with spaces, as that file, which names no decoder, defines.

Defined results: a null text counts as empty and has no ids; null ids decode to
an empty text.
"""

from __future__ import annotations

import functools
import gc
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthwise.llm.fill_in_middle import text_slices

#: Fragments, words or pieces whose ids a task keeps, beyond which it starts afresh, and letters of the longest it keeps.
#: Together these take some 200 MB, and 600 MB if all are as long as may be.
KEPT, LONGEST_KEPT = 300_000, 48
#: Letters up to which merging by plain search is faster than with a queue.
SHORT_PIECE = 40
#: Plain words that are merged together, few enough for their arrays to stay in the processor's cache.
MERGED_WORDS = 16_384
#: Letters that need no normalization and have one lower-case form.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
#: A letter's place in the low bits of a number that has its pair's rank above, and what is higher than all such numbers.
PLACE_BITS = 40
NO_PAIR = 1 << 62


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself where printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def keep(store: dict, key: object, length: int, ids: tuple[int, ...]) -> None:
    """Remembers the ids of a short text, and forgets all others when there are too many."""
    if length <= LONGEST_KEPT:
        if len(store) >= KEPT:
            store.clear()
        store[key] = ids


class ForcedBoundaryBpe:
    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        word_pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(word_pattern.replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()
        self.token_strings = pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.string())
        self.inner_ids = np.array([self.ids[self.letters[b]] for b in range(256)])
        self.last_ids = np.array([self.ids[self.letters[b] + self.end] for b in range(256)])
        self.merged_ids = np.array([self.ids[a + b] for a, b in self.ranks])
        pairs = np.array([self.pair_number(self.ids[a], self.ids[b]) for a, b in self.ranks])
        #: The pairs that merge, in ascending order of their numbers, and their ranks.
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        bare = (t.removesuffix(self.end) for t in self.ids)
        #: Byte pairs that occur inside some token; any other pair is a certain cut.
        self.joined = {pair for t in bare for pair in zip(t, t[1:], strict=False)}
        self.kept: dict[str, tuple[int, ...]] = {}
        self.kept_words: dict[str, tuple[int, ...]] = {}
        #: By a piece between certain cuts and whether it ends a word.
        self.kept_pieces: dict[tuple[str, bool], tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        return self.encode_texts(pa.array([text], pa.string()))[0].as_py()

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null one has none."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        # No word and no special token has a letter before such a sign; cut there, more fragments are plain words.
        spaced = pc.replace_substring_regex(spaced, f"({LETTER})([.,;:!?])", r"\1 \2")
        split = pc.split_pattern(spaced, " ")
        fragments = split.flatten().dictionary_encode()
        different = fragments.dictionary
        plain = pc.and_(pc.match_substring_regex(different, f"^{LETTER}+$"), pc.less_equal(pc.binary_length(different), SHORT_PIECE))
        words = pc.utf8_lower(different.filter(plain)).dictionary_encode()
        others = [self.fragment_ids(f) for f in different.filter(pc.invert(plain)).to_pylist()]
        # Where each different fragment's ids are: those of plain words come first.
        is_plain = plain.to_numpy(zero_copy_only=False)
        at = np.empty(len(different), dtype=np.int64)
        at[is_plain] = words.indices.to_numpy()
        at[~is_plain] = len(words.dictionary) + np.arange(len(others))
        merged = [self.merge_words(words.dictionary.slice(i, MERGED_WORDS)) for i in range(0, len(words.dictionary), MERGED_WORDS)]
        known = pa.concat_arrays([*merged, pa.array(others, pa.list_(pa.int32()))])
        ids = known.take(pa.array(at[fragments.indices.to_numpy()]))
        return pa.ListArray.from_arrays(ids.offsets.take(split.offsets), ids.flatten())

    def merge_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of lower-case words of plain letters.

        In each round every word merges one pair: that of lowest rank, leftmost among equals.
        """
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        data = np.frombuffer("".join(words.to_pylist()).encode(), dtype=np.uint8)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        starts, ends, outside = bounds[:-1], bounds[1:] - 1, len(data)
        # One more place, of no symbol, is what stands before and behind every word.
        symbols = np.append(self.inner_ids[data], -1)
        symbols[ends] = self.last_ids[data[ends]]
        before, after = np.arange(-1, outside), np.arange(1, outside + 2)
        before[starts], after[ends], after[outside] = outside, outside, outside
        lowest = self.pair_order(symbols, np.arange(outside + 1), after)
        left = np.ones(outside, dtype=bool)
        while (best := np.minimum.reduceat(lowest[:-1], starts)).min() < NO_PAIR:
            best = best[best < NO_PAIR]
            at = best & ((1 << PLACE_BITS) - 1)
            gone = after[at]
            symbols[at] = self.merged_ids[best >> PLACE_BITS]
            left[gone], lowest[gone] = False, NO_PAIR
            after[at] = after[gone]
            before[after[at]] = at
            lowest[at] = self.pair_order(symbols, at, after[at])
            lowest[before[at]] = self.pair_order(symbols, before[at], at)
        offsets = np.concatenate(([0], np.cumsum(left)))[bounds]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(symbols[:-1][left], pa.int32()))

    def pair_number(self, first: int | np.ndarray, second: int | np.ndarray) -> int | np.ndarray:
        return first * (1 << 31) + second

    def pair_order(self, symbols: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For the symbols at these places, their pair's rank with the first one's place in the low bits."""
        pairs = self.pair_number(symbols[first], symbols[second])
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        merges = (self.pairs[found] == pairs) & (symbols[second] >= 0)
        return np.where(merges, (self.pair_ranks[found] << PLACE_BITS) | first, NO_PAIR)

    def fragment_ids(self, fragment: str) -> tuple[int, ...]:
        if (ids := self.kept.get(fragment)) is None:
            ids = tuple(self.encode_fragment(fragment))
            keep(self.kept, fragment, len(fragment), ids)
        return ids

    def encode_fragment(self, fragment: str) -> Iterator[int]:
        """Ids of a text that certain cuts or the text's ends enclose."""
        at = 0
        for m in self.split_special.finditer(fragment):
            yield from self.encode_plain(fragment[at : m.start()])
            yield self.special[m[0]]
            at = m.end()
        yield from self.encode_plain(fragment[at:])

    def encode_plain(self, text: str) -> Iterator[int]:
        # Letter by letter: lower-casing a whole text would treat a final sigma by its context.
        lowered = text.lower() if text.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        for word in self.words.findall(lowered):
            if (ids := self.kept_words.get(word)) is None:
                ids = tuple(self.encode_word(word))
                keep(self.kept_words, word, len(word), ids)
            yield from ids

    def encode_word(self, word: str) -> Iterator[int]:
        letters = "".join(map(self.letters.__getitem__, word.encode()))
        joined = self.joined
        cuts = [i for i, pair in enumerate(zip(letters, letters[1:], strict=False), 1) if pair not in joined]
        for start, end in zip([0, *cuts], [*cuts, len(letters)], strict=True):
            piece = letters[start:end], end == len(letters)
            if (ids := self.kept_pieces.get(piece)) is None:
                ids = self.encode_piece(*piece)
                keep(self.kept_pieces, piece, end - start, ids)
            yield from ids

    def encode_piece(self, piece: str, ends_word: bool) -> tuple[int, ...]:
        parts = [*piece[:-1], piece[-1] + self.end] if ends_word else list(piece)
        merged = self.merge_short(parts) if len(parts) <= SHORT_PIECE else self.merge_long(parts)
        return tuple(map(self.ids.__getitem__, merged))

    def merge_short(self, parts: list[str]) -> list[str]:
        """Merge neighbours, lowest rank first and leftmost among equals."""
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (lowest := min(ranks)) < never:
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return parts

    def merge_long(self, parts: list[str]) -> list[str]:
        """What ``merge_short`` gives, in n log n steps."""
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue = [(self.ranks[p], i, p) for i, p in enumerate(zip(parts, parts[1:], strict=False)) if p in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = right[i]
            if j >= len(parts) or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], right[i] = pair[0] + pair[1], "", right[j]
            if right[i] < len(parts):
                left[right[i]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b < len(parts) and (new := (parts[a], parts[b])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[new], a, new))
        return [p for p in parts if p]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.token_strings.take(ids.flatten())), " ")


@functools.lru_cache(maxsize=2)
def load_bpe(vocabulary_json: str) -> ForcedBoundaryBpe:
    """The model of a vocabulary, built once in each Python process."""
    bpe = ForcedBoundaryBpe(vocabulary_json)
    # The vocabulary stays as long as the process does: garbage collection need not walk it again and again.
    gc.freeze()
    return bpe


def encode_text(text: Column, vocabulary_json: str) -> Column:
    """The token ids of a text, as an array of int; no special tokens are added."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load_bpe(vocabulary_json)
        for batch in batches:
            yield pd.Series([np.array(bpe.encode(text), dtype=np.int32) for text in batch], dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, vocabulary_json: str) -> Column:
    """The text of an array of token ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load_bpe(vocabulary_json)
        for batch in batches:
            yield pd.Series([bpe.decode(x.tolist()) for x in batch], dtype=object)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def with_token_ids(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """``docs`` with the ``token_ids`` of each ``text`` in its place, for few texts at a time."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary_json)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = bpe.encode_texts(part.column("text"))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), ids], [*others, "token_ids"])

    return docs.select(*others, "text").mapInArrow(run, docs.select(*others).schema.add("token_ids", T.ArrayType(T.IntegerType())))


def encode_and_decode(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each text and the text they are ``decoded`` to, in one pass over few texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary_json)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = bpe.encode_texts(part.column("text"))
                columns = {"doc_id": part.column("doc_id"), "ids": ids, "decoded": bpe.decode_lists(ids)}
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded string")
