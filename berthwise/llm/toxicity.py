"""Toxicity by compression distance.

Two zstandard dictionaries are trained from labelled rows: one holds the most
common words of ordinary text, the other the same words after the word stems
that toxic rows use and ordinary rows don't. Each window of a text, a word or a
stretch of a long one, is compressed with both. A window that the toxic
dictionary makes clearly shorter counts as toxic language. What the largest
saving of a text says about its label is calibrated on labelled rows that the
dictionaries were not trained on.

Zstandard looks for no match in a text's last bytes and keeps a text raw when
there is little to gain, so each window is compressed with a phrase after it that
both dictionaries hold. The lengths then differ by what the window itself saves.

Defined results: null and empty texts have no saving and get the score of such
texts. Repeated rows are scored alike. Columns named like an added one are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise.llm.tables import bounded_sample

WINDOW_BYTES = 48
#: Bytes that two windows of one long word share, so that a stem at a cut stays whole in one of them.
OVERLAP_BYTES = 16
#: Windows whose saving a task keeps; beyond so many it starts afresh.
KEPT_WINDOWS = 400_000
MOST_SAVING = 8
STEM_LETTERS = range(3, 11)
#: A to Z in lower case and all bytes of other letters; the rest separates words.
TO_WORDS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Stands before each word, so that a match at a word's start saves more than one inside it.
WORD_START = b"\x01\x02\x03"
RUN_OUT = b" and so the other one said to them that it was not what they had been "


@dataclass(frozen=True)
class ToxicityModel:
    toxic_stems: tuple[str, ...]
    ordinary_words: tuple[str, ...]
    #: Chance of the toxic label by the largest saving, from 0 to MOST_SAVING bytes.
    chance: tuple[float, ...] = ()


class CompressionDistance:
    """How many bytes the toxic dictionary saves on a window."""

    def __init__(self, model: ToxicityModel):
        common = b"".join(WORD_START + w.encode() for w in model.ordinary_words) + RUN_OUT
        toxic = b"".join(WORD_START + w.encode() for w in model.toxic_stems)
        self.ordinary, self.toxic = self.compressor(common), self.compressor(toxic + common)
        self.kept: dict[bytes, int] = {}

    @staticmethod
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters(
            window_log=13, hash_log=12, chain_log=12, search_log=6, min_match=4, target_length=16,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=params)

    def saving(self, window: bytes) -> int:
        text = WORD_START + window + RUN_OUT
        return len(self.ordinary.compress(text)) - len(self.toxic.compress(text))

    def largest_saving(self, text: bytes) -> int:
        if len(self.kept) > KEPT_WINDOWS:
            self.kept.clear()
        kept, most = self.kept, 0
        for word in set(text.translate(TO_WORDS).split()):
            if (found := kept.get(word)) is None:
                step = WINDOW_BYTES - OVERLAP_BYTES
                cuts = range(0, max(1, len(word) - OVERLAP_BYTES), step)
                found = max(self.saving(word[i : i + WINDOW_BYTES]) for i in cuts)
                if len(word) <= WINDOW_BYTES:
                    kept[word] = found
            most = max(most, found)
        return min(most, MOST_SAVING)


def largest_saving(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("int")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance = CompressionDistance(model)
        for batch in batches:
            yield pd.Series([distance.largest_saving(t) for t in batch], dtype="int32")

    return measure(F.coalesce(text.cast("binary"), F.lit(b"")))


def fit_toxicity_model(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 6_000,
    least_share: float = 0.02,
    ordinary_words: int = 400,
) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled rows, chosen by a hash of their text; a third calibrates.

    A stem is toxic if at least ``least_share`` of the toxic rows use it, and
    fifty times as large a share of them as of the ordinary rows. Raises
    ``ValueError`` unless both labels occur.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(label_col).cast("int").alias("toxic"), F.col(text_col).alias("text"))
    sample = bounded_sample(rows, sample_rows, "text", "toxic").repartition(32, "text")
    sample = sample.withColumn("held", F.pmod(F.hash("text"), F.lit(3)) == 0).persist()
    totals = {r["toxic"]: r["count"] for r in sample.where("not held").groupBy("toxic").count().collect()}
    if not (totals.get(0) and totals.get(1)):
        sample.unpersist()
        raise ValueError("both labels are needed to learn toxic language")
    words = F.split(F.lower("text"), r"[\x00-\x60\x7b-\x7f]+")
    learn = sample.where("not held").select("toxic", words.alias("all_words"), F.array_distinct(words).alias("words"))
    ordinary = learn.where("toxic = 0").select(F.explode("words").alias("word")).where("length(word) > 1").groupBy("word").count()
    ordinary = ordinary.orderBy(F.desc("count"), "word")
    lengths = F.array(*map(F.lit, STEM_LETTERS))
    starts = lambda word: F.array_distinct(F.transform(lengths, lambda n: word.substr(F.lit(1), n)))
    stems = F.flatten(F.transform("words", starts))
    uses = learn.select("toxic", F.explode(F.array_distinct(stems)).alias("stem")).where("length(stem) >= 3").groupBy("stem")
    uses = uses.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    needed = max(3.0, least_share * totals[1])
    telling = F.col("toxic") / totals[1] > 50 * (F.col("ordinary") + 0.2) / totals[0]
    telling_stems = [r["stem"] for r in uses.where((F.col("toxic") >= needed) & telling).collect()]
    # Copies of one passage repeat the word before a stem, so uses count by distinct word before.
    pairs = F.explode(F.arrays_zip(F.col("all_words").alias("word"), F.concat(F.array(F.lit("")), "all_words").alias("before")))
    pairs = learn.where("toxic = 1").select(pairs.alias("pair")).select("pair.*").distinct()
    known = F.array_intersect(starts(F.col("word")), F.array(*map(F.lit, telling_stems)).cast("array<string>"))
    settings = pairs.select(F.explode(known).alias("stem"), "before").groupBy("stem").agg(F.countDistinct("before").alias("n"))
    stems = {r["stem"]: r["n"] for r in settings.where(F.col("n") >= needed).collect()}
    toxic_stems = distinct_stems(stems)
    common = [r["word"] for r in ordinary.limit(ordinary_words).collect()]
    model = ToxicityModel(toxic_stems, tuple(reversed(common)))
    seen = sample.where("held").groupBy("toxic", largest_saving(F.col("text"), model).alias("saving")).count().collect()
    sample.unpersist()
    return ToxicityModel(model.toxic_stems, model.ordinary_words, calibrated(seen))


def distinct_stems(uses: dict[str, int]) -> tuple[str, ...]:
    """Of stems that begin alike, the longest that is used about as often as the shortest."""
    chosen: dict[str, str] = {}
    for stem in sorted(uses, key=lambda s: (len(s), s)):
        root = next((r for r in chosen if stem.startswith(r)), stem)
        if root == stem or uses[stem] >= 0.9 * uses[root]:
            chosen[root] = stem
    return tuple(sorted(chosen.values(), key=lambda s: (uses[s], s)))


def calibrated(seen: list) -> tuple[float, ...]:
    """The label's share by saving, made non-decreasing by pooling neighbours that are out of order."""
    counts = np.zeros((MOST_SAVING + 1, 2))
    for r in seen:
        counts[r["saving"], r["toxic"]] += r["count"]
    prior = counts.sum(axis=0) / max(1, counts.sum())
    pools: list[tuple[np.ndarray, int]] = []
    for row in counts + 0.5 * prior:
        pools.append((row, 1))
        while len(pools) > 1 and pools[-2][0][1] / pools[-2][0].sum() >= pools[-1][0][1] / pools[-1][0].sum():
            (a, n), (b, m) = pools[-2:]
            pools[-2:] = [(a + b, n + m)]
    return tuple(float(row[1] / row.sum()) for row, n in pools for _ in range(n))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the calibrated chance that its text is toxic."""
    chance = F.array(*map(F.lit, model.chance))
    return docs.withColumn("score", F.element_at(chance, largest_saving(F.col(text_col), model) + 1))
