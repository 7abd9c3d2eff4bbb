"""Removed words equal a brute-force search. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from berthwise.llm import word_windows as ww


def brute_force(rows: list[tuple[int | None, str | None]], size: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    rank = [ww.NO_ID if i is None else i for i, _ in rows]
    first: dict[tuple, int] = {}
    for r, w in zip(rank, words, strict=True):
        for at in range(len(w) - size + 1):
            key = tuple(w[at : at + size])
            first[key] = min(first.get(key, r), r)
    out = []
    for (i, _), r, w in zip(rows, rank, words, strict=True):
        gone = {at + k for at in range(len(w) - size + 1) if first[tuple(w[at : at + size])] < r for k in range(size)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def made_up_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abé", k=rng.randint(1, 4)))
    words = lambda n: rng.choice([" ", "  ", "\n", "\t \r"]).join(word() for _ in range(n))
    shared = [words(n) for n in (13, 14, 40, 12)]
    texts = [None, "", " \n ", "x", "w " * 300, "w " * 13, words(2000), " ".join("no break here".split()) * 9]
    texts += [f"{words(rng.randint(0, 30))} {rng.choice(shared)} {words(rng.randint(0, 30))}" for _ in range(60)]
    texts += [shared[2].upper(), texts[6], f" {texts[6]} end", texts[6][500:3000]]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    return rows + [(None, shared[2]), (None, shared[2]), rows[10], (rows[11][0], texts[12])]


@pytest.mark.parametrize("size,gathered", [(13, 1 << 23), (13, 40), (3, 500), (1, 1 << 23)])
def test_equals_brute_force(spark, monkeypatch, size, gathered):
    rows = made_up_rows()
    monkeypatch.setattr(ww, "GATHERED", gathered)
    monkeypatch.setattr(ww, "GROUPED", 300)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, places int").repartition(4)
    got = [tuple(r) for r in ww.remove_repeated_windows(docs, size).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows, size), key=str)


def test_full_sketch_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(ww, "LEAST_BITS", 4)
    monkeypatch.setattr(ww, "MOST_BITS", 4)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((tuple(r) for r in ww.remove_repeated_windows(docs).collect()), key=str) == sorted(brute_force(rows, 13), key=str)


def test_long_words_are_hashed_alike():
    import pyarrow as pa

    long = "y" * (ww.CHUNK + 5)
    words = ww.words_of(pa.array([f"a {long} b", f"{long} a", None, "b"]))
    h = ww.word_hashes(words)
    assert words.doc.tolist() == [0, 0, 0, 1, 1, 3]
    assert h[0] == h[4] and h[1] == h[3] and h[2] == h[5] and len(set(h.tolist())) == 3


def test_gaps_keep_numbers_and_repeats():
    numbers = np.array([0, 0, 3, 254, 509, 509, 764, 5000, 5255])
    assert ww.from_gaps(ww.to_gaps(numbers)).tolist() == numbers.tolist()
    assert ww.from_gaps(ww.to_gaps(numbers[:0])).tolist() == []


def test_empty_table(spark):
    assert ww.remove_repeated_windows(spark.createDataFrame([], "doc_id int, text string")).collect() == []
