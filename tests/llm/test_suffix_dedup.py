"""Removed bytes equal a brute-force search. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from berthwise.llm.suffix_dedup import remove_repeats


def brute_force(texts: list[bytes], width: int) -> list[tuple[int, int, str]]:
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                gone[i : i + width] = b"\x01" * width
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone, strict=True) if not g)).hexdigest()))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 7))) for _ in range(n))
    passage, exact = words(90), words(200)[:400]
    texts = [None, "", "short", exact, exact, "x" * 1000, "ab" * 700, words(3000), words(300) + " the end"]
    texts += [words(rng.randint(0, 60)) + passage[rng.randint(0, 90) :] + words(rng.randint(0, 60)) for _ in range(12)]
    texts += [texts[7][500:901] + "Q", "Q" + texts[7][1500:1899] + "Q", texts[7][:2000].replace("ab", "ba", 3), passage * 2]
    texts += [words(40) + exact[:399] + "!", texts[8], texts[8].replace("the end", "an end")]
    return texts


@pytest.mark.parametrize("width", [400, 256])
def test_equals_brute_force(spark, width):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    out = remove_repeats(docs, min_bytes=width).withColumn("gone", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))
    got = [(r.gone, len(r.removed), r.kept_sha256) for r in out.orderBy("doc_id").collect()]
    assert got == brute_force([(t or "").encode() for t in texts], width)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(300)))
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, "other", None)], "doc_id long, text string, removed long")
    assert sorted(r.text for r in remove_repeats(docs).collect()) == ["", "", "other"]
    assert remove_repeats(docs.where("false")).count() == 0
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(docs, min_bytes=100)
