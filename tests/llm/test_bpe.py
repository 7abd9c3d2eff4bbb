"""Encoding equals the tokenizers library's, decoding too."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from berthwise.llm import bpe as bpe_module
from berthwise.llm.bpe import ForcedBoundaryBpe, decode_ids, encode_and_decode, encode_text, load_bpe, with_token_ids

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "The cat's don't WE'LL 42 times", "é ñ ß İstanbul ΟΔΟΣ ΣΑΣ", "x" * 5000, "ab" * 3000,
    "<|endoftext|>a<|startoftext|> b<|endoftext", "!!!??? ### $$$%%%", "tab\there\x1cthere and em\x85nel",
    "é ́x 한국어 日本語テキスト 👩‍👩‍👧 🇫🇷", "a​b ﻿ ¼ ² Ⅷ", "word " * 2000, "\x00\x01 \x7f",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(str(VOCABULARY))


def test_ids_and_text_equal_the_library(library):
    bpe = load_bpe(VOCABULARY.read_text())
    rng = random.Random(5)
    alphabet = "abcdeEFG  \n'’sdt0189.,!-_éÉßΣςσİıñ́ \x1c 漢字🙂<|endoftext|>"
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text) == ids, repr(text[:80])
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_columns_keep_every_row(spark, library):
    vocabulary = VOCABULARY.read_text()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, "same", "same"])], "doc_id long, text string")
    out = docs.withColumn("ids", encode_text(F.col("text"), vocabulary)).withColumn("back", decode_ids(F.col("ids"), vocabulary))
    rows = out.collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    for r in rows:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == library.decode(r.ids, skip_special_tokens=False)
    assert out.where("false").count() == 0
    assert spark.range(1).select(decode_ids(F.lit(None).cast("array<int>"), vocabulary)).first()[0] == ""


def test_one_pass_over_documents(spark):
    texts = ["Berth 7 is free.", None, "", "x" * 300 + " é🚢", "Berth 7 is free."]
    docs = spark.createDataFrame([(i % 4, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    vocabulary = VOCABULARY.read_text()
    split = docs.select("doc_id", encode_text(F.col("text"), vocabulary).alias("ids"))
    split = split.select("*", decode_ids(F.col("ids"), vocabulary).alias("decoded"))
    assert sorted(encode_and_decode(docs, vocabulary).collect()) == sorted(split.collect())
    assert encode_and_decode(docs.where("false"), vocabulary).count() == 0


def test_few_and_short_pieces_are_kept(monkeypatch):
    monkeypatch.setattr(bpe_module, "KEPT", 20)
    bpe = ForcedBoundaryBpe(VOCABULARY.read_text())
    long = "".join(map(chr, range(0x4E00, 0x4E80)))
    for i in range(100):
        assert bpe.encode(f"{i}ab {long} {i}ab") == bpe.encode(f"{i}ab") + bpe.encode(long) + bpe.encode(f"{i}ab")
        assert all(len(k) <= 20 and long not in k for k in (bpe.kept, bpe.kept_words, bpe.kept_pieces))


def test_ids_come_with_the_other_columns(spark):
    texts = ["Berth 7 is free.", None, "", "x" * 300 + " é🚢"]
    docs = spark.createDataFrame([(t, i, "mine") for i, t in enumerate(texts)], "text string, doc_id long, lang string")
    vocabulary = VOCABULARY.read_text()
    expected = docs.select("doc_id", "lang", encode_text(F.col("text"), vocabulary).alias("token_ids"))
    assert sorted(with_token_ids(docs, vocabulary).collect()) == sorted(expected.collect())


def test_plain_words_of_many_texts_are_merged_together(library, monkeypatch):
    monkeypatch.setattr(bpe_module, "MERGED_WORDS", 7)
    bpe = ForcedBoundaryBpe(VOCABULARY.read_text())
    rng = random.Random(8)
    words = ["".join(rng.choices("aabcdehilnorstuÉéßü", k=rng.randint(1, 24))) for _ in range(2000)]
    texts = [None, "", *(" ".join(words[i : i + 20]).title() for i in range(0, 2000, 20))]
    lists = bpe.encode_texts(pa.array(texts, pa.string()))
    assert lists.to_pylist() == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert bpe.decode_lists(lists).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in lists.to_pylist()]
    assert not bpe.kept_words
