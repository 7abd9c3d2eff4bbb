"""Groups equal those of comparing all pairs. All texts are made up for the tests."""

import random
import re
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from berthwise.llm import near_duplicates
from berthwise.llm.near_duplicates import few_sets, near_duplicate_groups


def shingles(text, words):
    found = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    n = min(words, len(found))
    return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set()


def brute_force(texts, words, percent):
    sets = [shingles(t, words) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * (len(a) + len(sets[j]) - common):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def made_up_texts():
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 4)))
    common = " ".join(word() for _ in range(40))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "two one", "x " * 500, "x " * 40, "é É", "É é"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 150))]
        for edits in (0, 0, 1, 2, 4, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
        texts.append(common + " " + " ".join(base[:30]))
    base = [word() for _ in range(60)]
    texts += [" ".join(base[:i] + [word()] + base[i + 1 :]) for i in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 256), (5, 80, 20)])
def test_equals_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    out = near_duplicate_groups(docs, words=words, percent=percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in out] == brute_force(texts, words, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_tasks_hold_two_blocks_at_most(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "PACK", 2)
    compare = near_duplicates.links_in_block

    def noted(asked, members, percent):
        with open(f"{scratch_dir}/{uuid.uuid4().hex}", "w") as file:
            file.write(f"{len(asked)} {len(members)}")
        return compare(asked, members, percent)

    monkeypatch.setattr(near_duplicates, "links_in_block", noted)
    # Made-up texts that share a template of over half their words, and a few linked pairs among them.
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    template = words(120)
    texts = [template + words(60) for _ in range(300)]
    texts += [t[:-2] + words(2) for t in texts[:40]]
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = near_duplicate_groups(docs, words=3, percent=85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in out] == brute_force(texts, 3, 85)
    sizes = [tuple(map(int, p.read_text().split())) for p in Path(scratch_dir).iterdir()]
    assert len(sizes) > 20 and max(max(s) for s in sizes) <= 50


def test_sketches_tell_half_equal_sets_from_linked_ones():
    rng = np.random.default_rng(2)
    draw = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64)
    passed = {}
    for common, own in ((500, 450), (950, 50), (19, 1), (5, 0)):
        shared = draw(common)
        sets = [np.unique(np.concatenate((shared, draw(own)))) for _ in range(300)]
        sketches = near_duplicates.padded_sketches(sets)
        passed[common] = near_duplicates.alike(sketches[0], sketches[1:], 85).mean()
    assert passed[500] < 0.1 and passed[950] == passed[19] == passed[5] == 1


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c", 1), (4, "a b c", 1), (4, "a b c", 1), (5, "A B C", 1), (6, None, 1)], "doc_id long, text string, n long")
    out = near_duplicate_groups(docs)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in out.collect()) == [(0, 0, True), (4, 4, True), (4, 4, True), (5, 4, False), (6, 6, True)]
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_long_texts_are_read_few_at_a_time():
    texts = [f"{i} " * (1 << 19) for i in range(6)]
    batch = pa.RecordBatch.from_pydict({"id": [2**53 + 1, None, 2, 3, 4, 5], "text": [t.encode() for t in texts]})
    parts = list(few_sets(iter([batch]), 5))
    assert [len(sets) for _, sets in parts] == [4, 2]
    assert [i for ids, _ in parts for i in ids.to_pylist()] == batch.column("id").to_pylist()
    assert [len(s) for _, sets in parts for s in sets] == [1] * 6
