"""Fill-in-the-middle texts equal a plain loop and can be undone. All texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from berthwise.llm import fill_in_middle as fim


def plain_loop(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return (doc_id, len(units), "plain", None, None, text)
    if h[3] % 100 < 20:
        return (doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}")
    return (doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = ["", None, "a", "<P>", "one <M> two", "<<P", "<", "S>", "\x00\x00", "é", "naïve 東京 🚢\r\n\tpier 7", "x" * 5000, "word, " * 9000]
    return texts + ["".join(rng.choices("abCZ 19é🚢<>PSM\n\x00", k=rng.randint(1, 60))) for _ in range(300)]


def test_equals_plain_loop_and_restores(spark, monkeypatch):
    rows = [(i, t, "mine") for i, t in enumerate(made_up_texts())] + [(None, "no id here", None), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    out = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted((tuple(r)[:6] for r in out), key=key) == sorted((plain_loop(i, t) for i, t, _ in rows), key=key)
    texts = {(i, t or "") for i, t, _ in rows}
    assert {(r.doc_id, r.back) for r in out} == texts
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_slices_hold_few_bytes_and_every_row():
    import pyarrow as pa

    texts = ["a" * 10, None, "b" * 100, "", "c" * 3, "d" * 30, "e"]
    parts = list(fim.text_slices(pa.RecordBatch.from_pydict({"text": texts}), "text", most=33))
    assert [p.column(0).to_pylist() for p in parts] == [texts[:2], texts[2:3], texts[3:6], texts[6:]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert fim.fill_in_middle(docs).collect() == []
