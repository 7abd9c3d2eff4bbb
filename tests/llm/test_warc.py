"""Round trips through WARC files, and files that are equal from run to run."""

import gzip
import hashlib
from base64 import b32encode
from pathlib import Path

from berthwise.llm.warc import read_warc, write_warc

SCHEMA = "page_id long, url string, html string, payload string"
ROWS = [
    (5, "http://a.example/é?q=1%20\r\nx", "<p>one</p>", "x"), (3, None, "<p>one</p>", "x"), (9, "u", None, "x"), (8, "u", "", "x"),
    (1, "u", "\r\n\r\nWARC/1.1\r\n", "x"), (70_000, "u", "long " * 200_000, "x"), (70_001, "u", "é" * 3000, "x"), (2, "", "<p>one</p>", "x"),
]


def test_round_trip(spark, scratch_dir):
    write_warc(spark.createDataFrame(ROWS, SCHEMA), f"file://{scratch_dir}/w", shard_bytes=4000, file_bytes=900)
    back = {r.page_id: r for r in read_warc(spark, f"file://{scratch_dir}/w").collect()}
    assert len(back) == len(ROWS)
    for page_id, url, html, _ in ROWS:
        payload = (html or "").encode()
        same = min(i for i, _, h, _ in ROWS if (h or "") == (html or ""))
        r = back[page_id]
        assert (r.url, r.payload_bytes) == (url or "", len(payload))
        assert r.payload_digest == b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if same == page_id else ("revisit", same))
        assert r.payload == (payload if same == page_id else None)


def test_files_are_deterministic_and_small_payloads_stay(spark, scratch_dir):
    pages = spark.createDataFrame(ROWS, SCHEMA)
    for name, parts in (("a", 1), ("b", 7)):
        write_warc(pages.repartition(parts), f"file://{scratch_dir}/{name}", revisit_min_bytes=1, shard_bytes=4000, file_bytes=900)
    a, b = ({p.name: p.read_bytes() for p in Path(scratch_dir, n).glob("*.warc.gz")} for n in "ab")
    assert a == b and len(a) > 2
    assert all(gzip.decompress(x).startswith(b"WARC/1.1\r\n") for x in a.values())
    types = {r.page_id: r.record_type for r in read_warc(spark, f"file://{scratch_dir}/a").collect()}
    assert types[8] == types[9] == "response" and types[5] == "revisit"


def test_pages_with_one_id_or_none_are_all_written(spark, scratch_dir):
    rows = [(1, "a", "one", ""), (2, "b", "one", ""), (2, "c", "two", ""), (None, "d", "one", ""), (None, "e", "three", ""), (2**60 + 1, "f", "one", "")]
    write_warc(spark.createDataFrame(rows, SCHEMA), f"file://{scratch_dir}/w")
    back = {r.url: (r.page_id, r.refers_to, r.payload) for r in read_warc(spark, f"file://{scratch_dir}/w").collect()}
    assert back == {
        "a": (1, None, b"one"), "b": (2, 1, None), "c": (2, None, b"two"),
        "d": (None, None, b"one"), "e": (None, None, b"three"), "f": (2**60 + 1, 1, None),
    }


def test_empty_table(spark, scratch_dir):
    assert write_warc(spark.createDataFrame([], SCHEMA), f"file://{scratch_dir}/e").count() == 0
    assert read_warc(spark, f"file://{scratch_dir}/e").count() == 0
