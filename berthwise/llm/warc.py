"""Web pages as WARC archives: a deterministic, sharded writer and a reader.

Pages are range-sorted by id into shards of about equal payload size. Each task
writes its shards' records in order and starts a new file when the compressed
size passes a limit. A file is written under a temporary name and renamed when
it is whole; the manifest, written last, lists the files that count. Record ids,
digests, headers and compression depend on the pages alone, so a task that runs
again writes the same bytes.

Of pages with equal payloads, the one with the smallest id is a ``response``
record; the others are ``revisit`` records that name it and hold no payload.

Defined results: a null payload is written as an empty one, a null address as an
empty header. Rows that repeat a page id are each written. Rows without an id are
``response`` records that no revisit names. An empty table gives an empty manifest.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "file string, shard int, records long, bytes long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)
#: The id range is cut into so many equal cells, whose sizes place the shards' bounds.
CELLS = 4096
#: Tasks that read archives; with more files, each reads several.
MOST_READERS = 20_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    revisit_min_bytes: int = 0,
    shard_bytes: int = 64 << 20,
    file_bytes: int = 32 << 20,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows to archives under ``folder``; returns the manifest.

    ``folder`` is a new folder that all executors reach, as a path or a URI.
    Payloads under ``revisit_min_bytes`` are always responses.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digests = pages.select("page_id", F.octet_length("payload").alias("size"), F.unhex(F.sha1("payload")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisits = digests.where(F.col("size") >= revisit_min_bytes).join(first, "digest").where("page_id > first_id")

    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // CELLS))
    cell = F.floor((F.col("page_id") - (low or 0)) / width).cast("int")
    # Pages without an id are spread over the shards by their content.
    spread = F.pmod(F.xxhash64("url", "payload"), F.lit((high or 0) - (low or 0) + 1)) + (low or 0)
    sizes = dict(digests.groupBy(cell.alias("cell")).agg(F.sum(F.col("size") + 500)).collect())
    shards, total = [], 0
    for c in range(CELLS):
        shards.append(total // shard_bytes)
        total += sizes.get(c) or 0
    shard = F.element_at(F.array(*map(F.lit, shards)), cell + 1).alias("shard")

    # A page's decision and its payload travel as two rows, sorted next to each other: payloads are shuffled once.
    # A decision holds its payload's digest, as pages with one id may differ.
    named = F.col("page_id").isNotNull()
    decisions = revisits.select("page_id", F.lit(True).alias("named"), F.lit(0).alias("kind"), F.col("first_id").alias("refers_to"), F.lit("").alias("url"), F.col("digest").alias("payload"))
    bodies = pages.select(F.coalesce("page_id", spread).alias("page_id"), named.alias("named"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("refers_to"), "url", "payload")
    rows = decisions.unionByName(bodies).select(shard, "*")
    rows = rows.repartitionByRange(max(1, shards[-1] + 1), "shard").sortWithinPartitions("shard", "page_id", "named", "kind", "url", "payload")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (r for batch in batches for r in batch.itertuples(index=False))
        for number, members in groupby(records, key=lambda r: r.shard):
            yield pd.DataFrame(write_shard(folder, int(number), members, captured_at, file_bytes), columns=["file", "shard", "records", "bytes"])

    rows.mapInPandas(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def write_shard(folder: str, shard: int, rows: Iterator, captured_at: str, file_bytes: int) -> Iterator[tuple[str, int, int, int]]:
    """Write one shard's rows; yields name, shard, records and bytes of each finished file."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    attempt, out, number, records, size = uuid.uuid4().hex, None, 0, 0, 0
    refers_to: dict[bytes, int] = {}
    decided = None
    name = temporary = ""
    for row in rows:
        if row.kind == 0:
            if decided != row.page_id:
                decided, refers_to = row.page_id, {}
            refers_to[row.payload] = row.refers_to
            continue
        if out is None:
            name, records, size = f"pages-{shard:06d}-{number:05d}.warc.gz", 0, 0
            temporary = f"{root}/.{name}.{attempt}"
            out = store.open_output_stream(temporary, compression=None)
        first = refers_to.get(hashlib.sha1(row.payload).digest()) if row.named and row.page_id == decided else None
        record = gzip_member(warc_record(row.page_id if row.named else None, row.url or "", row.payload, first, captured_at))
        out.write(record)
        records, size = records + 1, size + len(record)
        if size >= file_bytes:
            out.close()
            store.move(temporary, f"{root}/{name}")
            yield name, shard, records, size
            out, number = None, number + 1
    if out is not None:
        out.close()
        store.move(temporary, f"{root}/{name}")
        yield name, shard, records, size


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(level=4, wbits=31)
    return packer.compress(data) + packer.flush()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, captured_at: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(f"{url} {payload_digest(payload)}" if page_id is None else page_id),
        "WARC-Date": captured_at,
        # Characters that would break the header line, or that quoting uses itself, are quoted.
        "WARC-Target-URI": quote(url, safe="!#$&'()*+,/:;=?@[]~ "),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Page-ID": "" if page_id is None else str(page_id),
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to), "X-Refers-To-Page-ID": str(refers_to)}
    headers |= {
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files that the manifest under ``folder`` lists. A revisit has a null payload.

    Sizes and digests are those of the full payload. Raises ``ValueError`` for a
    record whose block does not fit its digest.
    """
    files = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["file"]):
            with store.open_input_stream(f"{root}/{name}", compression="gzip") as stream:
                rows, held = [], 0
                for row in read_records(stream):
                    rows.append(row)
                    held += len(row[-1] or b"") + 500
                    if held > 8 << 20:
                        yield pd.DataFrame(rows, columns=RECORD_COLUMNS, dtype=object)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=RECORD_COLUMNS, dtype=object)

    # File names are few bytes, so without a number Spark would give them all to one task.
    return files.repartition(max(1, min(files.count(), MOST_READERS))).mapInPandas(read, RECORD_SCHEMA)


RECORD_COLUMNS = [c.strip().split(" ")[0] for c in RECORD_SCHEMA.split(",")]


def read_headers(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    source = io.BufferedReader(stream, 1 << 20)
    while source.readline():
        headers = read_headers(iter(source.readline, b"\r\n"))
        block = source.read(int(headers["Content-Length"]))
        source.read(4)
        if f"sha1:{payload_digest(block)}" != headers["WARC-Block-Digest"]:
            raise ValueError(f"record {headers['WARC-Record-ID']} does not fit its digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(read_headers(iter(http.split(b"\r\n")[1:]))["Content-Length"])
        revisit = headers["WARC-Type"] == "revisit"
        yield (
            int(headers["X-Page-ID"]) if headers["X-Page-ID"] else None, unquote(headers["WARC-Target-URI"]), headers["WARC-Type"],
            int(headers["X-Refers-To-Page-ID"]) if revisit else None,
            headers["WARC-Payload-Digest"].removeprefix("sha1:"), length, None if revisit else payload,
        )
