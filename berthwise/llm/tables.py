"""Intermediate tables of multi-step jobs, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise.plans.store import shared_work_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name not used before, under the session's shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet and read back: later steps neither recompute it nor lose it with an executor."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """At most ``most`` rows with different ``key`` columns, those whose keys have the smallest hashes.

    Copies count once, so a text that is repeated often can't fill the sample. A share
    of the keys that is likely to hold twice as many is picked first, so that few rows
    reach the final sort however large the table is.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(1 << 40))
    share = min(1.0, 2 * most / max(1, rows.agg(F.approx_count_distinct(place)).first()[0]))
    return rows.where(place < int(share * (1 << 40))).dropDuplicates([*key]).orderBy(place, *key).limit(most)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``most`` rows of ``docs`` with different texts, joined with their ``labels``.

    They are chosen by ids and hashes of texts; only the chosen texts are moved.
    """
    hashes = docs.where(F.col(text_col).isNotNull()).select(key, F.xxhash64(text_col).alias("text_hash"))
    known = hashes.join(labels.dropna(), key).groupBy("text_hash").agg(F.min(F.struct(*labels.columns)).alias("one"))
    chosen = known.orderBy("text_hash").limit(most).select("one.*")
    return stored(docs.join(F.broadcast(chosen), key), "labelled-sample")


def maybe_among(rows: DataFrame, ids: DataFrame, key: str, pages: int = 2048) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``ids``; all that are in it stay.

    A filter to put before a join that would shuffle large rows. It is a bitmap over
    hashes of keys, sent to all tasks: ``pages`` times 4 KB, whatever the size of ``ids``.
    """
    page_bits = 1 << 15
    place = F.pmod(F.xxhash64(key), F.lit(pages * page_bits))
    page, bit = F.floor(place / page_bits).cast("int"), F.pmod(place, F.lit(page_bits)).cast("int")
    bitmap = ids.groupBy(page.alias("_bitmap_page")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = rows.withColumn("_bitmap_page", page).join(F.broadcast(bitmap), "_bitmap_page")
    return held.where(F.getbit(byte, F.pmod(bit, F.lit(8))) == 1).select(*rows.columns)
