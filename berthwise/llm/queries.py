"""Jobs over whole corpus tables: each reads its table from a folder and returns the full result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise.llm.bpe import encode_and_decode
from berthwise.llm.fill_in_middle import fill_in_middle, restored
from berthwise.llm.language_id import fit_language_model, identify_languages
from berthwise.llm.mixing import mixing_rates, quality_domains
from berthwise.llm.near_duplicates import near_duplicate_groups
from berthwise.llm.neighbour_graph import nearest
from berthwise.llm.suffix_dedup import remove_repeats
from berthwise.llm.tables import labelled_sample, new_folder
from berthwise.llm.top_k import exact_top_k, whole_steps
from berthwise.llm.toxicity import fit_toxicity_model, score_toxicity
from berthwise.llm.warc import read_warc, write_warc
from berthwise.llm.word_windows import remove_repeated_windows

#: Shares of words that a training mix should take from well and poorly written text.
QUALITY_TARGETS = {"good": 0.98, "poor": 0.02}
#: How often a training mix may use one document, so that good text can make up for the poor text that goes.
MOST_USES = 4.0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Which of so many folds a row belongs to, by its key alone."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector, exactly."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), whole_steps(F.col("embedding")).alias("vector"))
    return exact_top_k(vectors.where("id % 20 = 0"), vectors, k=20)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, and hashes of its token ids and of the text they decode to."""
    return encode_and_decode(table(spark, folder, "documents"), word_vocabulary(tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the mix has the wanted shares of good and poor text."""
    labels = quality_domains(table(spark, folder, "labels"))
    return mixing_rates(table(spark, folder, "documents"), labels, QUALITY_TARGETS, MOST_USES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as its text tells it; one fold of four is held out from learning."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    model = fit_language_model(docs.where("not held_out"))
    return identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC files and lists what the files hold."""
    archive = new_folder(spark, "warc")
    write_warc(table(spark, folder, "pages"), archive if "://" in archive else f"file://{archive}")
    records = read_warc(spark, archive if "://" in archive else f"file://{archive}")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic; one fold of five is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(labelled_sample(docs.where("not held_out"), labels, most=6_000))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes, and how many of them stand in passages of 400 bytes that repeat anywhere."""
    cut = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), min_bytes=400)
    length = lambda total, span: total + span["end"] - span["start"]
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), length).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "kept_sha256",
    )


def nearest_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every fiftieth vector, as a graph search finds them."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors.where("id % 50 = 0"), vectors, k=5)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: three-word shingles, a similarity of 0.85."""
    return near_duplicate_groups(table(spark, folder, "documents"), words=3, percent=85)


def middle_last_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, and hashes of it and of the text restored from it."""
    out = fill_in_middle(table(spark, folder, "documents"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, and how many of them stand in 13 words that an earlier document has too."""
    cut = remove_repeated_windows(table(spark, folder, "documents"), size=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
