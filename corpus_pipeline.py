"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes the documents that its predecessor kept. All but the last return
documents with the columns they came with, whatever their names. Of rows with the
same id one stays. Null texts have no language, so the first stage drops them; an empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise.llm.bpe import with_token_ids
from berthwise.llm.language_id import fit_language_model, identify_languages
from berthwise.llm.mixing import mixing_rates, quality_domains
from berthwise.llm.near_duplicates import near_duplicate_groups
from berthwise.llm.queries import MOST_USES, QUALITY_TARGETS, table, word_vocabulary
from berthwise.llm.suffix_dedup import remove_repeats
from berthwise.llm.tables import stored

#: Repeated passages of over 50 words go: 98 of 100 stretches of 51 words are at least as long as this.
PASSAGE_BYTES = 256


def carried(docs: DataFrame) -> DataFrame:
    """Documents with all their columns in one, where no result of an operator can take a column's name."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    if docs.isEmpty():
        return docs
    model = fit_language_model(docs)
    return identify_languages(carried(docs), model).where("not rejected").select("document.*")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Ids are counted first, so that only the texts of repeated ones are moved."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return one_row_per_id(docs.join(dropped, "doc_id", "left_anti").select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that repeat across documents; drops documents of which nothing is left."""
    cut = remove_repeats(carried(docs), min_bytes=PASSAGE_BYTES).where("n_bytes = 0 or octet_length(text) > 0")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[changed[c].alias(c) if c in changed else F.col("document")[c].alias(c) for c in docs.columns])


def mix_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents so that good and poor text have their target shares of the words that stay.

    None is repeated: a document's chance to stay is its rate relative to the highest
    one, drawn by a hash of its id.
    """
    rates = mixing_rates(docs, quality_domains(table(spark, sf_dir, "labels")), QUALITY_TARGETS, MOST_USES)
    highest = rates.agg(F.max("rate")).first()[0] or 1.0
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    dropped = rates.where(draw >= F.col("rate") / highest).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    encoded = with_token_ids(docs.select("doc_id", "lang", "source", "text"), word_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing to target weights", mix_by_quality),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
