"""Each stage does its part on what the one before kept."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, cut_repeated_passages, keep_known_languages, keep_one_of_near_duplicates
from tests.conftest import data_dir


def test_stages(spark, scratch_dir):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        assert i == len(STAGES) - 1 or docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    assert docs.where("n_tokens = 0").count() == docs.where("size(token_ids) = 0").count()


def test_repeated_passages_of_51_words_go(spark):
    # All words are made up for the test.
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = words(51)
    own = [(words(30), words(30)) for _ in range(2)]
    docs = spark.createDataFrame([(i, f"{a} {passage} {b}", 0) for i, (a, b) in enumerate(own)], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r.text for r in cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {i: a + b for i, (a, b) in enumerate(own)}


def test_repeated_rows_and_own_columns_stay_whole(spark, scratch_dir):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("n_chars > 200").limit(60)
    docs = docs.withColumns({c: F.concat(F.lit("own "), "doc_id") for c in ("score", "removed", "n_bytes", "lang_pred", "kept")})
    docs.write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    told = keep_known_languages(spark, docs, folder)
    twice = told.unionByName(told)
    out = cut_repeated_passages(spark, keep_one_of_near_duplicates(spark, twice, folder), folder)
    once = cut_repeated_passages(spark, keep_one_of_near_duplicates(spark, told, folder), folder)
    assert out.columns == docs.columns
    assert sorted(out.collect(), key=str) == sorted(once.collect(), key=str) and once.count() > 30
    assert out.where("score != concat('own ', doc_id) or score != removed or score != n_bytes or score != lang_pred").count() == 0


def test_empty_table(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in STAGES:
        assert stage(spark, docs, folder).count() == 0
