"""Samples that copies can't fill, and a filter that loses no wanted row. All rows are made up for the tests."""

from berthwise.llm.tables import bounded_sample, labelled_sample, maybe_among


def test_copies_count_once_in_samples(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'copy', concat('text ', id)) as text", "id as lang")
    texts = [r.text for r in bounded_sample(docs.select("text"), 500, "text").collect()]
    assert len(texts) == len(set(texts)) == 500
    assert bounded_sample(docs.select("text"), 5000, "text").count() == 2001
    assert bounded_sample(docs.where("false"), 5, "text").count() == 0
    labels = docs.selectExpr("doc_id", "if(doc_id % 2 = 0, null, int(doc_id % 5 = 0)) as toxic")
    rows = labelled_sample(docs, labels, 5000).collect()
    assert len(rows) == len({r.text for r in rows}) == 1001
    assert all(r.doc_id % 2 and r.toxic == (r.doc_id % 5 == 0) for r in rows)


def test_filter_keeps_every_wanted_row(spark):
    rows = spark.range(100_000).selectExpr("if(id = 7, null, id) as id", "'x' as _page")
    wanted = spark.range(0, 100_000, 97)
    kept = maybe_among(rows, wanted, "id", pages=64)
    assert kept.columns == rows.columns
    assert kept.join(wanted, "id").count() == wanted.count() <= kept.count() < 2 * wanted.count()
    assert maybe_among(rows, wanted.where("false"), "id").count() == 0
