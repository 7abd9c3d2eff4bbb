"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``a`` and ``b`` link rows as ``id`` and ``root``, the smallest id each linked id reaches.

    Each round ties every id's larger neighbours, then its smaller ones, to its
    smallest neighbour, until all ids of a component hang on one. A popular id's links
    are joined, not gathered. Ids without links are not in the result.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        ends = F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        stars = larger.join(lowest, "a").select(ends.alias("link")).select("link.*").where("a <> b").distinct()
        stars = stored(stars, "stars")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
