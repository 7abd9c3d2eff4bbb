"""Dataset audit: readable or not, empty or not, and row count, per dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("rows", T.LongType()),
        T.StructField("empty", T.BooleanType()),
    ]
)


def audit_datasets(spark: SparkSession, datasets: Sequence[tuple[str, str]], fmt: str = "parquet") -> DataFrame:
    """One row per ``(name, location)``; a dataset that cannot be read gives
    ``readable = false`` with NULL counts and does not stop the others.

    Each dataset is counted by a job of its own, as one broken part file would
    fail a common one. Only the counts reach the driver.
    """
    found: list[tuple] = []
    for name, location in datasets:
        try:
            rows = spark.read.format(fmt).load(location).count()
            found.append((name, True, rows, rows == 0))
        except Exception:  # any failure to read a dataset is reported, not raised
            found.append((name, False, None, None))
    return spark.createDataFrame(found, AUDIT_SCHEMA)
