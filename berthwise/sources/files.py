"""Readers and writers of the model's datasets."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthwise import schemas
from berthwise.operators.ingest import station, swap_coordinates


#: How text is kept whole in CSV files: NULL is an empty field and an empty text ``""``; quotes are doubled,
#: spaces and line breaks stay.
WHOLE_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_positions_csv(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType = schemas.RAW_POSITIONS_CSV
) -> DataFrame:
    """Read position CSVs with a header, binding columns by position.

    With a declared schema the header line is skipped rather than matched, extra
    trailing columns are ignored and a malformed number becomes NULL. As texts may hold
    line breaks, a file is read by one task.
    """
    reader = spark.read.schema(schema).options(header=True, mode="PERMISSIVE", enforceSchema=True, multiLine=True, **WHOLE_TEXT)
    # What an empty field is read as. It has to differ from an empty text, and no text should equal it.
    reader = reader.option("nullValue", "\0NULL\0")
    return reader.option("recursiveFileLookup", True).csv(path)


def read_position_feeds(spark: SparkSession, folder: str, longitude_first: Collection[str] = ()) -> DataFrame:
    """Read the CSV files of all receiving stations, stored as ``<folder>/<station>/.../<name>.csv``.

    Stations named in ``longitude_first`` send the longitude in the column ``lat`` and the
    latitude in ``lon``; only theirs are exchanged. ``source_file`` is the file's path from
    the station on.
    """
    inside = f"{urlsplit(folder).path.rstrip('/')}/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    rows = read_positions_csv(spark, folder).select("*", F.substring(path, F.locate(inside, path) + len(inside), F.length(path)).alias("source_file"))
    return swap_coordinates(rows, "lat", "lon", where=station().isin(*longitude_first)) if longitude_first else rows


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; with a schema, only those columns are read."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{base_dir.rstrip('/')}/{name}.parquet", schema)


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a result written by :func:`write_csv`; infer types only when no schema is given.

    Empty fields read back as NULL; times are read as UTC. Text keeps its spaces
    and line breaks.
    """
    reader = spark.read.options(header=True, timeZone="UTC", multiLine=True, **WHOLE_TEXT)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_parquet(
    df: DataFrame,
    path: str,
    skip_if_empty: bool = False,
    partition_by: Iterable[str] | None = None,
) -> bool:
    """Replace the table at ``path``. Returns False (writing nothing) when
    ``skip_if_empty`` is set and ``df`` has no rows, leaving an older table as it was."""
    if skip_if_empty and df.isEmpty():
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] | None = None) -> None:
    """Replace a header-first CSV export (a directory of part files).

    With ``order_by`` the rows are range-partitioned and sorted, so the part files
    read in name order give the rows in that order. NULL is written as an empty
    field, times in UTC.
    """
    out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .options(**WHOLE_TEXT)
        .csv(path)
    )


def dimension_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A small literal table (ports, routes, zones) with a declared schema."""
    return spark.createDataFrame(list(rows), schema)
