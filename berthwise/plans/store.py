"""Where the model's stored tables live.

Stored tables go under a shared folder the cluster already names: the
session's ``spark.checkpoint.dir`` (the same folder checkpoints use), or an
explicit root passed by the caller. Nothing is written to machine-local
temporary folders.

Every write goes to a new folder, and a log names the folders that are current.
Tables changed together become current with one entry of that log, so a job that
fails half-way changes nothing, a later process goes on from what is stored, and
a DataFrame read earlier stays readable. Folders that are no longer current stay
until a retention rule of the storage removes them. A store has one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from berthwise.sources.files import write_parquet


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
            "all executors can reach."
        )
    return root.rstrip("/")


STORE_DIR_CONF = "berthwise.store.dir"


def default_store_root(spark: SparkSession, inputs_dir: str) -> str:
    """A store folder per input folder, under ``berthwise.store.dir`` when the session sets it,
    else under the shared work folder."""
    digest = hashlib.sha1(inputs_dir.rstrip("/").encode()).hexdigest()[:12]
    base = spark.conf.get(STORE_DIR_CONF, None) or f"{shared_work_dir(spark)}/berthwise-store"
    return f"{base.rstrip('/')}/{digest}"


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A fingerprint of the files under ``paths``: their names, sizes and times, not their contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    r = files.agg(F.count(F.lit(1)).alias("n"), F.sum(each).alias("h")).first()
    return f"{r['n']}:{r['h']}"


LOG_SCHEMA = "version long, model string, tables map<string, array<string>>, built array<string>, batch string"


@dataclass(frozen=True)
class Snapshot:
    """The folders of every current table, and the steps whose results they hold."""

    version: int = 0
    #: What the steps were built from: inputs, parameters and library version.
    model: str = ""
    tables: dict[str, list[str]] = field(default_factory=dict)
    built: frozenset[str] = frozenset()


class TableStore:
    """Named Parquet tables under one root, each in one or more folders.

    With ``as_of``, the name of a batch, the tables are those that were current once it was
    applied. They are there to be read, not changed.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lock = threading.RLock()
        self._changing = False
        self._now = self._latest(as_of)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.path("log"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _latest(self, as_of: str | None) -> Snapshot:
        log = self._log()
        if log is not None and as_of is not None:
            log = log.where(F.col("batch") == as_of)
        last = log.orderBy(F.desc("version")).first() if log is not None else None
        if last is None:
            return Snapshot()
        return Snapshot(last["version"], last["model"], last["tables"], frozenset(last["built"]))

    @contextmanager
    def change(self, batch: str | None = None) -> Iterator[None]:
        """What is written inside becomes current at the end, all at once; after an error, nothing does.

        ``batch`` is recorded as applied with it. Inside another change, only the outer one's is.
        """
        with self.lock:
            if self._changing:
                yield
                return
            before, self._changing = self._now, True
            try:
                yield
                if self._now != before or batch is not None:
                    self._now = replace(self._now, version=before.version + 1)
                    s = self._now
                    entry = json.dumps({"version": s.version, "model": s.model, "tables": s.tables, "built": sorted(s.built), "batch": batch})
                    rows = self.spark.range(0, 1, numPartitions=1).select(F.from_json(F.lit(entry), LOG_SCHEMA).alias("entry"))
                    rows.select("entry.*").write.mode("append").json(self.path("log"))
            except BaseException:
                self._now = before
                raise
            finally:
                self._changing = False

    def applied(self, batch: str) -> bool:
        log = self._log()
        return log is not None and not log.where(F.col("batch") == batch).isEmpty()

    # ----------------------------------------------------------------- steps
    def is_built(self, step: str) -> bool:
        return step in self._now.built

    def mark_built(self, *steps: str) -> None:
        with self.change():
            self._now = replace(self._now, built=self._now.built | set(steps))

    def forget(self, *steps: str) -> None:
        """Marks steps as stale; they are built anew when next needed."""
        with self.change():
            self._now = replace(self._now, built=self._now.built - set(steps))

    def use_model(self, model: str) -> None:
        """Makes all steps stale if they were built from something else than ``model``."""
        if self._now.model != model:
            with self.change():
                self._now = replace(self._now, model=model, built=frozenset())

    # ----------------------------------------------------------------- tables
    def _new_part(self, name: str, df: DataFrame) -> str:
        part = f"{name}/batch={uuid.uuid4().hex}"
        write_parquet(df, self.path(part), partition_by=["day"] if "day" in df.columns else None)
        return part

    def write(self, name: str, df: DataFrame, skip_if_empty: bool = False) -> bool:
        """Replaces what the last ``write`` stored as ``name``; appended rows stay.

        Tables with a column ``day`` get a folder for each day. With ``skip_if_empty``
        an empty result leaves the old table.
        """
        if skip_if_empty and df.isEmpty():
            return False
        with self.change():
            parts = [self._new_part(name, df), *self._now.tables.get(name, [])[1:]]
            self._now = replace(self._now, tables=self._now.tables | {name: parts})
        return True

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Adds rows that later calls of ``write`` keep; returns them as stored."""
        with self.change():
            if not self.exists(name):
                self.write(name, df.limit(0))
            part = self._new_part(name, df)
            self._now = replace(self._now, tables=self._now.tables | {name: [*self._now.tables[name], part]})
        return self.spark.read.schema(df.schema).parquet(self.path(part))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The stored table. Tables by day need their ``schema``, as an empty one has no files to tell it."""
        with self.lock:
            reader = self.spark.read.option("basePath", self.path(name))
            reader = reader.schema(schema) if schema else reader
            return reader.parquet(*[self.path(part) for part in self._now.tables[name]]).drop("batch")

    def exists(self, name: str) -> bool:
        return name in self._now.tables
