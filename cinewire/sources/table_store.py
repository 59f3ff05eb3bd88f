"""Declared tables that many jobs share, each with one current version.

A table is a set of folders, its parts: rows are dealt out by a hash of their
key and, where the declaration names a time column, by its month.  Every change
writes new folders for the parts it touches and then one log entry that names all
parts of the new version.  So readers see a change whole or not at all, a small
merge leaves the other parts alone, and earlier versions stay readable.

A table takes one writer at a time: of two that started from the same version,
the later finds its log entry taken and fails without harm.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.operators.warehouse import TypedTable, instant
from cinewire.session import new_run_id, table_root

LOG = "bucket int, month string, path string, buckets int, last_id long"
NO_MONTH = "none"
BUCKET_ROWS = 2_000_000
PART = re.compile(r"_bucket=(\d+)/_month=([^/]+)$")


@dataclass(frozen=True)
class Part:
    """One folder of a table's version."""

    bucket: int
    month: str
    path: str | None


@dataclass(frozen=True)
class Version:
    """What the newest log entry says; number 0 is a table never written."""

    number: int
    parts: tuple[Part, ...]
    buckets: int
    last_id: int  # the largest id ever given, so none is used twice


class TableStore:
    """The declared tables under ``root`` (by default the session's shared one)."""

    def __init__(self, spark: SparkSession, root: str | None = None, buckets: int | None = None):
        """``buckets`` is how many parts large tables are dealt into when they are
        filled; by default one per two million rows.  A table that has grown is dealt
        out anew by :meth:`replace` with its own rows."""
        self.spark = spark
        self.root = root or table_root(spark, "tables")
        self.buckets = buckets

    def version(self, table: TypedTable) -> Version:
        """The current version of ``table``."""
        log = f"{self.root}/{table.name}/log"
        try:
            files = self.spark.read.schema(LOG).parquet(log).inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            files = []
        if not files:
            return Version(0, (), 1, 0)
        entry = max(path.rsplit("/", 1)[0] for path in files)
        rows = self.spark.read.schema(LOG).parquet(entry).collect()  # one per part
        parts = tuple(Part(r.bucket, r.month, r.path) for r in rows if r.path)
        return Version(int(entry.rsplit("=", 1)[1]), parts, rows[0].buckets, rows[0].last_id)

    def read(self, table: TypedTable) -> DataFrame:
        """All rows of the current version; none if the table was never written."""
        return self._read(table, self.version(table).parts)

    def _read(self, table: TypedTable, parts: Iterable[Part]) -> DataFrame:
        paths = [part.path for part in parts]
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _bucket(self, table: TypedTable, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*table.keys), F.lit(buckets)).cast("int") if buckets > 1 else F.lit(0)

    def _new_buckets(self, table: TypedTable, rows: DataFrame) -> int:
        if not table.large:
            return 1
        return self.buckets or rows.count() // BUCKET_ROWS + 1

    def _write(self, table: TypedTable, rows: DataFrame, before: Version, kept: Iterable[Part]) -> None:
        """Write ``rows`` as new parts and commit them with the ``kept`` ones."""
        path = f"{self.root}/{table.name}/data/{new_run_id()}"
        month = F.coalesce(F.date_format(table.month_of, "yyyy-MM"), F.lit(NO_MONTH)) if table.month_of else F.lit(NO_MONTH)
        placed = rows.select(*table.columns).withColumns({"_bucket": self._bucket(table, before.buckets), "_month": month})
        # Gathers the rows of a bucket into few files, and splits those of a large one.
        placed.hint("rebalance", "_bucket").write.partitionBy("_bucket", "_month").parquet(path)
        written = self.spark.read.schema(table.schema).parquet(path)
        folders = {file.rsplit("/", 1)[0] for file in written.inputFiles()}
        parts = [PART.search(folder) for folder in sorted(folders)]
        new = [Part(int(part[1]), part[2], f"{path}/{part[0]}") for part in parts if part]
        last_id = written.agg(F.max("id")).first()[0] if "id" in table.columns else None
        self._commit(table, before, (*kept, *new), max(before.last_id, last_id or 0))

    def _commit(self, table: TypedTable, before: Version, parts: tuple[Part, ...], last_id: int) -> None:
        listed = parts or (Part(0, NO_MONTH, None),)  # an entry without a path keeps the counters of an empty table
        rows = pa.table({
            "bucket": pa.array([p.bucket for p in listed], pa.int32()), "month": [p.month for p in listed],
            "path": pa.array([p.path for p in listed], pa.string()),
            "buckets": pa.array([before.buckets] * len(listed), pa.int32()), "last_id": [last_id] * len(listed)})
        entry = f"{self.root}/{table.name}/log/version={before.number + 1:010d}"
        self.spark.createDataFrame(rows).coalesce(1).write.mode("error").parquet(entry)

    def create(self, table: TypedTable) -> None:
        """Declare ``table`` without rows if it is absent."""
        before = self.version(table)
        if not before.number:
            self._commit(table, before, (), 0)

    def replace(self, table: TypedTable, rows: DataFrame) -> None:
        """Make ``rows`` (in the declared columns) the whole table."""
        before = replace(self.version(table), buckets=self._new_buckets(table, rows))
        self._write(table, rows, before, ())

    def merge(self, table: TypedTable, batch: DataFrame,
              merged: Callable[[DataFrame, DataFrame, int], DataFrame]) -> None:
        """Change the buckets that hold keys of ``batch``; the others stay as they are.

        ``merged(stored, batch, last_id)`` gives the new rows of these buckets.
        ``batch`` is read several times: write or checkpoint it before.
        """
        before = self.version(table)
        if not before.parts:
            before = replace(before, buckets=self._new_buckets(table, batch))
        touched = {r[0] for r in batch.select(self._bucket(table, before.buckets)).distinct().collect()}
        stored = self._read(table, [p for p in before.parts if p.bucket in touched])
        kept = [p for p in before.parts if p.bucket not in touched]
        self._write(table, merged(stored, batch, before.last_id), before, kept)

    def expire(self, table: TypedTable, before_time: datetime) -> int:
        """Drop rows whose ``month_of`` time lies before ``before_time``; returns how many.

        Whole months are left out as folders; only the month of ``before_time`` is
        rewritten.  Rows without a time stay.
        """
        before = self.version(table)
        limit = self.spark.range(1).select(F.date_format(instant(before_time), "yyyy-MM")).first()[0]
        gone = [p for p in before.parts if p.month < limit and p.month != NO_MONTH]
        cut = [p for p in before.parts if p.month == limit]
        old = F.coalesce(F.col(table.month_of) < instant(before_time), F.lit(False))
        in_cut = self._read(table, cut)
        deleted = self._read(table, gone).count() + (in_cut.filter(old).count() if cut else 0)
        if deleted:
            self._write(table, in_cut.filter(~old), before, [p for p in before.parts if p not in gone and p not in cut])
        return deleted
