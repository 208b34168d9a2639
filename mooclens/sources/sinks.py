"""Report sinks: where growth reports are appended.

A sink maps a table name such as ``course_analysis.category_per_day_learnNum``
to storage.  ``JdbcSink`` appends over JDBC (the operational report
database); ``TableFolderSink`` keeps each table as a Parquet folder under a
base path (shared storage, or a local folder in tests).  Appending a report
twice stores it twice, as an append-only report table does; jobs that must
not repeat a day keep their own progress records.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ReportSink:
    """Interface: ``append`` a DataFrame to a named table, ``read`` it back."""

    def append(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        raise NotImplementedError

    def has_rows(self, spark: SparkSession, table: str, column: str, value) -> bool:
        """Whether ``table`` exists and holds a row with ``column = value``."""
        df = self.read(spark, table)
        return df is not None and bool(df.where(F.col(column) == F.lit(value)).limit(1).count())


# Column types for report tables created over JDBC: the run date is short text and never null, and a
# VARCHAR (rather than a large-object type) lets the database evaluate equality on it.
REPORT_COLUMN_TYPES = {"recordDate": "VARCHAR(10)"}


class JdbcSink(ReportSink):
    """Append to tables of a JDBC database (``url`` and connection ``properties``)."""

    def __init__(self, url: str, properties: Mapping[str, str] | None = None,
                 column_types: Mapping[str, str] | None = None):
        self.url = url
        self.properties = dict(properties or {})
        self.column_types = dict(REPORT_COLUMN_TYPES if column_types is None else column_types)

    def append(self, df: DataFrame, table: str) -> None:
        writer = df.write.mode("append")
        types = ", ".join(f"{c} {t}" for c, t in self.column_types.items() if c in df.columns)
        if types:
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(self.url, table, properties=self.properties)

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        try:
            return spark.read.jdbc(self.url, table, properties=self.properties)
        except Exception as exc:  # a table that was never written
            if "does not exist" in str(exc) or "not found" in str(exc).lower():
                return None
            raise


class TableFolderSink(ReportSink):
    """Each table is a Parquet folder ``{base}/{table}`` with a part for each run that appended to it."""

    def __init__(self, base: str, run: str | None = None):
        self.base, self.run = base, run or f"r{uuid.uuid4().hex}"

    def path(self, table: str) -> str:
        return os.path.join(self.base, table)

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(os.path.join(self.path(table), f"run={self.run}"))

    def read_run(self, spark: SparkSession, table: str) -> DataFrame:
        """Only the rows that this run appended."""
        return spark.read.parquet(os.path.join(self.path(table), f"run={self.run}"))

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        try:
            return spark.read.option("mergeSchema", True).parquet(self.path(table)).drop("run")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise


def append_if_rows(df: DataFrame, sink: ReportSink, table: str, rows: int | None = None) -> int:
    """Append ``df`` to ``table`` unless it is empty; returns the number of rows written.

    A caller that has counted the rows already gives their number as ``rows``.
    Otherwise the result is persisted (memory, then disk) so the emptiness check
    and the write share one computation; lost blocks are recomputed.
    """
    if rows is not None:
        if rows:
            sink.append(df, table)
        return rows
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = kept.count()
        if n:
            sink.append(kept, table)
        return n
    finally:
        kept.unpersist()
