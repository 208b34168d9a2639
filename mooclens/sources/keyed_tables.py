"""Stored tables whose rows are updated in place by key.

A table is a Parquet folder in parts by a hash of the key. An update reads and rewrites only the parts that hold
rows it changes, through Spark's dynamic partition overwrite; all other files stay as they are.

The new parts are written beside the table first, and a log says how far each update has come. An update that was
stopped while it replaced parts is therefore finished by the next one, and one that was stopped earlier has changed
nothing. Updates can carry a number, such as that of a stream's micro-batch, and then take effect only once.
One job at a time may update a table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

PART = "key_part"
LOG = "number long, step string, layout string"


class KeyedTable:
    """The table in the folder ``path``, made by :meth:`create`; opening it finishes an update that was stopped."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        log = spark.read.schema(LOG).parquet(os.path.join(path, "log"))
        layout = json.loads(log.where("step = 'created'").first()["layout"])
        self.keys, self.part_by, self.parts = layout["keys"], layout["part_by"], layout["parts"]
        self.schema = StructType.fromJson(layout["schema"])
        last = {r["step"]: r["number"] for r in log.groupBy("step").agg(F.max("number").alias("number")).collect()}
        self.number = last.get("prepared", -1)
        if self.number > last.get("applied", -1):
            self._apply()

    @classmethod
    def create(cls, rows: DataFrame, path: str, keys: Sequence[str], parts: int = 64, part_by: Sequence[str] | None = None) -> KeyedTable:
        """Store ``rows`` as a new table in ``parts`` parts by the hash of ``part_by``, which are some of the keys or all.

        A table that grows by day is best dealt by its day, so that an update touches few parts.
        """
        layout = {"keys": list(keys), "part_by": list(part_by or keys), "parts": parts, "schema": rows.schema.jsonValue()}
        part = part_of(layout["part_by"], parts)
        rows.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(os.path.join(path, "rows"))
        cls._log(rows.sparkSession, path, -1, "created", json.dumps(layout))
        return cls(rows.sparkSession, path)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Whether a table was completely created in ``path``."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "log", "_SUCCESS"))
        return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)

    @staticmethod
    def _log(spark: SparkSession, path: str, number: int, step: str, layout: str | None = None) -> None:
        spark.createDataFrame([(number, step, layout)], LOG).coalesce(1).write.mode("append").parquet(os.path.join(path, "log"))

    def _stored(self, folder: str = "rows") -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(PART, IntegerType())])
        return self.spark.read.schema(schema).parquet(os.path.join(self.path, folder))

    def rows(self) -> DataFrame:
        """The table as it is now."""
        return self._stored().drop(PART)

    def _write(self, rows: DataFrame, folder: str, mode: str) -> None:
        (rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", mode)
             .partitionBy(PART).parquet(os.path.join(self.path, folder)))

    def _apply(self) -> None:
        self._write(self._stored("update"), "rows", "dynamic")
        self._log(self.spark, self.path, self.number, "applied")

    def _replace(self, rows: DataFrame, number: int | None) -> None:
        """Put ``rows``, which hold all rows of their parts, in the place of these parts."""
        self._write(rows, "update", "static")  # takes the place of the last update, which has been applied
        self.number = self.number + 1 if number is None else number
        self._log(self.spark, self.path, self.number, "prepared")
        self._apply()

    def update(self, values: Mapping[str, Column], where: Column) -> None:
        """Give the rows for which ``where`` holds new ``values``, expressions over the table's columns."""
        parts = [r[0] for r in self._stored().where(where).select(PART).distinct().collect()]
        if parts:
            chosen = F.coalesce(where, F.lit(False))
            stored = self._stored().where(F.col(PART).isin(parts)).withColumn("_chosen", chosen)
            self._replace(stored.withColumns({c: F.when(F.col("_chosen"), v).otherwise(F.col(c)) for c, v in values.items()})
                                .drop("_chosen"), None)

    def merge(self, patch: DataFrame, values: Mapping[str, Column] | None = None, insert: bool = True,
              number: int | None = None) -> None:
        """Put the rows of ``patch``, at most one for each key, into the table.

        Stored rows with the key take the patch's other columns, or ``values``, expressions over ``stored.`` and
        ``patch.`` columns; columns that the patch lacks stay. Keys not stored yet are added if ``insert``. Null is
        a key like any other. An update with a ``number`` not above the last one has been made and is left out.
        """
        if number is not None and number <= self.number:
            return
        patch = patch.withColumn(PART, part_of(self.part_by, self.parts))
        parts = [r[0] for r in patch.select(PART).distinct().collect()]
        if not parts:
            return
        new = {c: F.col(f"patch.{c}") for c in patch.columns if c not in (*self.keys, PART)} | dict(values or {})
        stored = self._stored().where(F.col(PART).isin(parts)).withColumn("_stored", F.lit(True)).alias("stored")
        patch = patch.withColumn("_patch", F.lit(True)).alias("patch")
        same = reduce(Column.__and__, (F.col(f"stored.{c}").eqNullSafe(F.col(f"patch.{c}")) for c in (*self.keys, PART)))
        both = stored.join(patch, same, "full" if insert else "left")

        def column(c: str) -> Column:
            if c in (*self.keys, PART):
                return F.when(F.col("_stored"), F.col(f"stored.{c}")).otherwise(F.col(f"patch.{c}")).alias(c)
            return (F.when(F.col("_patch"), new[c]).otherwise(F.col(f"stored.{c}")) if c in new else F.col(f"stored.{c}")).alias(c)

        self._replace(both.select(*(column(c) for c in (*self.schema.names, PART))), number)


def part_of(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
