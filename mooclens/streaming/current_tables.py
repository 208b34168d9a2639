"""Streams that keep a stored table current, row by row under its key.

Every micro-batch is merged into a :class:`~mooclens.sources.keyed_tables.KeyedTable` under its batch number, so a
batch that is replayed after a stop counts once. There is no watermark: the state is the table itself, and a row
counts however late it arrives.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mooclens.functions.dates import NEW_COURSE_DAYS, business_day, format_day
from mooclens.operators.pages import scrub_update
from mooclens.operators.sketches import course_sketches
from mooclens.sources.keyed_tables import KeyedTable


def merge_batches(stream: DataFrame, make: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, keys: Sequence[str],
                  part_by: Sequence[str] | None = None, values: Mapping[str, Column] | None = None,
                  before: Callable[[DataFrame, int], None] | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge ``make(batch)``, one row for each key, into the table at ``path``; ``before`` sees each batch first."""
    def write_batch(batch: DataFrame, number: int) -> None:
        if before:
            before(batch, number)
        patch = make(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not KeyedTable.exists(batch.sparkSession, path):
                KeyedTable.create(patch.limit(0), path, keys, part_by=part_by)
            KeyedTable(batch.sparkSession, path).merge(patch, values, number=number)
        finally:
            patch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(write_batch).start()


# -- pages ---------------------------------------------------------------------

def scrub_pages(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Scrub pages as they arrive and keep the last version of each ``_id``; of one batch's, that fetched last."""
    def last_versions(batch: DataFrame) -> DataFrame:
        values = [c for c in batch.columns if c != "_id"]
        order = F.struct("fetched_at", F.xxhash64(*values))
        last = batch.groupBy("_id").agg(F.max_by(F.struct(*values), order).alias("last"))
        return scrub_update(last.select("_id", "last.*")).select(*batch.columns)

    return merge_batches(stream, last_versions, path, checkpoint, ["_id"], available_now=available_now)


# -- growth of new courses -------------------------------------------------------

def new_course_changes(snapshots: DataFrame, field: str = "learnNum") -> DataFrame:
    """``id, name, run, total``: what snapshots add to the one-day growth of every run date for which they are new.

    A counter adds to the run date after its business day and is taken off that of the day after. Sums of such
    changes add up to the growth in any order.
    """
    day, counter = business_day(snapshots), F.col(field).cast("long")
    runs = F.explode(F.array(F.struct(F.date_add(day, 1).alias("run"), counter.alias("change")),
                             F.struct(F.date_add(day, 2).alias("run"), (-counter).alias("change"))))
    rows = snapshots.select("id", "name", F.to_date("publishTime").alias("published"), runs.alias("c"))
    return (rows.where(F.date_add("published", NEW_COURSE_DAYS) >= F.col("c.run"))
                .groupBy("id", "name", F.col("c.run").alias("run")).agg(F.sum("c.change").alias("total")))


def keep_new_course_growth(stream: DataFrame, path: str, checkpoint: str, field: str = "learnNum",
                           available_now: bool = True) -> StreamingQuery:
    """Keep the one-day growth of new courses current for every run date; read it with :func:`new_course_growth`."""
    def note_last_day(batch: DataFrame, number: int) -> None:
        last = batch.agg(F.max(business_day(batch)).alias("day"))
        last.write.mode("overwrite").parquet(os.path.join(path, "days", f"batch={number}"))

    stored, new = F.col("stored.total"), F.col("patch.total")
    total = F.coalesce(stored + new, stored, new)
    return merge_batches(stream, lambda batch: new_course_changes(batch, field), os.path.join(path, "changes"), checkpoint,
                         ["id", "name", "run"], part_by=["run"], values={"total": total}, before=note_last_day, available_now=available_now)


def new_course_growth(spark: SparkSession, path: str) -> DataFrame:
    """``courseId, courseName, recordDate, number`` up to the run date after the latest business day that arrived."""
    latest = spark.read.schema("day date").parquet(os.path.join(path, "days")).agg(F.max("day")).first()[0]
    rows = KeyedTable(spark, os.path.join(path, "changes")).rows()
    return rows.where(F.col("run") <= F.date_add(F.lit(latest), 1)).select(
        F.col("id").alias("courseId"), F.col("name").alias("courseName"), format_day(F.col("run")).alias("recordDate"),
        F.abs("total").alias("number"))


# -- courses seen per day ----------------------------------------------------------

def keep_course_sketches(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep one sketch of the courses seen for each category and business day; a late snapshot joins that of its own day.

    Snapshots are read once, as they arrive. The table at ``path`` answers any range of days through
    :func:`~mooclens.operators.sketches.active_courses_in_ranges`.
    """
    both = F.coalesce(F.hll_union("stored.courses", "patch.courses"), "patch.courses")  # a new day has no stored sketch
    return merge_batches(stream, course_sketches, path, checkpoint, ["mainTag", "day"], part_by=["day"],
                         values={"courses": both}, available_now=available_now)
