"""Structured Streaming jobs over course snapshots.

Snapshots arrive in crawl order, but some rows arrive days after later
ones.  Aggregations keep their state by business-day window over the
shifted crawl time, with a watermark ``LATE_DELAY`` behind the newest row:
rows up to that late are counted, and windows older than the watermark
leave the state store, so state stays bounded by the delay.

Sinks that upsert write each micro-batch to its own folder
``{target}/batch={id}`` (a replayed batch overwrites its folder, never adds
to it); the current table is the latest version of each key across
batches (:func:`read_latest`).  De-duplicated rows are appended in the same
way, compared with what is stored (:func:`append_new_rows`).  All state lives in the checkpoint folder given to
each job, so a stopped job resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mooclens.functions.dates import BUSINESS_DAY_SHIFT_HOURS, utc_day, utc_instant

# How late a row may arrive (after newer rows) and still be counted.
LATE_DELAY = "6 days"


def stream_path(path: str) -> str:
    """A streamable path: folders stream as they are; a single local file becomes a one-file glob."""
    if os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``path`` as a stream, in arrival order."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(path))


def _business_window(stream: DataFrame, ts_col: str, delay: str) -> DataFrame:
    """The stream with ``_bt``, the shifted crawl time as an event time, and a watermark on it."""
    shifted = utc_instant(stream, ts_col, BUSINESS_DAY_SHIFT_HOURS)
    return stream.withColumn("_bt", shifted).withWatermark("_bt", delay)


def category_day_totals(stream: DataFrame, field: str = "learnNum", delay: str = LATE_DELAY,
                        ts_col: str = "recordDate") -> DataFrame:
    """Running ``mainTag, day, total`` per category and business day."""
    s = _business_window(stream, ts_col, delay)
    return (s.groupBy("mainTag", F.window("_bt", "1 day").alias("w"))
              .agg(F.sum(F.col(field).cast("long")).alias("total"))
              .select("mainTag", utc_day(F.col("w.start")).alias("day"), "total"))


def course_day_totals(stream: DataFrame, delay: str = LATE_DELAY, ts_col: str = "recordDate") -> DataFrame:
    """Running ``id, day, n_snapshots, max_learnNum`` per course and business day."""
    s = _business_window(stream, ts_col, delay)
    return (s.groupBy("id", F.window("_bt", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_snapshots"), F.max("learnNum").alias("max_learnNum"))
              .select("id", utc_day(F.col("w.start")).alias("day"), "n_snapshots", "max_learnNum"))


# -- sinks ---------------------------------------------------------------------

def upsert_by_batch(updates: DataFrame, target: str, checkpoint: str, output_mode: str = "update",
                    available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's rows to ``{target}/batch={id}``, overwriting that folder on replay."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))

    writer = updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(write_batch).start()


def append_new_rows(rows: DataFrame, target: str, checkpoint: str, ts_col: str = "recordDate",
                    available_now: bool = True) -> StreamingQuery:
    """Append each full row the first time it arrives; later copies are dropped, however late they come.

    The table itself is the memory of what has arrived.  It is partitioned by the day of ``ts_col``, so a
    micro-batch is compared only with stored rows of its own days.  Read it with :func:`read_appended`.
    """
    day = F.coalesce(F.to_date(ts_col).cast("string"), F.lit("none"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct()
        if batch_id:
            days = [r[0] for r in batch.select(day).distinct().collect()]
            stored = _appended(batch.sparkSession, target, batch.schema)
            # a replayed batch must not be compared with what it wrote before it was stopped
            new = batch.subtract(stored.where((F.col("batch") < batch_id) & F.col("crawl_day").isin(days)).select(*batch.columns))
        new.withColumn("crawl_day", day).write.mode("overwrite").partitionBy("crawl_day").parquet(os.path.join(target, f"batch={batch_id}"))

    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(write_batch).start()


def _appended(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField("batch", LongType()), StructField("crawl_day", StringType())])).parquet(target)


def read_appended(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows, of the given ``schema``, that :func:`append_new_rows` has written."""
    return _appended(spark, target, schema).select(*schema.names)


def read_latest(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current table of an upsert sink: each key's row from its latest batch."""
    versions = spark.read.parquet(target)
    values = [c for c in versions.columns if c not in keys and c != "batch"]
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    return versions.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
