"""Streaming jobs over the table files of a folder, run until everything available has arrived.

Each job reads its table as a stream, keeps its state and output under a
job folder in the session's checkpoint root, and returns the final table
(a batch read of its sink) once the stream has caught up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mooclens.operators import sketches
from mooclens.sources.keyed_tables import KeyedTable
from mooclens.sources.tables import table_path
from mooclens.storage import source_dir
from mooclens.streaming import current_tables as ct
from mooclens.streaming import snapshots as st


def _paths(spark: SparkSession, job: str, base: str) -> tuple[str, str]:
    """Table and checkpoint of a job over a folder: the same on each run, so that a later one resumes."""
    root = source_dir(spark, job, base)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def _source(spark: SparkSession, base: str, name: str) -> DataFrame:
    path = table_path(base, name)
    return st.read_stream(spark, path, spark.read.parquet(path).schema)


def streaming_category_day_totals_query(spark: SparkSession, base: str) -> DataFrame:
    """Running category totals per business day, streamed from the snapshot table."""
    target, checkpoint = _paths(spark, "streaming_category_day_totals", base)
    totals = st.category_day_totals(_source(spark, base, "course_snapshots"))
    st.upsert_by_batch(totals, target, checkpoint).awaitTermination()
    return st.read_latest(spark, target, ["mainTag", "day"])


STREAMING_COURSE_DAY_TOTALS_SQL = """
SELECT id, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS day, count(*) AS n_snapshots,
       max(learnNum) AS max_learnNum
FROM course_snapshots GROUP BY 1, 2
"""


def streaming_course_day_totals_query(spark: SparkSession, base: str) -> DataFrame:
    """Running snapshot counts and highest learner count per course and business day."""
    target, checkpoint = _paths(spark, "streaming_course_day_totals", base)
    totals = st.course_day_totals(_source(spark, base, "course_snapshots"))
    st.upsert_by_batch(totals, target, checkpoint).awaitTermination()
    return st.read_latest(spark, target, ["id", "day"])


def streaming_snapshot_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots without repeated rows, de-duplicated as they stream in."""
    target, checkpoint = _paths(spark, "streaming_snapshot_dedup", base)
    rows = _source(spark, base, "course_snapshots")
    st.append_new_rows(rows, target, checkpoint).awaitTermination()
    return st.read_appended(spark, target, rows.schema)


def streaming_page_scrub_upsert_query(spark: SparkSession, base: str) -> DataFrame:
    """Pages scrubbed as they arrive and upserted by document id."""
    target, checkpoint = _paths(spark, "streaming_page_scrub_upsert", base)
    ct.scrub_pages(_source(spark, base, "course_pages"), target, checkpoint).awaitTermination()
    return KeyedTable(spark, target).rows().select("_id", "url", "title", "html", "course_id", "fetched_at", "hasChange")


STREAMING_NEW_COURSE_GROWTH_SQL = """
WITH s AS (SELECT id, name, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, CAST(publishTime AS DATE) + 60 AS new_until,
                  learnNum AS v FROM course_snapshots),
c AS (SELECT id, name, new_until, dt + 1 AS run, v FROM s UNION ALL SELECT id, name, new_until, dt + 2, -v FROM s)
SELECT id AS courseId, name AS courseName, strftime(run, '%Y-%m-%d') AS recordDate, CAST(abs(sum(v)) AS BIGINT) AS number
FROM c WHERE new_until >= run AND run <= (SELECT max(dt) + 1 FROM s) GROUP BY id, name, run
"""


def streaming_new_course_growth_query(spark: SparkSession, base: str) -> DataFrame:
    """One-day growth of new courses for every run date, kept current over the snapshot stream."""
    target, checkpoint = _paths(spark, "streaming_new_course_growth", base)
    ct.keep_new_course_growth(_source(spark, base, "course_snapshots"), target, checkpoint).awaitTermination()
    return ct.new_course_growth(spark, target)


def active_courses_in_day_ranges_query(spark: SparkSession, base: str) -> DataFrame:
    """Distinct courses per category in the 7 and 31 days up to each day, from stored daily sketches.

    New snapshots are added to the sketches first; those counted in an earlier run are not read again.
    """
    target, checkpoint = _paths(spark, "active_courses_in_day_ranges", base)
    ct.keep_course_sketches(_source(spark, base, "course_snapshots"), target, checkpoint).awaitTermination()
    return sketches.active_courses_in_ranges(KeyedTable(spark, target).rows())
