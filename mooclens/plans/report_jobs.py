"""The report runs: nightly one-day growth, full-history backfill, and a restartable day-by-day backfill.

Each run computes all of its slices in few passes over the snapshot table
(one aggregation per entity family, one self-join for all course
periods), then appends each (entity, period) slice to its report table,
skipping empty slices.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mooclens.functions.dates import business_day, check_period, format_day, to_date
from mooclens.operators import growth
from mooclens.plans.growth_reports import FIELD, RUN_DATE, report_tables, snapshots_table
from mooclens.sources.sinks import ReportSink, TableFolderSink, append_if_rows
from mooclens.storage import source_dir

REPORT_PERIODS = (1, 7, 31)
ENTITIES = ("category", "course", "course_new")


def period_label(t: Column) -> Column:
    return F.when(t == 1, "day").when(t == 7, "week").otherwise("month")


# -- nightly run ---------------------------------------------------------------

def daily_report_rows(df: DataFrame, run_date, field: str = FIELD, periods=REPORT_PERIODS,
                      as_of=None) -> DataFrame:
    """All nine one-day slices: ``entity, period, courseId, name, recordDate, number``.

    Two aggregations cover everything: one per category, one per course that
    computes the all-rows and the new-rows numbers side by side.
    """
    run = to_date(run_date)
    as_of = to_date(as_of) if as_of is not None else run
    cat = (growth.growth_on_day_periods(df, ["mainTag"], field, run, periods)
           .select(F.lit("category").alias("entity"), period_label(F.col("T")).alias("period"),
                   F.lit(None).cast("long").alias("courseId"), F.col("mainTag").alias("name"),
                   format_day(F.lit(run)).alias("recordDate"), "number"))
    course = (growth.growth_on_day_periods(df, ["id", "name"], field, run, periods, new_as_of=as_of)
              .select(F.when(F.col("new_only"), "course_new").otherwise("course").alias("entity"),
                      period_label(F.col("T")).alias("period"), F.col("id").alias("courseId"), "name",
                      format_day(F.lit(run)).alias("recordDate"), "number"))
    return cat.unionByName(course)


def _slice_columns(entity: str) -> list[Column]:
    if entity == "category":
        return [F.col("name"), F.col("recordDate"), F.col("number")]
    return [F.col("courseId"), F.col("name").alias("courseName"), F.col("recordDate"), F.col("number")]


def _period_days(period: str) -> int:
    return {"day": 1, "week": 7, "month": 31}[period]


def write_slices(rows: DataFrame, sink: ReportSink, field: str, history: bool = False) -> dict[str, int]:
    """Append each (entity, period) slice of ``rows`` to its table; empty slices write nothing.

    The rows are computed once and kept for all slices, whose sizes come from one count.
    """
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    written = {}
    try:
        sizes = {(r["entity"], r["period"]): r["n"] for r in kept.groupBy("entity", "period").agg(F.count("*").alias("n")).collect()}
        for entity in ENTITIES:
            for period in ("day", "week", "month"):
                cols = _slice_columns(entity)
                if history:
                    cols += [F.col("record_datetime"), F.col("total_num")]
                part = kept.where((F.col("entity") == entity) & (F.col("period") == period)).select(*cols)
                table = growth.period_table(entity, _period_days(period), field)
                written[table] = append_if_rows(part, sink, table, sizes.get((entity, period), 0))
    finally:
        kept.unpersist()
    return written


def run_daily_report(spark: SparkSession, snapshots: DataFrame, sink: ReportSink, run_date,
                     field: str = FIELD) -> dict[str, int]:
    """The nightly job for ``run_date``: compute the nine slices and append them.

    Running the same date twice appends its rows twice.
    """
    return write_slices(daily_report_rows(snapshots, run_date, field), sink, field)


_SNAPSHOT_DAYS_SQL = """
s AS (SELECT id, name, mainTag, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, learnNum AS v, learnNum,
             CAST(publishTime AS DATE) + 60 >= DATE '2017-06-01' AS is_new FROM course_snapshots),
p AS (SELECT * FROM (VALUES (1, 'day'), (7, 'week'), (31, 'month')) p(t, period))"""

DAILY_GROWTH_REPORT_RUN_SQL = f"""
WITH {_SNAPSHOT_DAYS_SQL},
x AS (SELECT s.*, p.* FROM s JOIN p ON s.dt = DATE '2017-05-31' OR s.dt = DATE '2017-05-31' - p.t)
SELECT 'category' AS entity, period, CAST(NULL AS BIGINT) AS courseId, mainTag AS name,
       '2017-06-01' AS recordDate,
       CAST(abs(sum(CASE WHEN dt = DATE '2017-05-31' THEN v ELSE -v END)) AS BIGINT) AS number
FROM x GROUP BY period, mainTag
UNION ALL
SELECT 'course', period, id, name, '2017-06-01',
       CAST(abs(sum(CASE WHEN dt = DATE '2017-05-31' THEN v ELSE -v END)) AS BIGINT)
FROM x GROUP BY period, id, name
UNION ALL
SELECT 'course_new', period, id, name, '2017-06-01',
       CAST(abs(sum(CASE WHEN dt = DATE '2017-05-31' THEN v ELSE -v END)) AS BIGINT)
FROM x WHERE is_new GROUP BY period, id, name
"""


def written_slices(spark: SparkSession, sink: TableFolderSink, tables: Iterable[str], field: str = FIELD,
                   history: bool = False) -> DataFrame:
    """The rows that a run appended to report tables as ``entity, period, courseId, name, recordDate, number`` (and the history columns)."""
    labels = {growth.period_table(e, _period_days(p), field): (e, p) for e in ENTITIES for p in ("day", "week", "month")}
    columns = ["recordDate", "number", *(("record_datetime", "total_num") if history else ())]
    slices = []
    for table in tables:
        entity, period = labels[table]
        rows = sink.read_run(spark, table)
        who = ([F.lit(None).cast("long").alias("courseId"), F.col("name")] if entity == "category"
               else [F.col("courseId"), F.col("courseName").alias("name")])
        slices.append(rows.select(F.lit(entity).alias("entity"), F.lit(period).alias("period"), *who, *columns))
    return reduce(DataFrame.unionByName, slices)


def daily_growth_report_run_query(spark: SparkSession, base: str) -> DataFrame:
    """The nightly run for the run date: append its slices to their report tables and return the appended rows."""
    sink, snaps = report_tables(spark, base), snapshots_table(spark, base)
    written = run_daily_report(spark, snaps, sink, RUN_DATE, FIELD)
    tables = [table for table, n in written.items() if n]
    return written_slices(spark, sink, tables) if tables else daily_report_rows(snaps, RUN_DATE, FIELD)


def replace_daily_report(spark: SparkSession, snapshots: DataFrame, folder: str, run_date,
                         field: str = FIELD) -> DataFrame:
    """The nightly run as a safe rerun: each slice takes the place of the run date's rows in its table.

    Tables are folders ``{folder}/{table}`` with one part ``recordDate=...`` for each run date, which is written
    whole, also when it is empty.  Running a date again, or after a stop, leaves its rows once and other dates
    as they are.  Nothing is written if the stored rows are right already, so results read earlier stay readable.
    Returns the rows then stored for the run date.
    """
    day = format_day_str(to_date(run_date))
    slices = [(e, p, os.path.join(folder, growth.period_table(e, _period_days(p), field), f"recordDate={day}"))
              for e in ENTITIES for p in ("day", "week", "month")]

    def stored() -> DataFrame:
        return reduce(DataFrame.unionByName, (
            spark.read.schema("courseId long, name string, number long").parquet(path).select(
                F.lit(entity).alias("entity"), F.lit(period).alias("period"), "courseId", "name", F.lit(day).alias("recordDate"), "number")
            for entity, period, path in slices))

    rows = daily_report_rows(snapshots, run_date, field).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        try:
            before = stored()
            same = rows.exceptAll(before).isEmpty() and before.exceptAll(rows).isEmpty()
        except AnalysisException as error:  # not every slice has been written
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            same = False
        for entity, period, path in [] if same else slices:
            part = rows.where((F.col("entity") == entity) & (F.col("period") == period)).select("courseId", "name", "number")
            part.write.mode("overwrite").parquet(path)
    finally:
        rows.unpersist()
    return stored()


def growth_report_idempotent_rerun_query(spark: SparkSession, base: str) -> DataFrame:
    """The nightly run for the run date, which replaces what an earlier run of that date stored."""
    folder = source_dir(spark, "replaced-nightly-report", base)
    return replace_daily_report(spark, snapshots_table(spark, base), folder, RUN_DATE, FIELD)


# -- full-history backfill -----------------------------------------------------

def history_report_rows(df: DataFrame, field: str = FIELD, periods=REPORT_PERIODS, as_of=None) -> DataFrame:
    """All history slices: ``entity, period, courseId, name, recordDate, number, record_datetime, total_num``.

    Categories come from one window pass over the daily totals; both course
    entities come from one self-join, each pair emitted for ``course`` and,
    when both rows are new, for ``course_new`` too.
    """
    as_of = to_date(as_of) if as_of is not None else dt.date.today()
    cat = (growth.category_growth_history_periods(df, field, periods)
           .select(F.lit("category").alias("entity"), period_label(F.col("T")).alias("period"),
                   F.lit(None).cast("long").alias("courseId"), "name", "recordDate", "number",
                   "record_datetime", "total_num"))
    pairs = growth.course_growth_pairs(df, field, periods, as_of=as_of)
    entity = F.explode(F.when(F.col("both_new"), F.array(F.lit("course"), F.lit("course_new")))
                        .otherwise(F.array(F.lit("course"))))
    course = pairs.select(entity.alias("entity"), period_label(F.col("T")).alias("period"),
                          "courseId", F.col("courseName").alias("name"), "recordDate", "number",
                          "record_datetime", "total_num")
    return cat.unionByName(course)


def run_history_backfill(spark: SparkSession, snapshots: DataFrame, sink: ReportSink, field: str = FIELD,
                         as_of=None) -> dict[str, int]:
    """Compute every history slice and append each to its report table."""
    return write_slices(history_report_rows(snapshots, field, as_of=as_of), sink, field, history=True)


GROWTH_HISTORY_ALL_PERIODS_SQL = f"""
WITH {_SNAPSHOT_DAYS_SQL},
d AS (SELECT mainTag AS name, dt, CAST(sum(v) AS BIGINT) AS total FROM s GROUP BY 1, 2
      HAVING sum(v) IS NOT NULL)
SELECT 'category' AS entity, period, CAST(NULL AS BIGINT) AS courseId, c.name,
       strftime(c.dt, '%Y-%m-%d') AS recordDate, c.total - q.total AS number,
       CAST(c.dt AS TIMESTAMP) + INTERVAL 8 HOUR AS record_datetime, c.total AS total_num
FROM d c CROSS JOIN p JOIN d q ON c.name IS NOT DISTINCT FROM q.name AND c.dt = q.dt + p.t
UNION ALL
SELECT 'course', period, c.id, c.name, strftime(c.dt, '%Y-%m-%d'), abs(c.v - q.v),
       CAST(c.dt AS TIMESTAMP) + INTERVAL 8 HOUR, c.learnNum
FROM s c CROSS JOIN p JOIN s q ON c.id IS NOT DISTINCT FROM q.id AND c.name IS NOT DISTINCT FROM q.name
                              AND c.dt = q.dt + p.t
UNION ALL
SELECT 'course_new', period, c.id, c.name, strftime(c.dt, '%Y-%m-%d'), abs(c.v - q.v),
       CAST(c.dt AS TIMESTAMP) + INTERVAL 8 HOUR, c.learnNum
FROM s c CROSS JOIN p JOIN s q ON c.id IS NOT DISTINCT FROM q.id AND c.name IS NOT DISTINCT FROM q.name
                              AND c.dt = q.dt + p.t
WHERE c.is_new AND q.is_new
"""


def growth_history_all_periods_query(spark: SparkSession, base: str) -> DataFrame:
    """The full-history run: append every slice to its report table and return the appended rows."""
    sink, snaps = report_tables(spark, base), snapshots_table(spark, base)
    written = run_history_backfill(spark, snaps, sink, FIELD, as_of=RUN_DATE)
    tables = [table for table, n in written.items() if n]
    return (written_slices(spark, sink, tables, history=True) if tables
            else history_report_rows(snaps, FIELD, as_of=RUN_DATE))


# -- restartable day-by-day backfill -------------------------------------------

def category_growth_on_days(df: DataFrame, first, last, field: str = FIELD, T: int = 1) -> DataFrame:
    """Category one-day growth for every run date in ``[first, last]`` (``name, recordDate, number``).

    Each (category, business day) total contributes ``+total`` to run date
    ``day + 1`` (as yesterday) and ``-total`` to run date ``day + T + 1`` (as
    the earlier day); summing the contributions per category and run date
    gives every run date's report from one aggregation.
    """
    T = check_period(T)
    first, last = to_date(first), to_date(last)
    # no snapshot outside these days belongs to a business day that the run dates need
    needed = df.where((F.col("recordDate") >= F.lit(dt.datetime.combine(first, dt.time()) - dt.timedelta(days=T + 2)).cast("timestamp_ntz"))
                      & (F.col("recordDate") < F.lit(dt.datetime.combine(last, dt.time())).cast("timestamp_ntz")))
    totals = growth.daily_totals(needed, ["mainTag"], field)
    contrib = F.explode(F.array(
        F.struct(F.date_add("day", 1).alias("run"), F.col("total").alias("v")),
        F.struct(F.date_add("day", T + 1).alias("run"), (-F.col("total")).alias("v")))).alias("c")
    return (totals.select("mainTag", contrib)
                  .where(F.col("c.run").between(F.lit(first), F.lit(last)))
                  .groupBy(F.col("mainTag").alias("name"), F.col("c.run").alias("run"))
                  .agg(F.abs(F.sum("c.v")).alias("number"))
                  .select("name", format_day(F.col("run")).alias("recordDate"), "number"))


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if nothing was ever completely written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def run_restartable_backfill(spark: SparkSession, snapshots: DataFrame, sink: ReportSink, state_dir: str,
                             first, last, field: str = FIELD, T: int = 1,
                             stop_after: int | None = None) -> list[str]:
    """Append category one-day growth for each run date in ``[first, last]``, resumable.

    The rows of all run dates are computed once and written to
    ``{state_dir}/rows`` (reused on restart, which also cuts the lineage).
    After each date is appended, a progress record goes to its ``done`` folder.
    On restart, completed dates are skipped; of a date whose append was cut
    short, only the rows that the table lacks are appended.  The state belongs
    to these arguments: other dates, periods or fields keep their own.
    ``stop_after`` stops after that many dates (for drills).
    Returns the run dates appended in this call.
    """
    table = growth.period_table("category", T, field)
    first, last = to_date(first), to_date(last)
    own = os.path.join(state_dir, f"{field}-{T}-{first}-{last}")
    rows_path, done_path = os.path.join(own, "rows"), os.path.join(own, "done")
    rows = read_written(spark, rows_path)
    if rows is None:
        category_growth_on_days(snapshots, first, last, field, T).write.mode("overwrite").parquet(rows_path)
        rows = spark.read.parquet(rows_path)
    finished = read_written(spark, done_path)
    done = {r[0] for r in finished.collect()} if finished else set()
    dates = [format_day_str(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]
    appended = []
    for day in dates:
        if day in done:
            continue
        pending, stored = rows.where(F.col("recordDate") == day), sink.read(spark, table)
        if stored is not None:
            pending = pending.exceptAll(stored.where(F.col("recordDate") == day).select(*pending.columns))
        if append_if_rows(pending, sink, table):
            appended.append(day)
        spark.createDataFrame([(day,)], "recordDate string").write.mode("append").parquet(done_path)
        if stop_after is not None and len(appended) >= stop_after:
            break
    return appended


def format_day_str(day: dt.date) -> str:
    return day.strftime("%Y-%m-%d")


def history_run_dates(df: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last run date covering the table: the day after its first and last business day."""
    row = df.agg(F.min(business_day(df)).alias("a"), F.max(business_day(df)).alias("b")).first()
    return row["a"] + dt.timedelta(days=1), row["b"] + dt.timedelta(days=1)


GROWTH_BACKFILL_RESTARTABLE_SQL = """
WITH s AS (SELECT mainTag, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, learnNum AS v FROM course_snapshots),
r AS (SELECT CAST(unnest(generate_series(CAST((SELECT min(dt) FROM s) + 1 AS TIMESTAMP),
                                         CAST((SELECT max(dt) FROM s) + 1 AS TIMESTAMP),
                                         INTERVAL 1 DAY)) AS DATE) AS run)
SELECT s.mainTag AS name, strftime(r.run, '%Y-%m-%d') AS recordDate,
       CAST(abs(sum(CASE WHEN s.dt = r.run - 1 THEN v ELSE -v END)) AS BIGINT) AS number
FROM r JOIN s ON s.dt = r.run - 1 OR s.dt = r.run - 2
GROUP BY s.mainTag, r.run
"""


def backfill_open_dates(spark: SparkSession, snapshots: DataFrame, folder: str, first, last, field: str = FIELD, T: int = 1) -> DataFrame:
    """Category one-day growth for each run date in ``[first, last]``, kept in one table and written in one job.

    The table has a part for each run date and a record of complete ones.  Only dates without a record are computed;
    a date whose part was left by a stopped run is written anew, so every date has its rows once.  Returns the
    stored rows of all these dates.
    """
    table = os.path.join(folder, growth.period_table("category", check_period(T), field))
    first, last = to_date(first), to_date(last)
    dates = [format_day_str(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]
    finished = read_written(spark, os.path.join(table, "complete"))
    done = {r[0] for r in finished.collect()} if finished else set()
    if missing := [d for d in dates if d not in done]:
        rows = category_growth_on_days(snapshots, missing[0], missing[-1], field, T).where(F.col("recordDate").isin(missing))
        (rows.repartition("recordDate").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("recordDate").parquet(os.path.join(table, "rows")))
        spark.createDataFrame([(d,) for d in missing], "recordDate string").coalesce(1).write.mode("append").parquet(
            os.path.join(table, "complete"))
    return (spark.read.schema("name string, recordDate string, number long").parquet(os.path.join(table, "rows"))
                 .where(F.col("recordDate").isin(dates)).select("name", "recordDate", "number"))


def growth_backfill_restartable_query(spark: SparkSession, base: str) -> DataFrame:
    """Category one-day growth for every run date the table covers, continued where an earlier run stopped."""
    snaps = snapshots_table(spark, base)
    first, last = history_run_dates(snaps)
    return backfill_open_dates(spark, snaps, source_dir(spark, "growth-backfill", base), first, last)
