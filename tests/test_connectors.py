"""Sources and sinks: schema declarations, JDBC round trips, report sinks and restartable runs.

JDBC tests use Spark's bundled Derby in an in-memory database of this JVM.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mooclens.plans import growth_reports as gr
from mooclens.plans import report_jobs as rj
from mooclens.sources import collections as coll
from mooclens.sources.sinks import JdbcSink, ReportSink, TableFolderSink, append_if_rows
from mooclens.storage import checkpoint_root, job_dir

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"
# Derby puts unqualified tables in the schema named after the user, so writers and readers share one user.
WRITE = {"driver": DERBY, "user": "app", "password": "p"}


def derby_url() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def test_declarations():
    st = coll.schema_from_declaration({"a": "str", "b": "int", "c": "datetime", "d": "timestamp",
                                       "e": "array", "f": "other"})
    assert [(f.name, f.dataType) for f in st.fields] == [
        ("a", T.StringType()), ("b", T.IntegerType()), ("c", T.DateType()), ("d", T.TimestampType()),
        ("e", T.ArrayType(T.StringType())), ("f", T.StringType())]
    assert all(f.nullable for f in st.fields)
    for decl in (["html", "title"], "html title"):
        assert coll.schema_from_declaration(decl).simpleString() == "struct<html:string,title:string>"
    assert coll.schema_from_declaration({}) is None and coll.schema_from_declaration("") is None


def test_declared_scan_of_json_collection(spark, scratch_dir):
    # a made-up exported collection with a field missing from one document
    path = os.path.join(scratch_dir, "pages.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"_id": "1", "html": "<p>a</p>", "title": "t", "extra": 5}\n{"_id": "2", "html": "b"}\n')
    df = coll.load_collection(spark, path, "json", "html title", cache=True)
    assert df.columns == ["html", "title"]
    assert sorted(df.collect(), key=lambda r: r.html) == sorted([("<p>a</p>", "t"), ("b", None)])
    df.unpersist()
    inferred = coll.load_collection(spark, path, "json")
    assert set(inferred.columns) == {"_id", "html", "title", "extra"}


@pytest.mark.parametrize("kind", ["jdbc", "folder"])
def test_report_sinks_append_and_skip_empty(spark, scratch_dir, kind):
    sink = JdbcSink(derby_url(), WRITE) if kind == "jdbc" else TableFolderSink(scratch_dir)
    table = "course_analysis.category_per_day_learnNum"
    df = spark.createDataFrame([("math", "2017-04-17", 10)], "name string, recordDate string, number long")
    assert append_if_rows(df.where("false"), sink, table) == 0
    assert sink.read(spark, table) is None
    append_if_rows(df, sink, table)
    append_if_rows(df, sink, table)
    assert sink.read(spark, table).count() == 2
    assert sink.has_rows(spark, table, "recordDate", "2017-04-17")


def test_daily_report_writes_each_slice(spark, small_dir, scratch_dir):
    sink = TableFolderSink(scratch_dir)
    snaps = spark.read.parquet(f"{small_dir}/course_snapshots.parquet")
    written = rj.run_daily_report(spark, snaps, sink, "2017-06-01")
    rows = rj.daily_report_rows(snaps, "2017-06-01")
    for table, n in written.items():
        stored = sink.read(spark, table)
        assert (stored.count() if stored is not None else 0) == n
    assert sum(written.values()) == rows.count()


def test_restartable_backfill_appends_each_day_once(spark, small_dir, scratch_dir):
    sink = TableFolderSink(os.path.join(scratch_dir, "tables"))
    state = os.path.join(scratch_dir, "state")
    snaps = spark.read.parquet(f"{small_dir}/course_snapshots.parquet")
    first, last = dt.date(2017, 5, 1), dt.date(2017, 5, 8)
    done = rj.run_restartable_backfill(spark, snaps, sink, state, first, last, stop_after=3)
    assert done == ["2017-05-01", "2017-05-02", "2017-05-03"]
    # a stop in the middle of an append: some rows of the day are in the table, and the day is not recorded
    rows = rj.category_growth_on_days(snaps, first, last)
    table = "course_analysis.category_per_day_learnNum"
    assert append_if_rows(rows.where(F.col("recordDate") == "2017-05-04").orderBy("name").limit(2), sink, table) == 2
    rest = rj.run_restartable_backfill(spark, snaps, sink, state, first, last)
    assert rest == ["2017-05-04", "2017-05-05", "2017-05-06", "2017-05-07", "2017-05-08"]
    stored = sink.read(spark, table)
    expected = rj.category_growth_on_days(snaps, first, last)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_quarantine_split(spark, odd_dir, scratch_dir):
    snaps = spark.read.parquet(f"{odd_dir}/course_snapshots.parquet")
    path = os.path.join(scratch_dir, "split")
    gr.write_quarantine_split(snaps, path)
    split = spark.read.parquet(path)
    assert split.count() == snaps.count()
    clean = split.where(F.col("status") == "clean")
    assert clean.where(F.col("learnNum").isNull() | F.col("publishTime").isNull()).count() == 0
    assert clean.count() == snaps.where(F.col("learnNum").isNotNull() & F.col("publishTime").isNotNull()).count()


def test_topic_table_round_trips_through_json_lines(spark, scratch_dir):
    topics = spark.createDataFrame([(0, 1, "数据", 0.5), (0, 2, "null", 0.25)],
                                   "topic int, rank int, term string, weight double")
    path = os.path.join(scratch_dir, "LDA_1.txt")
    coll.write_json_lines(topics, path)
    back = spark.read.schema("topic int, rank int, term string, weight double").json(path)
    assert sorted(back.collect()) == sorted(topics.collect())
    coll.overwrite_collection(topics, os.path.join(scratch_dir, "topics"))
    coll.overwrite_collection(topics.limit(1), os.path.join(scratch_dir, "topics"))
    assert spark.read.json(os.path.join(scratch_dir, "topics")).count() == 1


def test_job_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert job_dir(spark, "x", "run1").startswith(root)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_runs_append_to_the_same_table(spark, odd_dir):
    first, second = gr.category_growth_on_day_query(spark, odd_dir), gr.category_growth_on_day_query(spark, odd_dir)
    history = gr.category_growth_history_query(spark, odd_dir)
    table = gr.report_tables(spark, odd_dir).read(spark, "course_analysis.category_per_day_learnNum")
    assert rows_of(first) == rows_of(second)
    stored = rows_of(table.select("name", "recordDate", "number"))
    for report in (first, second, history):
        for row in rows_of(report.select("name", "recordDate", "number")):
            stored.remove(row)


def test_backfill_keeps_each_date_once_and_continues(spark, small_dir, scratch_dir, monkeypatch):
    snaps = spark.read.parquet(f"{small_dir}/course_snapshots.parquet")
    first, last = dt.date(2017, 5, 1), dt.date(2017, 5, 12)
    rj.backfill_open_dates(spark, snaps, scratch_dir, first, dt.date(2017, 5, 4))
    computed = []
    monkeypatch.setattr(rj, "category_growth_on_days", lambda df, a, b, *rest, own=rj.category_growth_on_days: computed.append((a, b)) or own(df, a, b, *rest))
    for _ in range(2):
        rows = rj.backfill_open_dates(spark, snaps, scratch_dir, first, last)
        assert rows_of(rows) == rows_of(growth_rows := rj.category_growth_on_days(snaps, first, last))
        assert growth_rows.count()
    assert [c for c in computed if isinstance(c[0], str)] == [("2017-05-05", "2017-05-12")]


def test_a_rerun_leaves_earlier_results_readable(spark, odd_dir, small_dir):
    first = rj.growth_report_idempotent_rerun_query(spark, odd_dir)
    other, again = rj.growth_report_idempotent_rerun_query(spark, small_dir), rj.growth_report_idempotent_rerun_query(spark, odd_dir)
    assert rows_of(first) == rows_of(again) != rows_of(other)


class RememberingSink(ReportSink):
    """Keeps the appended rows, and whether they were cached just for that."""

    def __init__(self):
        self.rows, self.cached = {}, {}

    def append(self, df, table):
        self.rows[table], self.cached[table] = df.collect(), df.storageLevel.useMemory or df.storageLevel.useDisk


def test_history_slices_are_written_without_caching_each_again(spark):
    day = "timestamp_ntz '2017-05-{} 09:00:00'"
    snapshots = spark.sql(" UNION ALL ".join(
        f"SELECT {who}, {tag} AS mainTag, {day.format(d)} AS recordDate, {day.format('01')} AS publishTime, {n} AS learnNum"
        for who, tag, d, n in [
            ("1L AS id, 'a' AS name", "'x'", "02", "10L"), ("1L AS id, 'a' AS name", "'x'", "03", "15L"),
            ("1L AS id, 'a' AS name", "'x'", "03", "15L"),  # a row that comes twice pairs twice
            ("2L AS id, CAST(NULL AS STRING) AS name", "CAST(NULL AS STRING)", "02", "CAST(NULL AS BIGINT)"),
            ("2L AS id, CAST(NULL AS STRING) AS name", "CAST(NULL AS STRING)", "03", "4L")]))
    sink = RememberingSink()
    written = rj.run_history_backfill(spark, snapshots, sink, as_of="2017-06-01")
    sizes = {f"course_analysis.{who}_per_day_learnNum": n for who, n in (("category", 1), ("course", 3), ("course_new", 3))}
    assert len(written) == 9 and {table: n for table, n in written.items() if n} == sizes
    assert {table: len(rows) for table, rows in sink.rows.items()} == sizes  # empty slices are not appended
    assert not any(sink.cached.values())
    assert sorted(str(r.number) for r in sink.rows["course_analysis.course_per_day_learnNum"]) == ["5", "5", "None"]
