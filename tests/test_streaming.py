"""Streaming jobs fed file by file: late rows are counted, restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from mooclens.operators import growth, pages, snapshots
from mooclens.sources.keyed_tables import KeyedTable
from mooclens.streaming import current_tables as ct
from mooclens.streaming import snapshots as st


def stage_in_order(spark, source, folder, parts, order_col, late_fraction=0.0):
    """Write ``source`` as ``parts`` files in ``order_col`` order; optionally hold back some rows as late arrivals."""
    ordered = source.withColumn("_n", F.row_number().over(Window.orderBy(order_col, F.monotonically_increasing_id())))
    total = ordered.count()
    size = total // parts + 1
    ordered = ordered.withColumn("_part", ((F.col("_n") - 1) / size).cast("int"))
    if late_fraction:
        # rows picked by a hash are moved one file later (they arrive after newer rows)
        late = F.abs(F.hash(F.col("_n"))) % 1000 < int(late_fraction * 1000)
        ordered = ordered.withColumn("_part", F.when(late, F.least(F.col("_part") + 1, F.lit(parts - 1)))
                                     .otherwise(F.col("_part")))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p:03d}.parquet")
        ordered.where(F.col("_part") == p).drop("_n", "_part").coalesce(1).write.parquet(path + ".tmp")
        paths.append(path)
    return paths, source.schema


def feed(folder, paths, upto):
    """Make the first ``upto`` staged files visible in the stream folder, in order."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        dst = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(dst):
            src = p + ".tmp"
            part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
            os.link(os.path.join(src, part), dst)


@pytest.fixture
def snapshot_feed(spark, odd_dir, scratch_dir):
    source = spark.read.parquet(f"{odd_dir}/course_snapshots.parquet")
    # 40 files of about 4.6 days each: a row moved one file later arrives at most a few days late
    paths, schema = stage_in_order(spark, source, os.path.join(scratch_dir, "staged"), 40, "recordDate",
                                   late_fraction=0.02)
    return source, paths, schema, os.path.join(scratch_dir, "incoming"), scratch_dir


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_category_totals_survive_restart(spark, snapshot_feed):
    source, paths, schema, incoming, scratch = snapshot_feed
    target, checkpoint = os.path.join(scratch, "totals"), os.path.join(scratch, "ck")
    for upto in (20, 40):
        feed(incoming, paths, upto)
        stream = st.read_stream(spark, incoming, schema, max_files_per_trigger=4)
        st.upsert_by_batch(st.category_day_totals(stream), target, checkpoint).awaitTermination()
    got = _sorted(st.read_latest(spark, target, ["mainTag", "day"]).select("mainTag", "day", "total"))
    expected = _sorted(growth.daily_totals(source))
    assert set(got) - set(expected) == set() and set(expected) - set(got) == set()


def test_course_totals(spark, snapshot_feed):
    source, paths, schema, incoming, scratch = snapshot_feed
    feed(incoming, paths, 40)
    target, checkpoint = os.path.join(scratch, "course"), os.path.join(scratch, "ck2")
    stream = st.read_stream(spark, incoming, schema, max_files_per_trigger=8)
    st.upsert_by_batch(st.course_day_totals(stream), target, checkpoint).awaitTermination()
    got = st.read_latest(spark, target, ["id", "day"]).select("id", "day", "n_snapshots", "max_learnNum")
    day = F.to_date(F.col("recordDate") + F.expr("INTERVAL 16 HOURS"))
    expected = source.groupBy("id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"), F.max("learnNum"))
    assert _sorted(got) == _sorted(expected)


def test_stream_dedup_equals_batch_dedup(spark, snapshot_feed):
    source, paths, schema, incoming, scratch = snapshot_feed
    target, checkpoint = os.path.join(scratch, "dedup"), os.path.join(scratch, "ck3")

    def run():
        st.append_new_rows(st.read_stream(spark, incoming, schema, max_files_per_trigger=10), target, checkpoint).awaitTermination()

    for upto in (25, 39):
        feed(incoming, paths[1:], upto)
        run()
    # the oldest rows arrive months late, and then once more
    feed(incoming, paths[:1], 1)
    run()
    staged = paths[0] + ".tmp"
    os.link(os.path.join(staged, next(f for f in os.listdir(staged) if f.endswith(".parquet"))), os.path.join(incoming, "again.parquet"))
    run()
    assert _sorted(st.read_appended(spark, target, schema)) == _sorted(snapshots.dedup_snapshots(source))


def run_scrub(spark, incoming, schema, target, checkpoint):
    stream = st.read_stream(spark, incoming, schema, max_files_per_trigger=1)
    ct.scrub_pages(stream, target, checkpoint).awaitTermination()


def test_page_scrub_upsert_replaces_by_id(spark, odd_dir, scratch_dir):
    source = spark.read.parquet(f"{odd_dir}/course_pages.parquet")
    paths, schema = stage_in_order(spark, source, os.path.join(scratch_dir, "staged"), 3, "fetched_at")
    incoming = os.path.join(scratch_dir, "incoming")
    target, checkpoint = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ck")
    feed(incoming, paths, 3)
    run_scrub(spark, incoming, schema, target, checkpoint)
    # the same pages arrive again in a new file: they replace, never duplicate
    again = os.path.join(incoming, "replay.parquet")
    os.link(os.path.join(paths[0] + ".tmp", next(f for f in os.listdir(paths[0] + ".tmp")
                                                  if f.endswith(".parquet"))), again)
    run_scrub(spark, incoming, schema, target, checkpoint)
    got = KeyedTable(spark, target).rows().select(*pages.scrub_update(source).columns)
    assert got.count() == source.count()
    assert _sorted(got) == _sorted(pages.scrub_update(source))


def test_the_version_fetched_last_stays(spark, scratch_dir):
    rows = [("a", f"text number {day}", f"2017-05-0{day}") for day in (3, 9, 1)] + [("b", None, "2017-05-01")]
    pages_in = spark.createDataFrame(rows, "_id string, html string, fetched string").selectExpr(
        "_id", "html", "'a title' AS title", "CAST(fetched AS timestamp_ntz) AS fetched_at", "CAST(null AS boolean) AS hasChange")
    pages_in.coalesce(1).write.parquet(f"{scratch_dir}/in")
    ct.scrub_pages(st.read_stream(spark, f"{scratch_dir}/in", pages_in.schema), f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    got = {r["_id"]: (r.html, str(r.fetched_at)[:10], r.hasChange) for r in KeyedTable(spark, f"{scratch_dir}/out").rows().collect()}
    assert got == {"a": ("text number", "2017-05-09", True), "b": (None, "2017-05-01", True)}


def test_new_course_growth_equals_every_nightly_report(spark, snapshot_feed, monkeypatch):
    source, paths, schema, incoming, scratch = snapshot_feed
    target, checkpoint = os.path.join(scratch, "growth"), os.path.join(scratch, "ck")

    def run():
        stream = st.read_stream(spark, incoming, schema, max_files_per_trigger=20)
        ct.keep_new_course_growth(stream, target, checkpoint).awaitTermination()

    # the second half arrives first, the oldest rows last, and a job stops in the middle of an update
    feed(incoming, paths[20:], 20)
    run()
    feed(incoming, paths, 20)
    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "_apply", lambda table: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    got = ct.new_course_growth(spark, target)
    day = F.to_date(F.col("recordDate") + F.expr("INTERVAL 16 HOURS"))
    days = sorted(r[0] for r in source.select(day).distinct().collect())
    runs = [days[0] + timedelta(n) for n in range(1, (days[-1] - days[0]).days + 2)]
    assert {r[0] for r in got.select("recordDate").distinct().collect()} <= {str(r) for r in runs}
    for run_date in [*runs[1::29], runs[0], runs[-1]]:
        assert _sorted(got.where(F.col("recordDate") == str(run_date))) == _sorted(growth.new_course_growth_on_day(source, run_date=run_date))
