"""Growth reports on a hand-made snapshot table with worked-out answers.

The rows exercise the 08:00 business-day boundary, a missing day, a falling
counter, two snapshots in one day, a null category, courses present on only
one of the two days, and the 60-day "new" boundary.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mooclens.operators import growth, snapshots
from mooclens.plans import report_jobs as rj

D = dt.datetime
ROWS = [
    (1, "Algebra", "math", D(2017, 4, 14, 8, 0, 0), D(2016, 1, 1), 100, 10),
    (1, "Algebra", "math", D(2017, 4, 16, 7, 59, 59), D(2016, 1, 1), 130, 12),
    (1, "Algebra", "math", D(2017, 4, 22, 1, 0, 0), D(2016, 1, 1), 200, 20),
    (2, "Calculus", "math", D(2017, 4, 15, 1, 0, 0), D(2017, 2, 16), 50, 5),
    (2, "Calculus", "math", D(2017, 4, 16, 1, 0, 0), D(2017, 2, 16), 10, 9),
    (3, "Drawing", "art", D(2017, 4, 15, 1, 0, 0), D(2017, 2, 15), 7, 1),
    (3, "Drawing", "art", D(2017, 4, 16, 1, 0, 0), D(2017, 2, 15), 9, 1),
    (3, "Drawing", "art", D(2017, 4, 16, 2, 0, 0), D(2017, 2, 15), 11, 2),
    (4, "Ethics", None, D(2017, 4, 15, 0, 0, 0), D(2017, 4, 1), 3, 0),
    (4, "Ethics", None, D(2017, 4, 16, 1, 0, 0), D(2017, 4, 1), 4, 0),
    (5, "French", "lang", D(2017, 4, 16, 1, 0, 0), D(2017, 4, 16), 20, 2),
    (6, "Geology", "earth", D(2017, 4, 15, 1, 0, 0), D(2016, 6, 1), 8, 1),
]
SCHEMA = ("id long, name string, mainTag string, recordDate timestamp_ntz, publishTime timestamp_ntz, "
          "learnNum long, likes long")
RUN = dt.date(2017, 4, 17)


@pytest.fixture(scope="module")
def snaps(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_category_history_on_later_day(snaps):
    out = growth.category_growth_history(snaps).where(F.col("recordDate") == "2017-04-16")
    assert rows(out, "name", "number", "total_num") == sorted(
        [("math", -10, 140), ("art", 13, 20), (None, 1, 4)], key=repr)
    stamp = out.select("record_datetime").first()[0]
    assert stamp == D(2017, 4, 16, 8, 0, 0)


def test_category_history_week(snaps):
    out = growth.category_growth_history(snaps, T=7)
    assert rows(out, "name", "recordDate", "number", "total_num") == [("math", "2017-04-22", 50, 200)]


def test_course_history_pairs_every_snapshot(snaps):
    out = growth.course_growth_history(snaps).where(F.col("recordDate") == "2017-04-16")
    assert rows(out, "courseId", "number", "total_num") == sorted(
        [(1, 30, 130), (2, 40, 10), (3, 2, 9), (3, 4, 11), (4, 1, 4)], key=repr)


def test_course_history_second_counter_keeps_learner_total(snaps):
    out = growth.course_growth_history(snaps, field="likes").where(F.col("recordDate") == "2017-04-16")
    assert rows(out, "courseId", "number", "total_num") == sorted(
        [(1, 2, 130), (2, 4, 10), (3, 0, 9), (3, 1, 11), (4, 0, 4)], key=repr)


def test_new_course_history(snaps):
    out = growth.new_course_growth_history(snaps, as_of=RUN).where(F.col("recordDate") == "2017-04-16")
    assert rows(out, "courseId", "number", "total_num") == [(2, 40, 10), (4, 1, 4)]


def test_category_on_day(snaps):
    out = growth.category_growth_on_day(snaps, run_date=RUN)
    assert rows(out, "name", "number") == sorted(
        [("math", 10), ("art", 13), (None, 1), ("lang", 20), ("earth", 8)], key=repr)
    assert {r["recordDate"] for r in out.collect()} == {"2017-04-17"}


def test_course_on_day(snaps):
    out = growth.course_growth_on_day(snaps, run_date=RUN)
    assert rows(out, "courseId", "number") == [(1, 30), (2, 40), (3, 13), (4, 1), (5, 20), (6, 8)]


def test_new_course_on_day_filters_both_days(snaps):
    out = growth.new_course_growth_on_day(snaps, run_date=RUN)
    assert rows(out, "courseId", "number") == [(2, 40), (4, 1), (5, 20)]


def test_change_between_dates_uses_open_windows(snaps):
    out = growth.category_change_between(snaps, "2017-04-15", "2017-04-16")
    assert rows(out, "category", "change") == sorted(
        [("math", 90), ("art", 13), (None, None), ("lang", None)], key=repr)


def test_period_below_one_is_rejected(snaps):
    with pytest.raises(ValueError):
        growth.category_growth_history(snaps, T=0)
    with pytest.raises(ValueError):
        growth.course_growth_on_day(snaps, run_date=RUN, T=0)


def test_period_tables():
    assert growth.period_table("category", 1, "learnNum") == "course_analysis.category_per_day_learnNum"
    assert growth.period_table("course_new", 7, "likes") == "course_analysis.course_new_per_week_likes"
    assert growth.period_table("course", 31, "likes") == "course_analysis.course_per_month_likes"
    assert growth.period_table("course", 30, "likes") == "course_analysis.course_per_month_likes"


def test_daily_report_slices_equal_single_reports(snaps):
    union = rj.daily_report_rows(snaps, RUN)
    for t, period in [(1, "day"), (7, "week"), (31, "month")]:
        cat = union.where((F.col("entity") == "category") & (F.col("period") == period))
        expect = growth.category_growth_on_day(snaps, run_date=RUN, T=t)
        assert rows(cat, "name", "number") == rows(expect, "name", "number")
        new = union.where((F.col("entity") == "course_new") & (F.col("period") == period))
        expect = growth.new_course_growth_on_day(snaps, run_date=RUN, T=t)
        assert rows(new, "courseId", "name", "number") == rows(expect, "courseId", "courseName", "number")


def test_backfill_rows_equal_one_day_reports(snaps):
    union = rj.category_growth_on_days(snaps, "2017-04-15", "2017-04-18")
    for run in ["2017-04-15", "2017-04-16", "2017-04-17", "2017-04-18"]:
        got = union.where(F.col("recordDate") == run)
        expect = growth.category_growth_on_day(snaps, run_date=run)
        assert rows(got, "name", "number") == rows(expect, "name", "number")


def test_last_snapshot_and_renames(spark, snaps):
    last = snapshots.last_snapshot_per_day(snaps).where((F.col("id") == 3) & (F.col("day") == dt.date(2017, 4, 16)))
    assert last.first()["learnNum"] == 11
    renamed = spark.createDataFrame([(9, "b"), (9, "a"), (9, "a"), (9, None), (8, "x")], "id long, name string")
    assert [(r.id, r.n_names, r.names) for r in snapshots.renamed_courses(renamed).collect()] == [(9, 2, ["a", "b"])]


def test_top_growing_courses_order(snaps):
    out = growth.top_growing_courses(snaps, run_date=RUN, k=3).collect()
    assert [(r["rank"], r["courseId"], r["number"]) for r in out] == [(1, 2, 40), (2, 1, 30), (3, 5, 20)]


def test_on_day_filter_reaches_the_scan(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/course_snapshots.parquet")
    plan = snapshots.on_day_snapshots(df, "2017-05-31")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "recordDate" in plan.split("PushedFilters")[1][:300]
