"""Updates of stored rows by key: what changes, what stays, and what a stop leaves behind."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from mooclens.operators.pages import clean_stored_pages
from mooclens.plans import text_jobs
from mooclens.sources.keyed_tables import KeyedTable
from tests.conftest import as_multiset

SCHEMA = "k string, n long, t string"
ROWS = [(f"k{i}", i, "old") for i in range(40)] + [(None, -1, "old"), ("k1", 1, "old")]


@pytest.fixture
def table(spark, scratch_dir):
    return KeyedTable.create(spark.createDataFrame(ROWS, SCHEMA), f"{scratch_dir}/table", ["k"], parts=16)


def stored(table):
    return as_multiset(table.rows().collect())


def files(table):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table.path}/rows/*/*.parquet")}


def test_a_patch_changes_its_rows_and_no_other_files(spark, table):
    before = files(table)
    table.merge(spark.createDataFrame([("k1", "new"), (None, "new"), ("unknown", "new")], "k string, t string"), insert=False)
    expected = [(k, n, "new" if k in ("k1", None) else t) for k, n, t in ROWS]
    assert stored(table) == as_multiset(expected)
    kept = {f for f, written in files(table).items() if before.get(f) == written}
    assert len(before) - 3 <= len(kept) < len(before)
    table.merge(spark.createDataFrame([("unknown", 5, "new")], SCHEMA))
    assert stored(table) == as_multiset([*expected, ("unknown", 5, "new")])
    table.merge(spark.createDataFrame([], SCHEMA))
    table.update({"t": F.lit("x")}, F.col("n") > 100)
    assert stored(table) == as_multiset([*expected, ("unknown", 5, "new")])


def test_numbered_updates_count_once(spark, table):
    patch, total = spark.createDataFrame([("k2", 10), ("more", 1)], "k string, n long"), F.col("stored.n") + F.col("patch.n")
    for number in (0, 0, 1, 0):
        table.merge(patch, {"n": F.coalesce(total, "patch.n")}, number=number)
    assert {r.k: r.n for r in table.rows().where("k in ('k2', 'more')").collect()} == {"k2": 22, "more": 2}


@pytest.mark.parametrize("lost", [False, True])
def test_a_stopped_update_is_finished_when_the_table_is_opened(spark, table, monkeypatch, lost):
    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "_apply", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.update({"t": F.lit("new")}, F.col("n") == 3)
    if lost:  # the stop came while parts were being replaced
        part = table.rows().where("n = 3").select(F.input_file_name()).first()[0].removeprefix("file://")
        os.remove(part)
    assert stored(KeyedTable(spark, table.path)) == as_multiset([(k, n, "new" if n == 3 else t) for k, n, t in ROWS])


def test_nightly_cleaning_touches_only_pages_that_are_due(spark, odd_dir):
    source = as_multiset(spark.read.parquet(f"{odd_dir}/course_pages.parquet").collect())
    pages, other = text_jobs.stored_pages(spark, odd_dir), text_jobs.stored_pages(spark, odd_dir)
    assert stored(pages) == source
    clean_stored_pages(pages, "2017-02-01")
    assert stored(pages) == source
    for day in ("2017-06-01", "2017-04-15", "2017-06-01"):
        clean_stored_pages(pages, day)
    clean_stored_pages(other, "2017-04-15")
    clean_stored_pages(other, "2017-06-01")
    assert stored(pages) == stored(other) == as_multiset(text_jobs.incremental_page_cleaning_query(spark, odd_dir).collect()) != source
