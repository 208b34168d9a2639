"""Distinct courses in ranges of days, from stored sketches, against exact counts."""

from __future__ import annotations

from mooclens.operators import sketches
from mooclens.plans import stream_jobs as sj
from mooclens.sources.keyed_tables import KeyedTable
from mooclens.streaming import current_tables as ct
from mooclens.streaming import snapshots as st

from .conftest import duck_rows

EXACT = """
WITH s AS (SELECT DISTINCT mainTag, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS day, id FROM course_snapshots WHERE id <> 0),
k AS (SELECT DISTINCT mainTag, day, days FROM s, (VALUES (7), (31)) AS l(days))
SELECT k.mainTag, k.day, k.days, count(DISTINCT s.id) AS n
FROM k JOIN s ON s.mainTag IS NOT DISTINCT FROM k.mainTag AND s.day BETWEEN k.day - k.days + 1 AND k.day GROUP BY ALL
"""


def test_ranges_are_within_five_percent(spark, odd_dir):
    expected = {r[:3]: r[3] for r in duck_rows(odd_dir, EXACT)[1]}
    for _ in range(2):  # the second run finds nothing new
        got = {(r.mainTag, r.day, r.days): r.estimated_courses for r in sj.active_courses_in_day_ranges_query(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in expected.items())


def test_late_snapshots_join_their_own_day(spark, scratch_dir):
    rows = spark.sql("""SELECT id, IF(id % 2 = 0, 'math', NULL) AS mainTag, TIMESTAMP_NTZ '2017-05-01 01:00:00' + make_dt_interval(id % 3) AS recordDate
                        FROM range(60)""")
    source, table = f"{scratch_dir}/in", f"{scratch_dir}/table"
    for part in ("id >= 20", "id < 30"):  # the second batch is late and repeats some rows
        rows.where(part).write.mode("append").parquet(source)
        ct.keep_course_sketches(st.read_stream(spark, source, rows.schema), table, f"{scratch_dir}/checkpoint").awaitTermination()
    stored = KeyedTable(spark, table).rows()
    whole = sketches.active_courses_in_ranges(sketches.course_sketches(rows), (1, 3))
    assert sorted(sketches.active_courses_in_ranges(stored, (1, 3)).collect(), key=repr) == sorted(whole.collect(), key=repr)
    assert {round(r.estimated_courses) for r in whole.where("days = 3 AND day = DATE '2017-05-03'").collect()} == {29, 30}
