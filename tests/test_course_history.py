"""Name periods and cohorts on small hand-made histories."""

from __future__ import annotations

import datetime as dt

from mooclens.operators import course_history

SCHEMA = "id long, name string, recordDate timestamp_ntz, publishTime timestamp_ntz, learnNum long"


def day(n: int) -> dt.datetime:
    return dt.datetime(2017, 5, n, 1)


def test_a_returning_name_starts_a_new_period(spark):
    rows = [(1, "Old", day(1), 10), (1, " New ", day(3), 15), (1, "New", day(4), None), (1, "Old", day(6), 12), (1, "Old", day(6), 12),
            (1, "Late", day(9), None),  # named, but no counter any more
            (2, None, day(1), 5), (2, None, day(2), 6), (3, None, day(1), 1), (3, "Found", day(2), 4), (0, "Lost", day(1), 9)]
    table = spark.createDataFrame([(i, n, d, None, v) for i, n, d, v in rows], SCHEMA)
    got = sorted((r.id, r.first_day.day, r.last_day.day, r.name, r.growth) for r in course_history.name_periods(table).collect())
    assert got == [(1, 1, 2, "Old", 0), (1, 3, 5, "New", 5), (1, 6, 6, "Old", -3), (2, 1, 2, None, 1), (3, 1, 2, "Found", 3)]
    assert course_history.name_periods(table.limit(0)).isEmpty()


def test_weeks_count_from_publication(spark):
    rows = [(1, "A", day(d), day(2), v) for d, v in ((1, 0), (2, 4), (8, 10), (9, 13))]
    rows += [(2, "B", day(2), day(3), 1), (2, "B", day(4), None, 6), (3, "C", day(2), None, 1), (3, "C", day(4), None, 9)]
    got = sorted(map(tuple, course_history.cohort_growth(spark.createDataFrame(rows, SCHEMA)).collect()))
    may = dt.date(2017, 5, 1)
    assert got == [(may, 0, 2, 15, 7.5), (may, 1, 1, 3, 3.0)]
