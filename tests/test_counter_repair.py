"""Short falls of a counter are repaired, lasting ones and single high values stay."""

from __future__ import annotations

import datetime as dt

import pytest

from mooclens.operators.snapshots import repair_counter_falls


@pytest.mark.parametrize(("values", "repaired"), [
    ([100, 105, 35, 110], [100, 105, 105, 110]),
    ([100, 105, 35, 40, 110], [100, 105, 105, 105, 110]),  # stored values count, not repaired ones
    ([100, 105, 35, 36, 37], [100, 105, 35, 36, 37]),      # it never recovers
    ([100, 900, 105, 110], [100, 900, 105, 110]),          # one value too high lifts no other
    ([100, 900, 20, 110], [100, 900, 100, 110]),
    ([100, None, 35, 110], [100, None, 100, 110]),
    ([100, 35], [100, 35]), ([35, 100], [35, 100]), ([None], [None]),
])
def test_falls(spark, values, repaired):
    rows = [(i, dt.datetime(2017, 5, 1 + k, 1), v, "x") for i in (0, 1, None) for k, v in enumerate(values)]
    rows += rows[:len(values) * 2]  # each row of two courses twice
    table = spark.createDataFrame(rows, "id long, recordDate timestamp_ntz, likes long, was string")
    got = repair_counter_falls(table, "likes")
    assert got.columns == [*table.columns, "repaired"]
    new = [(1, r[1], v, "x", v != r[2]) for r, v in zip([r for r in rows if r[0] == 1], repaired * 2)]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, new + [(*r, False) for r in rows if r[0] != 1]))


def test_only_rows_within_the_days_count(spark):
    at = dt.datetime(2017, 5, 10, 1)
    second = dt.timedelta(seconds=1)
    for days, gap, expected in ((2, dt.timedelta(0), 50), (2, second, 10), (3, second, 50)):
        rows = [(1, at - dt.timedelta(2) - gap, 50), (1, at, 10), (1, at, 9), (1, at + dt.timedelta(2), 60)]
        got = repair_counter_falls(spark.createDataFrame(rows, "id long, recordDate timestamp_ntz, learnNum long"), days=days)
        assert sorted(r.learnNum for r in got.where(got["recordDate"] == at).collect()) == [min(expected, 9) if expected == 10 else 50, expected]
    assert repair_counter_falls(got.drop("repaired").limit(0)).isEmpty()
