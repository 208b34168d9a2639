"""Growth reports called by name from SQL text."""

from __future__ import annotations

import pytest

from mooclens.operators import growth
from mooclens.plans import sql_reports


def test_functions_equal_the_reports_and_reject_bad_arguments(spark, odd_dir):
    snaps = spark.read.parquet(f"{odd_dir}/course_snapshots.parquet")
    sql_reports.register_growth_functions(spark, snaps)

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    for name, report in (("category_growth", growth.category_growth_on_day), ("course_growth", growth.course_growth_on_day),
                         ("new_course_growth", growth.new_course_growth_on_day)):
        for field, days in (("learnNum", 1), ("likes", 7)):
            found = spark.sql(f"SELECT * FROM {name}(DATE '2017-06-01', '{field}', {days})")
            assert found.columns == report(snaps, field, "2017-06-01", days).columns
            assert rows(found) == rows(report(snaps, field, "2017-06-01", days))
    for arguments in ("'learnNum', 0", "'learnNum', -3", "'other', 1"):
        with pytest.raises(Exception, match="days must be|unknown counter"):
            spark.sql(f"SELECT * FROM course_growth(DATE '2017-06-01', {arguments})").collect()
