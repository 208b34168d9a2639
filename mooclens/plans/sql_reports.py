"""The one-day growth reports as table functions of a session, for analysts who work in SQL.

After :func:`register_growth_functions`, ``category_growth``, ``course_growth`` and ``new_course_growth`` stand in
the FROM part of any statement, with the run date, the counter and the number of days as arguments. Nothing is
appended to report tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mooclens.functions.dates import BUSINESS_DAY_SHIFT_HOURS, NEW_COURSE_DAYS
from mooclens.plans.growth_reports import RUN_DATE, snapshots_table

SNAPSHOTS_VIEW = "growth_snapshots"
COUNTERS = ("learnNum", "likes")

# name of the function: its result's columns, what they are, and which snapshots count
FUNCTIONS = {
    "category_growth": ("name STRING", "mainTag", "true"),
    "course_growth": ("courseId BIGINT, courseName STRING", "id, name", "true"),
    "new_course_growth": ("courseId BIGINT, courseName STRING", "id, name", f"date_add(to_date(publishTime), {NEW_COURSE_DAYS}) >= run_date"),
}


def register_growth_functions(spark: SparkSession, snapshots: DataFrame) -> None:
    """Make the three reports over ``snapshots`` callable from this session's SQL."""
    snapshots.createOrReplaceTempView(SNAPSHOTS_VIEW)
    counter = " ".join(f"WHEN '{c}' THEN {c}" for c in COUNTERS)
    day = f"to_date(recordDate + INTERVAL {BUSINESS_DAY_SHIFT_HOURS} HOURS)"
    for name, (columns, keys, counted) in FUNCTIONS.items():
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(run_date DATE, field STRING DEFAULT 'learnNum', days INT DEFAULT 1)
            RETURNS TABLE ({columns}, recordDate STRING, number BIGINT)
            RETURN SELECT {keys}, date_format(run_date, 'yyyy-MM-dd'), abs(sum(change))
                   FROM (SELECT {keys}, CASE field {counter} ELSE raise_error('unknown counter') END
                                        * IF({day} = date_sub(run_date, 1), 1, -1) AS change
                         FROM {SNAPSHOTS_VIEW}
                         WHERE recordDate >= CAST(date_sub(run_date, IF(days >= 1, days, raise_error('days must be 1 or more')) + 2) AS TIMESTAMP_NTZ)
                           AND recordDate < CAST(run_date AS TIMESTAMP_NTZ)
                           AND {day} IN (date_sub(run_date, 1), date_sub(run_date, 1 + days)) AND {counted})
                   GROUP BY {keys}""")


# Course growth over a day, a week and a month side by side.
PERIODS_SIDE_BY_SIDE = """
SELECT courseId, courseName, max(IF(days = 1, number, NULL)) AS day_number, max(IF(days = 7, number, NULL)) AS week_number,
       max(IF(days = 31, number, NULL)) AS month_number
FROM (SELECT *, 1 AS days FROM course_growth(DATE '{run_date}', 'learnNum', 1)
      UNION ALL SELECT *, 7 FROM course_growth(DATE '{run_date}', 'learnNum', 7)
      UNION ALL SELECT *, 31 FROM course_growth(DATE '{run_date}', 'learnNum', 31))
GROUP BY courseId, courseName
"""

GROWTH_REPORTS_IN_SQL_SQL = """
WITH s AS (SELECT id, name, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, learnNum AS v FROM course_snapshots),
r AS (SELECT id, name, t, CAST(abs(sum(CASE WHEN dt = DATE '2017-05-31' THEN v ELSE -v END)) AS BIGINT) AS number
      FROM s JOIN (VALUES (1), (7), (31)) p(t) ON dt = DATE '2017-05-31' OR dt = DATE '2017-05-31' - t GROUP BY ALL)
SELECT id AS courseId, name AS courseName, max(number) FILTER (t = 1) AS day_number, max(number) FILTER (t = 7) AS week_number,
       max(number) FILTER (t = 31) AS month_number
FROM r GROUP BY id, name
"""


def growth_reports_in_sql_query(spark: SparkSession, base: str, run_date: dt.date = RUN_DATE, text: str = PERIODS_SIDE_BY_SIDE) -> DataFrame:
    """The result of SQL text that calls the growth reports by name."""
    register_growth_functions(spark, snapshots_table(spark, base))
    return spark.sql(text.replace("{run_date}", str(run_date)))
