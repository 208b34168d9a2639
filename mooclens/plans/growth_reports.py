"""Growth report jobs over a folder holding ``course_snapshots.parquet``.

Each ``*_query(spark, base)`` function reads the snapshot table under
``base`` and returns the report DataFrame for the report parameters below.
The SQL constants state the same reports in plain SQL (DuckDB dialect, the
tables registered as views under their names); the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mooclens.operators import course_history, growth, sketches, snapshots
from mooclens.sources.sinks import TableFolderSink, append_if_rows
from mooclens.sources.tables import read_table, table_path
from mooclens.storage import job_dir, source_dir

# Parameters of the report runs: the counter analysed, the comparison
# distance in days, the run date of the one-day reports (yesterday is the
# day before it), the date "new" is judged on, the two calendar dates of the
# change report and the size of the highlights list.
FIELD = "learnNum"
PERIOD_DAYS = 1
RUN_DATE = dt.date(2017, 6, 1)
AS_OF = RUN_DATE
EARLIER_DATE = dt.date(2017, 5, 30)
LATER_DATE = dt.date(2017, 5, 31)
BUSINESS_DAY = dt.date(2017, 5, 31)
TOP_K = 10


def snapshots_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "course_snapshots")


# -- history reports ---------------------------------------------------------

def report_tables(spark: SparkSession, base: str) -> TableFolderSink:
    """The report tables of a folder of snapshots, which all its report runs append to."""
    return TableFolderSink(source_dir(spark, "reports", base))


def appended(spark: SparkSession, base: str, rows: DataFrame, entity: str) -> DataFrame:
    """Append a report to its table and return the appended rows; an empty report writes nothing."""
    sink, table = report_tables(spark, base), growth.period_table(entity, PERIOD_DAYS, FIELD)
    return sink.read_run(spark, table) if append_if_rows(rows, sink, table) else rows


CATEGORY_GROWTH_HISTORY_SQL = """
WITH d AS (
  SELECT mainTag AS name, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt,
         CAST(sum(learnNum) AS BIGINT) AS total
  FROM course_snapshots GROUP BY 1, 2 HAVING sum(learnNum) IS NOT NULL)
SELECT c.name, strftime(c.dt, '%Y-%m-%d') AS recordDate, c.total - p.total AS number,
       CAST(c.dt AS TIMESTAMP) + INTERVAL 8 HOUR AS record_datetime, c.total AS total_num
FROM d c JOIN d p ON c.name IS NOT DISTINCT FROM p.name AND c.dt = p.dt + 1
"""


def category_growth_history_query(spark: SparkSession, base: str) -> DataFrame:
    """Signed day-over-day change of every category's daily learner total."""
    return appended(spark, base, growth.category_growth_history(snapshots_table(spark, base), FIELD, PERIOD_DAYS), "category")


COURSE_GROWTH_HISTORY_SQL = """
WITH s AS (SELECT id, name, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, learnNum AS v,
                  learnNum FROM course_snapshots)
SELECT c.id AS courseId, c.name AS courseName, strftime(c.dt, '%Y-%m-%d') AS recordDate,
       abs(c.v - p.v) AS number, CAST(c.dt AS TIMESTAMP) + INTERVAL 8 HOUR AS record_datetime,
       c.learnNum AS total_num
FROM s c JOIN s p ON c.id IS NOT DISTINCT FROM p.id AND c.name IS NOT DISTINCT FROM p.name
                 AND c.dt = p.dt + 1
"""


def course_growth_history_query(spark: SparkSession, base: str) -> DataFrame:
    """Absolute change of every snapshot against its course's snapshots one day earlier."""
    return appended(spark, base, growth.course_growth_history(snapshots_table(spark, base), FIELD, PERIOD_DAYS), "course")


NEW_COURSE_GROWTH_HISTORY_SQL = """
WITH s AS (SELECT id, name, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, learnNum AS v,
                  learnNum FROM course_snapshots
           WHERE CAST(publishTime AS DATE) + 60 >= DATE '2017-06-01')
SELECT c.id AS courseId, c.name AS courseName, strftime(c.dt, '%Y-%m-%d') AS recordDate,
       abs(c.v - p.v) AS number, CAST(c.dt AS TIMESTAMP) + INTERVAL 8 HOUR AS record_datetime,
       c.learnNum AS total_num
FROM s c JOIN s p ON c.id IS NOT DISTINCT FROM p.id AND c.name IS NOT DISTINCT FROM p.name
                 AND c.dt = p.dt + 1
"""


def new_course_growth_history_query(spark: SparkSession, base: str) -> DataFrame:
    """The course history for courses published at most 60 days before the run date."""
    return appended(spark, base, growth.new_course_growth_history(snapshots_table(spark, base), FIELD, PERIOD_DAYS, AS_OF), "course_new")


# -- one-day reports ---------------------------------------------------------

CATEGORY_GROWTH_ON_DAY_SQL = """
WITH s AS (SELECT mainTag, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, learnNum AS v
           FROM course_snapshots)
SELECT mainTag AS name, '2017-06-01' AS recordDate,
       CAST(abs(sum(CASE WHEN dt = DATE '2017-05-31' THEN v WHEN dt = DATE '2017-05-30' THEN -v END))
            AS BIGINT) AS number
FROM s WHERE dt IN (DATE '2017-05-31', DATE '2017-05-30') GROUP BY mainTag
"""


def category_growth_on_day_query(spark: SparkSession, base: str) -> DataFrame:
    """Yesterday's absolute growth of each category's summed learner count."""
    return appended(spark, base, growth.category_growth_on_day(snapshots_table(spark, base), FIELD, RUN_DATE, PERIOD_DAYS), "category")


COURSE_GROWTH_ON_DAY_SQL = """
WITH s AS (SELECT id, name, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, learnNum AS v
           FROM course_snapshots)
SELECT id AS courseId, name AS courseName, '2017-06-01' AS recordDate,
       CAST(abs(sum(CASE WHEN dt = DATE '2017-05-31' THEN v WHEN dt = DATE '2017-05-30' THEN -v END))
            AS BIGINT) AS number
FROM s WHERE dt IN (DATE '2017-05-31', DATE '2017-05-30') GROUP BY id, name
"""


def course_growth_on_day_query(spark: SparkSession, base: str) -> DataFrame:
    """Yesterday's absolute growth per course and name."""
    return appended(spark, base, growth.course_growth_on_day(snapshots_table(spark, base), FIELD, RUN_DATE, PERIOD_DAYS), "course")


NEW_COURSE_GROWTH_ON_DAY_SQL = """
WITH s AS (SELECT id, name, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, learnNum AS v
           FROM course_snapshots WHERE CAST(publishTime AS DATE) + 60 >= DATE '2017-06-01')
SELECT id AS courseId, name AS courseName, '2017-06-01' AS recordDate,
       CAST(abs(sum(CASE WHEN dt = DATE '2017-05-31' THEN v WHEN dt = DATE '2017-05-30' THEN -v END))
            AS BIGINT) AS number
FROM s WHERE dt IN (DATE '2017-05-31', DATE '2017-05-30') GROUP BY id, name
"""


def new_course_growth_on_day_query(spark: SparkSession, base: str) -> DataFrame:
    """Yesterday's growth per new course, counting only rows of new courses."""
    return appended(spark, base, growth.new_course_growth_on_day(snapshots_table(spark, base), FIELD, RUN_DATE, PERIOD_DAYS, AS_OF), "course_new")


CATEGORY_CHANGE_BETWEEN_DATES_SQL = """
WITH s AS (
  SELECT mainTag, learnNum AS v,
         recordDate > TIMESTAMP '2017-05-30 00:00:00' AND recordDate < TIMESTAMP '2017-05-30 23:59:59' AS on1,
         recordDate > TIMESTAMP '2017-05-31 00:00:00' AND recordDate < TIMESTAMP '2017-05-31 23:59:59' AS on2
  FROM course_snapshots)
SELECT mainTag AS category,
       CAST(sum(CASE WHEN on2 THEN v END) - sum(CASE WHEN on1 THEN v END) AS BIGINT) AS change
FROM s WHERE on1 OR on2 GROUP BY mainTag HAVING bool_or(on2)
"""


def category_change_between_dates_query(spark: SparkSession, base: str) -> DataFrame:
    """Signed change of each category's learner total between two calendar dates."""
    return growth.category_change_between(snapshots_table(spark, base), EARLIER_DATE, LATER_DATE, FIELD)


TOP_GROWING_COURSES_ON_DAY_SQL = """
WITH s AS (SELECT id, name, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, learnNum AS v
           FROM course_snapshots),
g AS (SELECT id, name,
             CAST(abs(sum(CASE WHEN dt = DATE '2017-05-31' THEN v WHEN dt = DATE '2017-05-30' THEN -v END))
                  AS BIGINT) AS number
      FROM s WHERE dt IN (DATE '2017-05-31', DATE '2017-05-30') GROUP BY id, name)
SELECT CAST(row_number() OVER (ORDER BY number DESC, id ASC, name ASC NULLS LAST) AS INTEGER) AS rank,
       id AS courseId, name AS courseName, number
FROM g WHERE number IS NOT NULL
ORDER BY number DESC, id ASC, name ASC NULLS LAST LIMIT 10
"""


def top_growing_courses_on_day_query(spark: SparkSession, base: str) -> DataFrame:
    """The ten courses that grew most yesterday."""
    return growth.top_growing_courses(snapshots_table(spark, base), FIELD, RUN_DATE, PERIOD_DAYS, TOP_K)


# -- totals and selections ---------------------------------------------------

BUSINESS_DAY_TOTALS_BY_CATEGORY_SQL = """
SELECT mainTag, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS day, CAST(sum(learnNum) AS BIGINT) AS total
FROM course_snapshots GROUP BY 1, 2
"""


def business_day_totals_by_category_query(spark: SparkSession, base: str) -> DataFrame:
    """Learner total per category and business day over the whole history."""
    return growth.daily_totals(snapshots_table(spark, base), ["mainTag"], FIELD)


ONE_DAY_TOTALS_BY_CATEGORY_SQL = """
SELECT mainTag, CAST(sum(learnNum) AS BIGINT) AS total FROM course_snapshots
WHERE recordDate >= TIMESTAMP '2017-05-30 08:00:00' AND recordDate < TIMESTAMP '2017-05-31 08:00:00'
GROUP BY mainTag
"""


def one_day_totals_by_category_query(spark: SparkSession, base: str) -> DataFrame:
    """Learner total per category over one business day."""
    return growth.one_day_totals(snapshots_table(spark, base), BUSINESS_DAY, ["mainTag"], FIELD)


ONE_DAY_TOTALS_BY_COURSE_SQL = """
SELECT id, name, CAST(sum(learnNum) AS BIGINT) AS total FROM course_snapshots
WHERE recordDate >= TIMESTAMP '2017-05-30 08:00:00' AND recordDate < TIMESTAMP '2017-05-31 08:00:00'
GROUP BY id, name
"""


def one_day_totals_by_course_query(spark: SparkSession, base: str) -> DataFrame:
    """Learner total per course and name over one business day."""
    return growth.one_day_totals(snapshots_table(spark, base), BUSINESS_DAY, ["id", "name"], FIELD)


ON_DAY_SNAPSHOTS_SQL = """
SELECT * FROM course_snapshots
WHERE recordDate >= TIMESTAMP '2017-05-30 08:00:00' AND recordDate < TIMESTAMP '2017-05-31 08:00:00'
"""


def on_day_snapshots_query(spark: SparkSession, base: str) -> DataFrame:
    """All snapshots of one business day."""
    return snapshots.on_day_snapshots(snapshots_table(spark, base), BUSINESS_DAY)


NEW_COURSES_AS_OF_SQL = """
SELECT DISTINCT id, name FROM course_snapshots
WHERE CAST(publishTime AS DATE) + 60 >= DATE '2017-06-01'
"""


def new_courses_as_of_query(spark: SparkSession, base: str) -> DataFrame:
    """Courses new on the run date."""
    return snapshots.new_courses(snapshots_table(spark, base), AS_OF)


OPEN_RANGE_SNAPSHOTS_SQL = """
SELECT * FROM course_snapshots
WHERE recordDate > TIMESTAMP '2017-05-31 00:00:00' AND recordDate < TIMESTAMP '2017-05-31 23:59:59'
"""


def open_range_snapshots_query(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots strictly inside one calendar day."""
    return snapshots.open_range_snapshots(snapshots_table(spark, base), LATER_DATE)


SNAPSHOT_QUARANTINE_SQL = """
SELECT *, CASE WHEN learnNum IS NULL THEN 'null_counter'
               WHEN publishTime IS NULL THEN 'null_publish_time' END AS reason
FROM course_snapshots
"""


def write_quarantine_split(rows: DataFrame, path: str, field: str = FIELD) -> None:
    """Write clean rows to ``{path}/status=clean`` and the rest to ``{path}/status=quarantine`` in one pass."""
    tagged = snapshots.tag_quarantine(rows, field)
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)


def snapshot_quarantine_query(spark: SparkSession, base: str) -> DataFrame:
    """Split the snapshots into a clean and a quarantine table; returns both, quarantined rows with the reason."""
    rows, path = snapshots_table(spark, base), job_dir(spark, "snapshot-quarantine")
    write_quarantine_split(rows, path)
    columns = snapshots.tag_quarantine(rows, FIELD).schema
    return spark.read.schema(columns).parquet(path).select(*columns.names)


SNAPSHOT_DEDUP_SQL = "SELECT DISTINCT * FROM course_snapshots"


def snapshot_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots without the rows the crawler wrote twice."""
    return snapshots.dedup_snapshots(snapshots_table(spark, base))


def course_day_last_snapshot_query(spark: SparkSession, base: str) -> DataFrame:
    """The last snapshot of each course on each business day."""
    return snapshots.last_snapshot_per_day(snapshots_table(spark, base))


RENAMED_COURSES_SQL = """
WITH p AS (SELECT DISTINCT id, name FROM course_snapshots WHERE name IS NOT NULL)
SELECT id, CAST(count(*) AS INTEGER) AS n_names, list_sort(list(name)) AS names
FROM p GROUP BY id HAVING count(*) >= 2
"""


def renamed_courses_query(spark: SparkSession, base: str) -> DataFrame:
    """Courses whose snapshots carry more than one name."""
    return snapshots.renamed_courses(snapshots_table(spark, base))


def approx_course_growth_quantiles_query(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th percentile of yesterday's per-course growth within each category."""
    return growth.course_growth_quantiles_on_day(snapshots_table(spark, base), FIELD, RUN_DATE, PERIOD_DAYS)


def approx_active_courses_per_category_day_query(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct courses crawled per category and business day."""
    return sketches.active_courses_per_category_day(snapshots_table(spark, base))


def approx_counter_percentiles_by_category_query(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the learner count per category."""
    return sketches.counter_percentiles_by_category(snapshots_table(spark, base), FIELD)


COURSE_DAILY_COUNTER_SERIES_SQL = """
WITH s AS (SELECT id, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS day, recordDate, learnNum AS v
           FROM course_snapshots WHERE id <> 0 AND learnNum IS NOT NULL),
o AS (SELECT id, day, v FROM s
      QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY recordDate DESC, v DESC) = 1),
c AS (SELECT id, CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP),
                                             INTERVAL 1 DAY)) AS DATE) AS day FROM o GROUP BY id),
f AS (SELECT c.id, c.day, last_value(o.v IGNORE NULLS) OVER (PARTITION BY c.id ORDER BY c.day) AS value,
             o.v IS NOT NULL AS observed
      FROM c LEFT JOIN o ON c.id = o.id AND c.day = o.day)
SELECT id, day, value, observed, value - lag(value) OVER (PARTITION BY id ORDER BY day) AS growth FROM f
"""


def course_daily_counter_series_query(spark: SparkSession, base: str) -> DataFrame:
    """Each course's daily learner count without gaps, for growth charts."""
    return snapshots.daily_counter_series(snapshots_table(spark, base), FIELD)


COURSE_ID_RECOVERY_SQL = """
WITH k AS (SELECT name, publishTime, min(id) AS known FROM course_snapshots
           WHERE id <> 0 AND name IS NOT NULL AND publishTime IS NOT NULL
           GROUP BY 1, 2 HAVING count(DISTINCT id) = 1)
SELECT CASE WHEN s.id = 0 AND known IS NOT NULL THEN known ELSE s.id END AS id, s.name, mainTag, school, recordDate,
       s.publishTime, learnNum, likes, s.id = 0 AND known IS NOT NULL AS recovered
FROM course_snapshots s LEFT JOIN k ON s.name = k.name AND s.publishTime = k.publishTime
"""


def course_id_recovery_query(spark: SparkSession, base: str) -> DataFrame:
    """Give snapshots their lost course ids back; the repaired table is written where every report can read it."""
    repaired = job_dir(spark, "course-id-recovery")
    snapshots.recover_course_ids(snapshots_table(spark, base)).write.parquet(f"{repaired}/course_snapshots.parquet")
    return snapshots_table(spark, repaired)


# -- subtotals and missing crawls --------------------------------------------------

GROWTH_SUBTOTALS_BY_SCHOOL_SQL = """
WITH s AS (SELECT id, school, mainTag, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS dt, learnNum AS v FROM course_snapshots),
d AS (SELECT id, school, mainTag, CASE WHEN dt = DATE '2017-05-31' THEN v ELSE -v END AS c FROM s
      WHERE dt IN (DATE '2017-05-31', DATE '2017-05-30'))
SELECT 'school' AS level, school, mainTag, CAST(sum(c) AS BIGINT) AS number, count(DISTINCT nullif(id, 0)) AS n_courses
FROM d GROUP BY school, mainTag
UNION ALL SELECT 'category', NULL, mainTag, CAST(sum(c) AS BIGINT), count(DISTINCT nullif(id, 0)) FROM d GROUP BY mainTag
UNION ALL SELECT 'total', NULL, NULL, CAST(sum(c) AS BIGINT), count(DISTINCT nullif(id, 0)) FROM d HAVING count(*) > 0
"""


def growth_subtotals_by_school_query(spark: SparkSession, base: str) -> DataFrame:
    """Yesterday's growth by school and category, by category and in total."""
    return growth.growth_subtotals(snapshots_table(spark, base), FIELD, RUN_DATE, PERIOD_DAYS)


AS_OF_COURSE_GROWTH_SQL = """
WITH v AS (SELECT id, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS day,
                  first(learnNum ORDER BY recordDate DESC, learnNum DESC) AS value
           FROM course_snapshots WHERE id <> 0 AND learnNum IS NOT NULL GROUP BY 1, 2)
SELECT v.id, v.day, v.value, max(b.day) AS base_day, arg_max(b.value, b.day) AS base_value, abs(v.value - arg_max(b.value, b.day)) AS number
FROM v LEFT JOIN v b ON b.id = v.id AND b.day BETWEEN v.day - 4 AND v.day - 1
GROUP BY v.id, v.day, v.value
"""


def as_of_course_growth_query(spark: SparkSession, base: str) -> DataFrame:
    """Growth of every course and day over a day, or over up to three more where crawls are missing."""
    return growth.as_of_course_growth(snapshots_table(spark, base), FIELD, PERIOD_DAYS, tolerance=3)


# -- names and cohorts ---------------------------------------------------------------

COURSE_NAME_PERIODS_SQL = f"""
WITH g AS ({COURSE_DAILY_COUNTER_SERIES_SQL}),
n AS (SELECT id, CAST(recordDate + INTERVAL 16 HOUR AS DATE) AS day, recordDate AS t, trim(name) AS name
      FROM course_snapshots WHERE id <> 0 AND name IS NOT NULL),
e AS (SELECT id, first(name ORDER BY t, name) AS name FROM n GROUP BY id),
d AS (SELECT g.id, g.day, g.growth, coalesce(first(n.name ORDER BY t DESC, n.name), any_value(e.name)) AS name
      FROM g LEFT JOIN n ON n.id = g.id AND n.day <= g.day LEFT JOIN e ON e.id = g.id GROUP BY g.id, g.day, g.growth),
c AS (SELECT *, lag(name) OVER w IS DISTINCT FROM name AS renamed FROM d WINDOW w AS (PARTITION BY id ORDER BY day)),
p AS (SELECT *, sum(renamed::INT) OVER (PARTITION BY id ORDER BY day) AS period FROM c)
SELECT id, any_value(name) AS name, min(day) AS first_day, max(day) AS last_day, CAST(coalesce(sum(growth), 0) AS BIGINT) AS growth
FROM p GROUP BY id, period
"""


def course_name_periods_query(spark: SparkSession, base: str) -> DataFrame:
    """What each name brought a course: one series, split where the course was renamed."""
    return course_history.name_periods(snapshots_table(spark, base), FIELD)


COURSE_COHORT_GROWTH_SQL = f"""
WITH g AS ({COURSE_DAILY_COUNTER_SERIES_SQL}),
p AS (SELECT id, CAST(min(publishTime) AS DATE) AS published FROM course_snapshots WHERE id <> 0 GROUP BY id),
w AS (SELECT id, date_trunc('month', published) AS cohort, (day - published) // 7 AS week, growth
      FROM g JOIN p USING (id) WHERE growth IS NOT NULL AND day >= published)
SELECT CAST(cohort AS DATE) AS cohort, CAST(week AS INTEGER) AS week, count(DISTINCT id) AS n_courses,
       CAST(sum(growth) AS BIGINT) AS growth, sum(growth) / count(DISTINCT id) AS mean_growth
FROM w GROUP BY ALL
"""


def course_cohort_growth_query(spark: SparkSession, base: str) -> DataFrame:
    """How new courses take off: growth by week since publication, for each month of publication."""
    return course_history.cohort_growth(snapshots_table(spark, base), FIELD)


REPAIR_DAYS = 7

COUNTER_FALL_REPAIR_SQL = f"""
WITH k AS (SELECT DISTINCT id, recordDate AS t, learnNum AS v FROM course_snapshots WHERE id <> 0 AND learnNum IS NOT NULL),
l AS (SELECT k.id, k.t, k.v, max(o.v) AS after
      FROM k JOIN k o ON o.id = k.id AND o.t > k.t AND o.t <= k.t + INTERVAL {REPAIR_DAYS} DAY GROUP BY ALL),
r AS (SELECT l.id, l.t, l.v, max(o.v) AS was
      FROM l JOIN k o ON o.id = l.id AND o.t < l.t AND o.t >= l.t - INTERVAL {REPAIR_DAYS} DAY AND o.v <= l.after GROUP BY ALL)
SELECT s.id, name, mainTag, school, recordDate, publishTime, coalesce(was, learnNum) AS learnNum, likes, was IS NOT NULL AS repaired
FROM course_snapshots s LEFT JOIN r ON r.id = s.id AND r.t = s.recordDate AND r.v = s.learnNum AND r.was > r.v
"""


def counter_fall_repair_query(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots without short falls of the counter, stored as a table of their own that every growth report can read."""
    folder = job_dir(spark, "repaired-snapshots")
    repaired = snapshots.repair_counter_falls(snapshots_table(spark, base), FIELD, REPAIR_DAYS)
    repaired.select(*snapshots.SNAPSHOT_COLUMNS, "repaired").write.parquet(table_path(folder, "course_snapshots"))
    return snapshots_table(spark, folder)
