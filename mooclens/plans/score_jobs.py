"""Score reports over a folder holding ``students`` and ``scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mooclens.operators import scores as sc
from mooclens.sources.tables import read_table
from mooclens.storage import job_dir

STUDENT_SCORE_REPORT_SQL = """
WITH c AS (SELECT rtrim(SNO) AS number, lower(COURSE) AS course, max(POINTS) AS points
           FROM scores WHERE COURSE IS NOT NULL GROUP BY 1, 2)
SELECT s.SNO, s.SNAME, coalesce(n, 0) AS n_courses, mean_points
FROM students s LEFT JOIN (SELECT number, count(*) AS n, avg(CAST(points AS DOUBLE)) AS mean_points FROM c GROUP BY 1) r
     ON rtrim(s.SNO) = r.number
"""


def student_score_report_query(spark: SparkSession, base: str) -> DataFrame:
    """Courses taken and mean result per student; scores of unknown students go to a table of their own."""
    students, scores = read_table(spark, base, "students"), read_table(spark, base, "scores")
    sc.scores_of_unknown_students(students, scores).write.parquet(job_dir(spark, "unknown-student-scores"))
    return sc.student_report(students, scores)


def courses_taken_together_query(spark: SparkSession, base: str) -> DataFrame:
    """Rules for suggesting a next course: what at least 30 % of the students who took the same courses take as well."""
    return sc.taken_together(read_table(spark, base, "scores"), min_support=0.01, min_confidence=0.3)
