"""Students and their course results."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mooclens.storage import stored


def student_report(students: DataFrame, scores: DataFrame) -> DataFrame:
    """``SNO, SNAME, n_courses, mean_points`` for every student, also those without scores.

    Student numbers compare without trailing spaces and course codes without case; a course counts with its best
    result.  The mean leaves out courses without points.
    """
    courses = (scores.where(F.col("COURSE").isNotNull())
                     .groupBy(F.rtrim("SNO").alias("number"), F.lower("COURSE").alias("course"))
                     .agg(F.max("POINTS").cast("double").alias("points")))
    results = courses.groupBy("number").agg(F.count("course").alias("n"), F.avg("points").alias("mean_points"))
    return (students.join(results, F.rtrim("SNO") == F.col("number"), "left")
                    .select("SNO", "SNAME", F.coalesce("n", F.lit(0)).cast("long").alias("n_courses"), "mean_points"))


def scores_of_unknown_students(students: DataFrame, scores: DataFrame) -> DataFrame:
    """Score rows whose student number no student has."""
    known = students.select(F.rtrim("SNO").alias("number"))
    return scores.join(known, F.rtrim("SNO") == F.col("number"), "left_anti")


def taken_together(scores: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """``taken, suggested, n_students, confidence, lift``: students who take all courses of a set also take one more.

    ``n_students`` take all of them: at least the share ``min_support`` of all students, and ``min_confidence`` of those
    who take the set. ``lift`` compares that share with the one among all students.  A student takes a course with any
    score row, also without points.  Numbers compare without trailing spaces and course codes without case.

    Each student becomes one row with a set of courses, which repeated results cannot lengthen.
    """
    students = (scores.where(F.col("SNO").isNotNull()).groupBy(F.rtrim("SNO").alias("number"))
                      .agg(F.collect_set(F.upper("COURSE")).alias("courses")))
    students = stored(students, "student-courses")
    total = students.count()
    least = max(1, math.ceil(min_support * total))
    if least > 1 and (least - 1) / total >= min_support:  # the product may be rounded up
        least -= 1
    # half a student below the least number, so that no rounding decides about it
    model = FPGrowth(itemsCol="courses", minSupport=(least - 0.5) / max(total, 1)).fit(students)
    # the model searches for its sets anew each time they are read, and its own rules read them twice
    sets = stored(model.freqItemsets.select(F.array_sort("items").alias("courses"), "freq"), "course-sets")
    rules = (sets.where(F.size("courses") > 1)
                 .select(F.explode("courses").alias("suggested"), "courses", F.col("freq").alias("n_students"))
                 .select(F.array_remove("courses", F.col("suggested")).alias("taken"), "suggested", "n_students"))
    shares = sets.where(F.size("courses") == 1).select(F.col("courses")[0].alias("suggested"), (F.col("freq") / total).alias("share"))
    return (rules.join(sets.select(F.col("courses").alias("taken"), "freq"), "taken")
                 .withColumn("confidence", F.col("n_students") / F.col("freq"))
                 .where(F.col("confidence") >= min_confidence)
                 .join(shares, "suggested")
                 .select("taken", "suggested", "n_students", "confidence", (F.col("confidence") / F.col("share")).alias("lift")))
