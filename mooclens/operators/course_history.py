"""Histories of single courses: their names over time, and how they take off after publication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mooclens.functions.dates import business_day, ntz_literal
from mooclens.operators.snapshots import daily_counter_series


def name_periods(df: DataFrame, field: str = "learnNum", ts_col: str = "recordDate") -> DataFrame:
    """``id, name, first_day, last_day, growth``: each course's days split where its name changed.

    The days run from the first to the last with a counter. A day has the latest name seen so far, or the course's
    earliest one before any was seen; of names seen at the same time the first in order counts, and spaces around a name
    don't. ``growth`` is signed, so that a course's periods add up to its last value minus its first. A name that
    returns starts a new period; a course without names has one period with a null name.

    Rows are combined to one for each course and day on which something was seen. Days between need no row: they change nothing.
    """
    ts, name, value = F.col(ts_col), F.trim("name"), F.col(field).cast("long")
    age = ntz_literal(dt.datetime(1970, 1, 1)) - ts  # the latest row has the smallest
    seen = df.where(F.col("id") != 0).groupBy("id", business_day(df, ts_col).alias("day")).agg(
        F.max(F.when(value.isNotNull(), F.struct(ts.alias("at"), value.alias("value"))))["value"].alias("value"),
        F.min(F.when(name.isNotNull(), F.struct(age.alias("age"), name.alias("name"))))["name"].alias("latest"),
        F.min(F.when(name.isNotNull(), F.struct(ts.alias("at"), name.alias("name"))))["name"].alias("earliest"))
    by_day = Window.partitionBy("id").orderBy("day")
    course = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    valued = F.when(F.col("value").isNotNull(), F.col("day"))
    days = seen.select(
        "id", "day", F.first(valued, True).over(course).alias("begin"), F.last(valued, True).over(course).alias("end"),
        F.coalesce(F.last("latest", True).over(by_day), F.first("earliest", True).over(course)).alias("name"),
        (F.col("value") - F.last("value", True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))).alias("growth"))
    days = days.where(F.col("day").between(F.col("begin"), F.col("end")))
    renamed = (~F.col("name").eqNullSafe(F.lag("name").over(by_day))).cast("int")
    periods = (days.withColumn("renamed", renamed).withColumn("period", F.sum("renamed").over(by_day))
                   .groupBy("id", "period").agg(F.first("name").alias("name"), F.min("day").alias("first_day"), F.max("end").alias("end"),
                                                F.coalesce(F.sum("growth"), F.lit(0)).alias("growth")))
    following = F.lead("first_day").over(Window.partitionBy("id").orderBy("first_day"))
    return periods.select("id", "name", "first_day", F.coalesce(F.date_sub(following, 1), "end").alias("last_day"), "growth")


def cohort_growth(df: DataFrame, field: str = "learnNum", ts_col: str = "recordDate") -> DataFrame:
    """``cohort, week, n_courses, growth, mean_growth``: counter growth by week since publication and month of publication.

    A course was published on the date of its earliest publish time; courses without one, and days before it, are
    left out. ``n_courses`` counts the courses with a day of known growth in the week. Each course's week is summed
    first, so no course is counted twice and one row for each of them moves.
    """
    published = (df.where((F.col("id") != 0) & F.col("publishTime").isNotNull())
                   .groupBy("id").agg(F.to_date(F.min("publishTime")).alias("published")))
    age = F.datediff("day", "published")
    weeks = (daily_counter_series(df, field, ts_col).where(F.col("growth").isNotNull()).join(published, "id").where(age >= 0)
             .groupBy("id", "published", F.floor(age / 7).cast("int").alias("week")).agg(F.sum("growth").alias("growth")))
    return (weeks.groupBy(F.trunc("published", "month").alias("cohort"), "week")
                 .agg(F.count("*").alias("n_courses"), F.sum("growth").alias("growth"))
                 .withColumn("mean_growth", F.col("growth") / F.col("n_courses")))
