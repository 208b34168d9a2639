"""Approximate aggregates with stated error bounds.

All of them are mergeable summaries: each partition builds a small
summary, summaries are combined after the shuffle, and no group is ever
gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mooclens.functions.dates import business_day

# Relative standard deviation asked of HyperLogLog++ for distinct counts: 1% keeps a 5% error bound
# five standard deviations away, with 2^14 registers per group.
DISTINCT_RSD = 0.01
# Stored daily sketches hold 2^14 registers: a merged range stays within 5% by over five standard deviations.
RANGE_LOG_REGISTERS = 14
# Accuracy of percentile_approx: rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10000


def active_courses_per_category_day(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct course ids per category and business day (``mainTag, day, estimated_courses``)."""
    return (df.groupBy("mainTag", business_day(df).alias("day"))
              .agg(F.approx_count_distinct("id", rsd).cast("double").alias("estimated_courses")))


def counter_percentiles_by_category(df: DataFrame, field: str = "learnNum", quantiles=(0.5, 0.9, 0.99),
                                    accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of a counter per category; values are taken from the data."""
    names = [f"p{round(q * 100)}" for q in quantiles]
    return (df.where(F.col(field).isNotNull())
              .groupBy("mainTag")
              .agg(F.percentile_approx(F.col(field).cast("long"), list(quantiles), accuracy).alias("_q"))
              .select("mainTag", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def approx_distinct(df: DataFrame, col: str, rsd: float = DISTINCT_RSD, name: str = "distinct_terms") -> DataFrame:
    """One row: the estimated number of distinct values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def frequent_items(df: DataFrame, col: str, support: float = 0.001) -> DataFrame:
    """``term, est_count``: the items that make up at least ``support`` of all rows, with their exact counts.

    Counts are combined before the shuffle, so one row for each distinct item and task moves.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("term")).agg(F.count("*").alias("n"))
    total = df.where(F.col(col).isNotNull()).select(F.count("*")).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total).select("term", F.col("n").cast("double").alias("est_count"))


def course_sketches(df: DataFrame, log_registers: int = RANGE_LOG_REGISTERS) -> DataFrame:
    """``mainTag, day, courses``: a HyperLogLog sketch of the course ids seen for a category on a business day.

    Snapshots without a course id (0) are left out. Sketches of the same day can be merged in any order.
    """
    return (df.where(F.col("id") != 0).groupBy("mainTag", business_day(df).alias("day"))
              .agg(F.hll_sketch_agg("id", log_registers).alias("courses")))


def active_courses_in_ranges(daily: DataFrame, lengths=(7, 31)) -> DataFrame:
    """``mainTag, day, days, estimated_courses``: distinct courses in the ``days`` days up to each day, from :func:`course_sketches`.

    Only the daily sketches are read. A course seen on several days counts once.
    """
    by_day = Window.partitionBy("mainTag").orderBy(F.unix_date("day"))
    ranges = [F.struct(F.lit(n).alias("days"), F.hll_sketch_estimate(F.hll_union_agg("courses").over(by_day.rangeBetween(1 - n, 0)))
                       .cast("double").alias("estimated_courses")) for n in lengths]
    return daily.withColumn("r", F.array(*ranges)).select("mainTag", "day", F.inline("r"))
