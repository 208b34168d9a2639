"""Selections and hygiene over the course-snapshot table.

Filters are written against the bare timestamp column so they reach the
scan, and de-duplication or "latest row" logic is an aggregation, which
combines on the map side before any shuffle; a course that holds a large
share of all rows is therefore reduced per partition before it moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mooclens.functions.dates import (
    business_day,
    is_new_course,
    ntz_literal,
    on_business_days,
    to_date,
)

SNAPSHOT_COLUMNS = ("id", "name", "mainTag", "school", "recordDate", "publishTime", "learnNum", "likes")


def on_day_snapshots(df: DataFrame, day, ts_col: str = "recordDate") -> DataFrame:
    """Rows whose business day is ``day``: from the day before at 08:00:00 up to ``day`` 08:00:00."""
    return df.where(on_business_days(df, [day], ts_col))


def open_range_snapshots(df: DataFrame, lo, hi=None, ts_col: str = "recordDate") -> DataFrame:
    """Rows with ``lo < ts < hi``, both bounds strict, no hour shift.

    A date for ``lo`` with no ``hi`` means that date from 00:00:00 to 23:59:59.
    """
    if hi is None:
        d = to_date(lo)
        lo = dt.datetime.combine(d, dt.time())
        hi = dt.datetime.combine(d, dt.time(23, 59, 59))
    lo = lo if isinstance(lo, dt.datetime) else dt.datetime.fromisoformat(str(lo))
    hi = hi if isinstance(hi, dt.datetime) else dt.datetime.fromisoformat(str(hi))
    return df.where((F.col(ts_col) > ntz_literal(lo)) & (F.col(ts_col) < ntz_literal(hi)))


def new_courses(df: DataFrame, as_of, publish_col: str = "publishTime") -> DataFrame:
    """Distinct ``(id, name)`` having at least one row new as of ``as_of``."""
    return df.where(is_new_course(publish_col, as_of)).select("id", "name").distinct()


def quarantine_reason(field: str = "learnNum", publish_col: str = "publishTime"):
    return (F.when(F.col(field).isNull(), F.lit("null_counter"))
             .when(F.col(publish_col).isNull(), F.lit("null_publish_time")))


def tag_quarantine(df: DataFrame, field: str = "learnNum") -> DataFrame:
    """Every row plus ``reason``: null_counter, null_publish_time, or null for a clean row."""
    return df.withColumn("reason", quarantine_reason(field))


def dedup_snapshots(df: DataFrame) -> DataFrame:
    """One row per distinct full row; nulls compare equal, text compares exactly."""
    return df.distinct()


def last_snapshot_per_day(df: DataFrame, ts_col: str = "recordDate") -> DataFrame:
    """The latest row of each course and business day.

    ``max`` over a struct led by the timestamp is an ordinary aggregate, so
    partial aggregation keeps one candidate per key and partition.
    """
    latest = F.max(F.struct(F.col(ts_col).alias("ts"), "name", "mainTag", "learnNum", "likes"))
    return (df.groupBy("id", business_day(df, ts_col).alias("day"))
              .agg(latest.alias("_m"))
              .select("id", "day", F.col("_m.name").alias("name"), F.col("_m.mainTag").alias("mainTag"),
                      F.col("_m.ts").alias(ts_col), F.col("_m.learnNum").alias("learnNum"),
                      F.col("_m.likes").alias("likes")))


def renamed_courses(df: DataFrame) -> DataFrame:
    """Courses carrying two or more distinct non-null names (``id, n_names, names``).

    Distinct (id, name) pairs are formed first, so a course with very many
    rows only sends its distinct names to the final grouping.
    """
    pairs = df.where(F.col("name").isNotNull()).select("id", "name").distinct()
    return (pairs.groupBy("id").agg(F.array_sort(F.collect_list("name")).alias("names"))
                 .select("id", F.size("names").cast("int").alias("n_names"), "names")
                 .where(F.col("n_names") >= 2))


def daily_counter_series(df: DataFrame, field: str = "learnNum", ts_col: str = "recordDate") -> DataFrame:
    """``id, day, value, observed, growth`` for every day between a course's first and last observed day.

    A day's value is that of its latest snapshot (the largest on ties); a day without one repeats the value before
    it, with growth 0.  Rows without a course id (0) or counter don't count.  Days are aggregated before the window,
    so it sees one row per course and day.
    """
    latest = F.max(F.struct(F.col(ts_col).alias("ts"), F.col(field).cast("long").alias("value")))
    seen = (df.where((F.col("id") != 0) & F.col(field).isNotNull())
              .groupBy("id", business_day(df, ts_col).alias("seen")).agg(latest.alias("m"))
              .select("id", "seen", "m.value"))
    by_day = Window.partitionBy("id").orderBy("seen")
    runs = seen.select("*", F.lag("value").over(by_day).alias("before"), F.lead("seen").over(by_day).alias("next"))
    days = F.explode(F.sequence("seen", F.coalesce(F.date_sub("next", 1), "seen"))).alias("day")
    observed = F.col("day") == F.col("seen")
    return (runs.select("*", days)
                .select("id", "day", "value", observed.alias("observed"),
                        F.when(observed, F.col("value") - F.col("before")).otherwise(0).alias("growth")))


def recover_course_ids(df: DataFrame) -> DataFrame:
    """Every row plus ``recovered``; an id of 0 is replaced where name and publish time belong to exactly one course.

    Only rows without an id take part in the join, and the known courses are one row per name and publish time.
    """
    known = (df.where("id != 0 AND name IS NOT NULL AND publishTime IS NOT NULL").groupBy("name", "publishTime")
               .agg(F.min("id").alias("known"), F.max("id").alias("other")).where("known = other").drop("other"))
    lost = df.where("id = 0").join(known, ["name", "publishTime"], "left")
    columns = [c for c in df.columns if c != "id"]
    found = lost.select(F.coalesce("known", "id").alias("id"), *columns, F.col("known").isNotNull().alias("recovered"))
    return df.where("id != 0 OR id IS NULL").select("id", *columns, F.lit(False).alias("recovered")).unionByName(found)


def repair_counter_falls(df: DataFrame, field: str = "learnNum", days: int = 7, ts_col: str = "recordDate") -> DataFrame:
    """Every row plus ``repaired``; a counter read too low for a short time gets the value it had before it fell.

    Of the course's other rows at most ``days`` x 24 hours away, take the largest later value, and the largest earlier
    one not above it.  That earlier value replaces a smaller one.  So a lasting fall stays, and so does a single value
    too high.  All comparisons use the values as stored.  Rows without a course id (0, null), time or counter stay as they are.

    Only a fall needs the earlier values themselves, and falls are rare, so the window keeps two numbers for each row.  Rows
    without an id, which may be very many, don't take part in it.
    """
    known = F.coalesce((F.col("id") != 0) & F.col(ts_col).isNotNull() & F.col(field).isNotNull(), F.lit(False))
    seen = df.where(known).select("id", F.col(ts_col).alias("at"), F.col(field).alias("value")).distinct()
    frame = "OVER (PARTITION BY id ORDER BY at RANGE BETWEEN {} AND {})"
    step, span = "INTERVAL '0 00:00:00.000001' DAY TO SECOND", f"INTERVAL '{int(days)} 00:00:00' DAY TO SECOND"
    falls = seen.select(
        "*", F.expr("max(value) " + frame.format(f"{span} PRECEDING", f"{step} PRECEDING")).alias("before"),
        F.expr("max(value) " + frame.format(f"{step} FOLLOWING", f"{span} FOLLOWING")).alias("after"),
    ).where("before > value AND after > value")
    earlier = seen.select(F.col("id").alias("course"), F.col("at").alias("then"), F.col("value").alias("was"))
    near = ((F.col("id") == F.col("course")) & (F.col("then") < F.col("at")) & (F.col("then") >= F.col("at") - F.expr(span))
            & F.col("was").between(F.col("value"), F.col("after")))
    repairs = (falls.join(earlier, near).groupBy("id", "at", "value").agg(F.max("was").alias("was")).where("was > value")
                    .select(F.struct("id", "at", "value").alias("fall"), "was"))
    row, was = {c: F.col(f"row.`{c}`") for c in df.columns}, F.col("repair.was")
    own = F.struct(row["id"], row[ts_col].alias("at"), row[field].alias("value"))
    joined = df.where(known).alias("row").join(repairs.alias("repair"), own == F.col("repair.fall"), "left")
    values = [F.coalesce(was, column).alias(c) if c == field else column for c, column in row.items()]
    return (joined.select(*values, was.isNotNull().alias("repaired"))
                  .unionByName(df.where(~known).withColumn("repaired", F.lit(False))))
