"""Growth of cumulative counters, by category, by course and by new course.

A snapshot row carries cumulative counters (``learnNum``, ``likes``) of a
course at crawl time.  Growth compares a business day ``D`` with the day
``D - T`` (``T`` = 1, 7 or 31 for day, week and month reports; any T >= 1
works).  Three families of reports exist:

* history reports, for every day of the table:
  - by category: the signed change of the day's summed counter (one row per
    category and day having totals on both days);
  - by course and name: every snapshot paired with every snapshot of the
    same course and name exactly T business days earlier, absolute change;
* one-day reports for yesterday (``run_date - 1``): the absolute difference
  of the two days' sums per key, where a day without rows counts 0.

All reports are declarative aggregations and joins.  Several periods are
computed in one pass (one scan, one shuffle), and the single-period
functions are that pass with one period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mooclens.functions.dates import (
    business_day,
    check_period,
    format_day,
    is_new_course,
    ntz_literal,
    on_business_days,
    period_name,
    stamp_day,
    to_date,
)

DEFAULT_FIELD = "learnNum"
CATEGORY = "mainTag"
COURSE_KEYS = ("id", "name")
TS = "recordDate"
PUBLISH = "publishTime"
TOTAL_COUNTER = "learnNum"


def _counter(field: str) -> Column:
    """The analysed counter truncated to a whole number."""
    return F.col(field).cast("long")


def _periods(periods) -> list[int]:
    if isinstance(periods, int):
        periods = [periods]
    out = [check_period(t) for t in periods]
    if not out:
        raise ValueError("at least one period is needed")
    return sorted(set(out))


# ---------------------------------------------------------------------------
# Totals
# ---------------------------------------------------------------------------

def daily_totals(df: DataFrame, keys: Sequence[str] = (CATEGORY,), field: str = DEFAULT_FIELD,
                 ts_col: str = TS) -> DataFrame:
    """Sum of ``field`` per key and business day over the whole table.

    Columns: ``*keys, day, total``.  Nulls are ignored and a group of only
    nulls has a null total.  Null keys form their own group.
    """
    keys = list(keys)
    return (df.select(*keys, business_day(df, ts_col).alias("day"), _counter(field).alias("_v"))
              .groupBy(*keys, "day")
              .agg(F.sum("_v").alias("total")))


def one_day_totals(df: DataFrame, day, keys: Sequence[str] = (CATEGORY,), field: str = DEFAULT_FIELD,
                   ts_col: str = TS) -> DataFrame:
    """Sum of ``field`` per key over the rows of one business day (``*keys, total``)."""
    keys = list(keys)
    return (df.where(on_business_days(df, [day], ts_col))
              .groupBy(*keys)
              .agg(F.sum(_counter(field)).alias("total")))


# ---------------------------------------------------------------------------
# History reports
# ---------------------------------------------------------------------------

def category_growth_history_periods(df: DataFrame, field: str = DEFAULT_FIELD, periods=(1, 7, 31),
                                    ts_col: str = TS, key: str = CATEGORY) -> DataFrame:
    """Category growth over the whole history for several periods at once.

    Columns: ``T, name, recordDate, number, record_datetime, total_num``.
    The daily totals are small (categories x days); the look-back uses one
    window with a range frame per period, so a missing day yields no row.
    """
    periods = _periods(periods)
    totals = daily_totals(df, [key], field, ts_col).where(F.col("total").isNotNull())
    order = Window.partitionBy(key).orderBy(F.unix_date("day"))
    earlier = [F.max("total").over(order.rangeBetween(-t, -t)).alias(f"_prev{t}") for t in periods]
    shifted = totals.select(key, "day", "total", *earlier)
    pairs = F.explode(F.array(*[F.struct(F.lit(t).alias("T"), F.col(f"_prev{t}").alias("prev"))
                                for t in periods])).alias("p")
    return (shifted.select(key, "day", "total", pairs)
                   .where(F.col("p.prev").isNotNull())
                   .select(F.col("p.T").alias("T"),
                           F.col(key).alias("name"),
                           format_day(F.col("day")).alias("recordDate"),
                           (F.col("total") - F.col("p.prev")).alias("number"),
                           stamp_day(F.col("day")).alias("record_datetime"),
                           F.col("total").alias("total_num")))


def category_growth_history(df: DataFrame, field: str = DEFAULT_FIELD, T: int = 1,
                            ts_col: str = TS) -> DataFrame:
    """Signed change of each category's daily total against T days earlier.

    Columns: ``name, recordDate, number, record_datetime, total_num``.
    """
    return category_growth_history_periods(df, field, [check_period(T)], ts_col).drop("T")


def course_growth_pairs(df: DataFrame, field: str = DEFAULT_FIELD, periods=(1, 7, 31),
                        as_of=None, new_only: bool = False, ts_col: str = TS,
                        keys: Sequence[str] = COURSE_KEYS) -> DataFrame:
    """Every snapshot paired with each snapshot of the same course and name T days earlier.

    One equi-join covers all periods: the earlier side is repeated once per
    period with its day moved forward by T, and joined on (id, name, day)
    with null-safe key equality.  ``m`` and ``n`` rows on the two days give
    ``m x n`` pairs, as the report requires.

    Columns: ``T, courseId, courseName, recordDate, number, record_datetime,
    total_num, both_new``; ``both_new`` is true when both rows are new as of
    ``as_of`` (always true when ``as_of`` is None).  With ``new_only`` the
    old rows are removed before the join.
    """
    periods = _periods(periods)
    keys = list(keys)
    new_flag = is_new_course(PUBLISH, as_of) if as_of is not None else F.lit(True)
    base = df
    if new_only:
        if as_of is None:
            raise ValueError("new_only needs as_of")
        base = base.where(new_flag)
    base = base.select(*keys, business_day(df, ts_col).alias("day"), _counter(field).alias("v"),
                       F.col(TOTAL_COUNTER).cast("long").alias("total_num"), new_flag.alias("is_new"))
    later = base.alias("c")
    earlier = (base.select(*keys, "v", "is_new",
                           F.explode(F.array(*[F.lit(t) for t in periods])).alias("T"), "day")
                   .select(*keys, "v", "is_new", "T", F.date_add("day", F.col("T")).alias("day"))
                   .alias("p"))
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys] + [F.col("c.day") == F.col("p.day")]
    joined = later.join(earlier, cond, "inner")
    return joined.select(
        F.col("p.T").alias("T"),
        F.col(f"c.{keys[0]}").alias("courseId"),
        F.col(f"c.{keys[1]}").alias("courseName"),
        format_day(F.col("c.day")).alias("recordDate"),
        F.abs(F.col("c.v") - F.col("p.v")).alias("number"),
        stamp_day(F.col("c.day")).alias("record_datetime"),
        F.col("c.total_num").alias("total_num"),
        (F.col("c.is_new") & F.col("p.is_new")).alias("both_new"),
    )


def course_growth_history(df: DataFrame, field: str = DEFAULT_FIELD, T: int = 1,
                          ts_col: str = TS) -> DataFrame:
    """Absolute change of each snapshot against every snapshot of its course and name T days earlier.

    Columns: ``courseId, courseName, recordDate, number, record_datetime, total_num``;
    ``total_num`` is the later row's learner count whatever ``field`` is.
    """
    return (course_growth_pairs(df, field, [check_period(T)], ts_col=ts_col)
            .drop("T", "both_new"))


def new_course_growth_history(df: DataFrame, field: str = DEFAULT_FIELD, T: int = 1,
                              as_of=None, ts_col: str = TS) -> DataFrame:
    """The course history restricted to rows new as of ``as_of`` (default today), on both sides."""
    as_of = to_date(as_of) if as_of is not None else dt.date.today()
    return (course_growth_pairs(df, field, [check_period(T)], as_of=as_of, new_only=True, ts_col=ts_col)
            .drop("T", "both_new"))


# ---------------------------------------------------------------------------
# One-day reports
# ---------------------------------------------------------------------------

def _pair_days(run_date, periods) -> tuple[dt.date, dict[int, dt.date]]:
    later = to_date(run_date) - dt.timedelta(days=1)
    return later, {t: later - dt.timedelta(days=t) for t in periods}


def growth_on_day_periods(df: DataFrame, keys: Sequence[str], field: str = DEFAULT_FIELD,
                          run_date=None, periods=(1, 7, 31), new_as_of=None, ts_col: str = TS,
                          with_category: bool = False) -> DataFrame:
    """Yesterday's growth per key for several periods, from one scan and one aggregation.

    ``D = run_date - 1`` and ``E = D - T``.  Per key with a row on D or E:
    ``number = |sum over D rows - sum over E rows|``; a day without rows
    counts 0, nulls are ignored, and the number is null when every value is
    null.  The scan keeps only the rows of the needed days through range
    predicates on the bare timestamp.

    Columns: ``*keys, T, new_only, number`` and, with ``with_category``,
    ``category`` = smallest non-null category of the key's rows on D or E.
    Rows with ``new_only`` true count only rows that are new as of
    ``new_as_of`` and appear only when ``new_as_of`` is given.
    """
    periods = _periods(periods)
    keys = list(keys)
    later, earlier = _pair_days(run_date if run_date is not None else dt.date.today(), periods)
    new_flag = is_new_course(PUBLISH, new_as_of) if new_as_of is not None else None
    cols = [*keys, business_day(df, ts_col).alias("day"), _counter(field).alias("v")]
    if new_flag is not None:
        cols.append(new_flag.alias("is_new"))
    if with_category:
        cols.append(F.col(CATEGORY).alias("_cat"))
    base = df.where(on_business_days(df, [later, *earlier.values()], ts_col)).select(*cols)

    day, v = F.col("day"), F.col("v")
    variants = [(False, F.lit(True))]
    if new_flag is not None:
        variants.append((True, F.col("is_new")))
    aggs, slots = [], []
    for t in periods:
        e = earlier[t]
        in_pair = day.isin(later, e)
        for new_only, keep in variants:
            tag = f"{t}_{int(new_only)}"
            aggs.append(F.max(in_pair & keep).alias(f"_has{tag}"))
            aggs.append(F.abs(F.sum(F.when(keep & (day == F.lit(later)), v)
                                     .when(keep & (day == F.lit(e)), -v))).alias(f"_num{tag}"))
            slots.append((t, new_only, tag))
    if with_category:
        aggs.append(F.min("_cat").alias("category"))
    grouped = base.groupBy(*keys).agg(*aggs)
    slot = F.explode(F.array(*[F.struct(F.lit(t).alias("T"), F.lit(new_only).alias("new_only"),
                                        F.col(f"_has{tag}").alias("has"), F.col(f"_num{tag}").alias("number"))
                               for t, new_only, tag in slots])).alias("s")
    extra = ["category"] if with_category else []
    return (grouped.select(*keys, *extra, slot)
                   .where(F.col("s.has"))
                   .select(*keys, F.col("s.T").alias("T"), F.col("s.new_only").alias("new_only"),
                           F.col("s.number").alias("number"), *extra))


def category_growth_on_day(df: DataFrame, field: str = DEFAULT_FIELD, run_date=None, T: int = 1,
                           ts_col: str = TS) -> DataFrame:
    """Yesterday's absolute growth of each category's summed counter (``name, recordDate, number``)."""
    run = to_date(run_date) if run_date is not None else dt.date.today()
    return (growth_on_day_periods(df, [CATEGORY], field, run, [check_period(T)], ts_col=ts_col)
            .select(F.col(CATEGORY).alias("name"), format_day(F.lit(run)).alias("recordDate"), "number"))


def course_growth_on_day(df: DataFrame, field: str = DEFAULT_FIELD, run_date=None, T: int = 1,
                         ts_col: str = TS) -> DataFrame:
    """Yesterday's absolute growth per course and name (``courseId, courseName, recordDate, number``)."""
    run = to_date(run_date) if run_date is not None else dt.date.today()
    return (growth_on_day_periods(df, COURSE_KEYS, field, run, [check_period(T)], ts_col=ts_col)
            .select(F.col("id").alias("courseId"), F.col("name").alias("courseName"),
                    format_day(F.lit(run)).alias("recordDate"), "number"))


def new_course_growth_on_day(df: DataFrame, field: str = DEFAULT_FIELD, run_date=None, T: int = 1,
                             as_of=None, ts_col: str = TS) -> DataFrame:
    """Yesterday's growth per course counting only rows new as of ``as_of`` (default ``run_date``)."""
    run = to_date(run_date) if run_date is not None else dt.date.today()
    as_of = to_date(as_of) if as_of is not None else run
    df = df.where(is_new_course(PUBLISH, as_of))
    return (growth_on_day_periods(df, COURSE_KEYS, field, run, [check_period(T)], ts_col=ts_col)
            .select(F.col("id").alias("courseId"), F.col("name").alias("courseName"),
                    format_day(F.lit(run)).alias("recordDate"), "number"))


def top_growing_courses(df: DataFrame, field: str = DEFAULT_FIELD, run_date=None, T: int = 1,
                        k: int = 10, ts_col: str = TS) -> DataFrame:
    """The k courses with the largest one-day growth (``rank, courseId, courseName, number``).

    Ordered by number descending, then id, then name (nulls last).  Only k
    rows ever leave the per-partition top-k, so the final numbering runs on
    k rows.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    top = (course_growth_on_day(df, field, run_date, T, ts_col)
           .where(F.col("number").isNotNull())
           .orderBy(F.col("number").desc(), F.col("courseId").asc(), F.col("courseName").asc_nulls_last())
           .limit(k))
    order = Window.orderBy(F.col("number").desc(), F.col("courseId").asc(), F.col("courseName").asc_nulls_last())
    return top.select(F.row_number().over(order).alias("rank"), "courseId", "courseName", "number")


def course_growth_quantiles_on_day(df: DataFrame, field: str = DEFAULT_FIELD, run_date=None, T: int = 1,
                                   quantiles=(0.5, 0.9), accuracy: int = 10000,
                                   ts_col: str = TS) -> DataFrame:
    """Approximate quantiles of yesterday's per-course growth within each category.

    A course belongs to the smallest non-null category of its rows on the
    two days.  ``percentile_approx`` merges per-partition sketches, so a
    large category is never gathered into one task.
    """
    run = to_date(run_date) if run_date is not None else dt.date.today()
    growth = (growth_on_day_periods(df, COURSE_KEYS, field, run, [check_period(T)], ts_col=ts_col,
                                    with_category=True)
              .where(F.col("number").isNotNull()))
    q = F.percentile_approx("number", list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    return (growth.groupBy(F.col("category").alias(CATEGORY)).agg(q.alias("_q"))
                  .select(CATEGORY, *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)]))


# ---------------------------------------------------------------------------
# Change between two calendar dates
# ---------------------------------------------------------------------------

def open_day_range(ts_col: str, day) -> Column:
    """Strictly inside ``day`` 00:00:00 and ``day`` 23:59:59, with no hour shift."""
    d = to_date(day)
    lo = dt.datetime.combine(d, dt.time())
    hi = dt.datetime.combine(d, dt.time(23, 59, 59))
    return (F.col(ts_col) > ntz_literal(lo)) & (F.col(ts_col) < ntz_literal(hi))


def category_change_between(df: DataFrame, earlier_day, later_day, field: str = DEFAULT_FIELD,
                            ts_col: str = TS) -> DataFrame:
    """Signed change of each category's summed counter from one date to a later one.

    Columns ``category, change``.  Only categories with a row on the later
    date appear; the change is null when the earlier date has no row or
    either date has only null values.
    """
    on1, on2 = open_day_range(ts_col, earlier_day), open_day_range(ts_col, later_day)
    v = _counter(field)
    return (df.where(on1 | on2)
              .groupBy(F.col(CATEGORY).alias("category"))
              .agg(F.sum(F.when(on2, v)).alias("_s2"), F.sum(F.when(on1, v)).alias("_s1"),
                   F.max(on2).alias("_has2"))
              .where(F.col("_has2"))
              .select("category", (F.col("_s2") - F.col("_s1")).alias("change")))


def period_table(entity: str, days: int, field: str) -> str:
    """Report table name: ``course_analysis.{entity}_per_{period}_{field}``."""
    return f"course_analysis.{entity}_per_{period_name(days)}_{field}"


def growth_subtotals(df: DataFrame, field: str = DEFAULT_FIELD, run_date=None, T: int = 1, ts_col: str = TS) -> DataFrame:
    """``level, school, mainTag, number, n_courses``: yesterday's signed growth by school and category, by category, in total.

    All levels come from one pass. ``level`` tells a subtotal from a row whose school or category is null; each
    level's numbers add up to the total. ``n_courses`` counts ids other than 0.
    """
    later, earlier = _pair_days(run_date if run_date is not None else dt.date.today(), _periods(T))
    rows = df.where(on_business_days(df, [later, *earlier.values()], ts_col)).select(
        "school", CATEGORY, "id", (_counter(field) * F.when(business_day(df, ts_col) == F.lit(later), 1).otherwise(-1)).alias("change"))
    level = F.when(F.grouping("school") == 0, "school").when(F.grouping(CATEGORY) == 0, "category").otherwise("total")
    school, category = F.col("school"), F.col(CATEGORY)
    return rows.groupingSets([[school, category], [category], []], school, category).agg(
        level.alias("level"), F.sum("change").alias("number"),
        F.count_distinct(F.when(F.col("id") != 0, F.col("id"))).alias("n_courses")).select("level", "school", CATEGORY, "number", "n_courses")


def as_of_course_growth(df: DataFrame, field: str = DEFAULT_FIELD, T: int = 1, tolerance: int = 3, ts_col: str = TS) -> DataFrame:
    """``id, day, value, base_day, base_value, number``: growth over ``T`` days although crawls are missing.

    The base is the course's latest value ``T`` days before or up to ``tolerance`` days earlier; without one the last
    three columns are null. A day's value is that of its latest row, the largest if several share the time.
    """
    if tolerance < 0:
        raise ValueError(f"tolerance must be 0 or more, got {tolerance}")
    T = check_period(T)
    rows = df.where((F.col("id") != 0) & _counter(field).isNotNull())
    values = (rows.groupBy("id", business_day(rows, ts_col).alias("day"))
                  .agg(F.max(F.struct(F.col(ts_col).alias("at"), _counter(field).alias("value")))["value"].alias("value")))
    before = Window.partitionBy("id").orderBy(F.unix_date("day")).rangeBetween(-(T + tolerance), -T)
    return values.withColumn("base", F.last(F.struct("day", "value")).over(before)).select(
        "id", "day", "value", F.col("base.day").alias("base_day"), F.col("base.value").alias("base_value"),
        F.abs(F.col("value") - F.col("base.value")).alias("number"))
