"""Business calendar and business-day counts.

A per-row count of calendar days between two dates is a range join.  Instead
the calendar carries ``cum``, the number of business days up to and
including each date.  These counts travel as one array, looked up by day
number, so rows are not joined at all.  Its size is bounded by the calendar's
span and not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Fixed-date holidays as (month, day): New Year's Day, Independence Day, Christmas Day.
DEFAULT_HOLIDAYS = ((1, 1), (7, 4), (12, 25))


def calendar(spark: SparkSession, start: dt.date | Column, end: dt.date | Column,
             holidays: Sequence[tuple[int, int]] = DEFAULT_HOLIDAYS, bounds: DataFrame | None = None) -> DataFrame:
    """One row per date in [start, end]: weekend flag (Saturday, Sunday) and holiday flag.

    ``start``/``end`` are dates, or columns of the one-row ``bounds`` frame.
    """
    if bounds is None:
        bounds = spark.range(1).select(F.lit(start).alias("_s"), F.lit(end).alias("_e"))
    else:
        bounds = bounds.select(start.alias("_s"), end.alias("_e"))
    days = bounds.select(F.explode(F.sequence("_s", "_e", F.expr("INTERVAL 1 DAY"))).alias("date_value"))
    dow = F.dayofweek("date_value")  # 1 = Sunday, 7 = Saturday
    is_holiday = F.lit(False)
    for m, d in holidays:
        is_holiday = is_holiday | ((F.month("date_value") == m) & (F.dayofmonth("date_value") == d))
    return days.select(
        "date_value",
        F.when(dow.isin(1, 7), 1).otherwise(0).cast("int").alias("weekend_flag"),
        F.when(is_holiday, 1).otherwise(0).cast("int").alias("holiday_flag"),
    )


def cumulative_calendar(cal: DataFrame) -> DataFrame:
    """Adds ``is_business`` and ``cum``; the window runs over the calendar's
    days only (one row per day), so its single partition is bounded."""
    biz = ((F.col("weekend_flag") == 0) & (F.col("holiday_flag") == 0)).cast("int")
    w = Window.orderBy("date_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cal.withColumn("is_business", biz).withColumn("cum", F.sum("is_business").over(w))


def with_business_days(df: DataFrame, start: str, end: str, cal: DataFrame, name: str = "business_days") -> DataFrame:
    """Business days from ``start`` to ``end``, both included, counting only
    days inside the calendar; 0 when the end is NULL or before the start."""
    by_day = F.array_sort(F.collect_list(F.struct("date_value", "cum")))
    whole = cumulative_calendar(cal).agg(F.min("date_value").alias("first"), F.transform(by_day, lambda d: d["cum"]).alias("cum"))
    days = whole.select(F.struct("first", "cum")).scalar()  # worked out once, however often it is named
    low = F.greatest(F.datediff(start, days["first"]), F.lit(0))
    high = F.least(F.datediff(end, days["first"]), F.size(days["cum"]) - 1)
    before = F.coalesce(F.get(days["cum"], low - 1), F.lit(0))
    given = F.col(start).isNotNull() & F.col(end).isNotNull() & (high >= low)
    return df.withColumn(name, F.coalesce(F.when(given, F.get(days["cum"], high) - before), F.lit(0)).cast("int"))
