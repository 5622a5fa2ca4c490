"""De-duplication and data-quality primitives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with NULL in any required column (three-valued logic made explicit)."""
    return df.where(any_null(required))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Keys seen more than once with their row counts; NULL is a value of its own.

    ``groupBy`` already treats NULLs as one group and combines counts map-side,
    so a hot key costs one partial count per task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def keep_latest(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str]) -> DataFrame:
    """The newest row per key: greatest ``order_desc`` values in turn, NULLs last.

    Written as a ``max`` over a struct of the ordering columns followed by the
    row, which Spark aggregates partially on each task (map-side combine), so
    a key holding a third of the rows never has to be sorted in one task the
    way a ``row_number`` window would.  A struct orders NULL fields first, so
    ``max`` prefers non-NULL values, which is "NULLs last" for a descending
    order.  Rows tying on every ordering column are broken by the remaining
    columns, which makes the pick deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_desc]
    packed = F.struct(*[F.col(c).alias(c) for c in order_desc], *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_ww_best"))
    return best.select(*keys, *[F.col(f"_ww_best.{c}").alias(c) for c in list(order_desc) + rest]).select(*df.columns)


def range_violation(col: str, lo, hi) -> Column:
    """True when the value is outside [lo, hi]; NULL counts as no violation."""
    return F.coalesce(~F.col(col).between(lo, hi), F.lit(False))


def range_violations(df: DataFrame, col: str, lo=0, hi=2000) -> DataFrame:
    """Rows whose value is below ``lo`` or above ``hi`` (both bounds valid, NULL passes)."""
    return df.where(range_violation(col, lo, hi))


def future_violations(df: DataFrame, col: str, as_of) -> DataFrame:
    """Rows dated after ``as_of``."""
    return df.where(F.col(col) > F.lit(as_of))


def missing_from(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``a`` with no row of ``b`` on ``keys`` (NOT EXISTS), as a left anti join."""
    return a.join(b.select(*keys).distinct(), list(keys), "left_anti")
