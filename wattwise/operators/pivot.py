"""Pivots and ordered string lists."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_name_for(value: str) -> str:
    """Column name for a pivot value: lower case, runs of blanks as one underscore."""
    return re.sub(r"\s+", "_", value.strip().lower())


def pivot(df: DataFrame, keys: Sequence[str], column: str, value: str, values: Sequence[str],
          fill=None, out_type: str | None = None) -> DataFrame:
    """One column per listed value of ``column`` holding the sum of ``value``.

    Values match case-insensitively.  ``fill=None`` uses Spark's pivot, which
    leaves a value without rows NULL; a fill value uses conditional sums
    (``sum(when(c = x, v) else fill)``), which give ``fill`` instead.  Both
    run as one hash aggregate with partial sums on every task.
    """
    names = []
    for v in values:
        n = column_name_for(v)
        if n not in names:
            names.append(n)
    key = F.lower(F.trim(F.col(column)))
    lowered = [v.strip().lower() for v in values]
    if fill is None:
        base = df.withColumn("_ww_pv", key)
        out = base.groupBy(*keys).pivot("_ww_pv", list(dict.fromkeys(lowered))).agg(F.sum(value))
        out = out.select(*keys, *[F.col(f"`{lv}`").alias(column_name_for(lv)) for lv in dict.fromkeys(lowered)])
    else:
        aggs = []
        for lv in dict.fromkeys(lowered):
            aggs.append(F.sum(F.when(key == lv, F.col(value)).otherwise(F.lit(fill))).alias(column_name_for(lv)))
        out = df.groupBy(*keys).agg(*aggs)
    if out_type:
        out = out.select(*keys, *[F.col(n).cast(out_type).alias(n) for n in names])
    return out


def pivot_values_from(dim: DataFrame, column: str) -> list[str]:
    """The distinct, sorted values of a dimension column, for a pivot's columns.

    This is the one place a result comes back to the driver: the column list
    of a pivot must be known to plan it.  A dimension with more values than
    Spark's own bound, ``spark.sql.pivotMaxValues``, is refused.
    """
    limit = int(dim.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        dim.where(F.col(column).isNotNull()).select(column).distinct()
        .orderBy(column).limit(limit + 1).collect()
    )
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values; too many pivot columns")
    return [r[0] for r in rows]


def string_list(df: DataFrame, keys: Sequence[str], text: Column, order_by: Sequence[Column],
                sep: str = ",", name: str = "list") -> DataFrame:
    """Per group, the non-NULL ``text`` values joined by ``sep`` in ``order_by``
    order; NULL for a group with no values."""
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_by)], text.alias("_t"))
    agg = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.when(text.isNotNull(), packed))).alias("_ww_l"))
    joined = F.array_join(F.transform("_ww_l", lambda s: s["_t"]), sep)
    return agg.select(*keys, F.when(F.size("_ww_l") > 0, joined).alias(name))
