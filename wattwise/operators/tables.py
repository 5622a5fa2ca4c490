"""Table shaping: conform rows to a declared schema and name queries as views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Rows in the declared column order and types; absent columns take their
    default (or NULL), and a NULL in a column with a default takes the default."""
    defaults = defaults or {}
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        if f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]))
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so that SQL and later queries can refer to it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def sort_bounded(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose row count is bounded by its grouping domain (years
    x territories, plans, campaigns, months).

    Its rows are gathered into one partition and sorted there, which avoids
    the sampling job of a range-partitioned global sort.  Use it only after
    an aggregation to such a domain; large results use ``orderBy``.
    """
    return df.coalesce(1).sortWithinPartitions(*order)
