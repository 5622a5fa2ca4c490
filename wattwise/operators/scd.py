"""Slowly changing dimensions, change extraction, surrogate keys and upserts.

Parquet files are immutable, so each function returns the *next snapshot* of
the table; the caller writes it to a new version and publishes it
(``sources.sinks.publish_snapshot``).  All joins are on the business key, so
the work is spread by key; staging is reduced to one row per key first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.functions import null_safe_differs
from wattwise.operators.ranking import positions

FIRST_LOAD = dt.datetime(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)


def high_water_mark(target: DataFrame, ts: str, sentinel: dt.datetime = FIRST_LOAD) -> Column:
    """The target's greatest timestamp (``sentinel`` when empty), as a scalar subquery."""
    return target.select(F.coalesce(F.max(ts), F.lit(sentinel).cast("timestamp_ntz"))).scalar()


def extract_changes(source: DataFrame, target: DataFrame, ts: str) -> DataFrame:
    """Source rows strictly newer than the target's high-water mark (NULL timestamps skipped)."""
    return source.where(F.col(ts) > high_water_mark(target, ts))


def latest_per_key(staged: DataFrame, key: str, ts: str) -> DataFrame:
    """One row per key: its newest row.  Exact repeats count once; a key whose
    newest timestamp carries two different rows is ambiguous and left out."""
    rows = staged.distinct()
    newest = rows.groupBy(key).agg(F.max(ts).alias("_ww_m"))
    cand = rows.join(newest, [rows[key] == newest[key], rows[ts] == newest["_ww_m"]], "inner").drop(newest[key])
    cols = [c for c in staged.columns if c != key]
    picked = cand.groupBy(key).agg(
        F.count(F.lit(1)).alias("_ww_n"), F.max(F.struct(*[F.col(c) for c in cols])).alias("_ww_r")
    )
    return picked.where(F.col("_ww_n") == 1).select(key, *[F.col(f"_ww_r.{c}").alias(c) for c in cols])


def assign_keys(new_rows: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Give new rows unique surrogate keys above the existing maximum, numbered
    in ``order_by`` order with distributed exact positions."""
    base = existing.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    numbered = positions(new_rows, [F.col(c).asc() for c in order_by], "_ww_pos")
    return numbered.withColumn(key, (base + F.col("_ww_pos")).cast("bigint")).drop("_ww_pos")


def _current_row(dim: DataFrame, key: str, flag: str) -> DataFrame:
    """The current ('Y') row with the latest start date, per key."""
    cur = dim.where(F.col(flag) == "Y")
    cols = [c for c in dim.columns if c != key]
    best = cur.groupBy(key).agg(F.max(F.struct(F.col("start_date"), *[F.col(c) for c in cols if c != "start_date"])).alias("_ww_c"))
    return best.select(key, *[F.col(f"_ww_c.{c}").alias(f"_cur_{c}") for c in cols])


def scd2(dim: DataFrame, staged: DataFrame, key: str, attrs: Sequence[str], as_of: dt.date,
         surrogate: str = "customer_key", carry: Sequence[str] = (), open_end: dt.date | None = OPEN_END,
         null_safe: bool = True, ts: str = "last_updated_at", flag: str = "current_flag") -> DataFrame:
    """Type 2 load: close changed current versions at ``as_of - 1`` and open new
    ones from ``as_of``; keys new to the dimension (or with no current row)
    get a first version.  A version already starting on ``as_of`` is
    replaced, not closed.  ``open_end`` marks open versions (None for NULL,
    which also turns existing 9999-12-31 ends into NULL).  ``carry`` columns
    are copied from staging onto new versions without being compared."""
    cols = dim.columns
    cur = _current_row(dim, key, flag)
    s = staged.select(key, *attrs, *[c for c in carry if c not in attrs], ts)
    j = s.join(cur, key, "left")
    has_current = F.col(f"_cur_{surrogate}").isNotNull()
    changed = null_safe_differs([F.col(a) for a in attrs], [F.col(f"_cur_{a}") for a in attrs], null_safe)
    opened = j.where(~has_current | changed)
    changed_keys = j.where(has_current & changed).select(key)

    end_value = F.lit(open_end) if open_end is not None else F.lit(None).cast("date")
    new_rows = opened.select(
        key, *[c for c in cols if c not in (key, surrogate, "start_date", "end_date", flag, ts)
               and (c in attrs or c in carry)], ts,
    )
    new_rows = new_rows.withColumn("start_date", F.lit(as_of)).withColumn("end_date", end_value).withColumn(
        flag, F.lit("Y")
    )
    for c in cols:
        if c not in new_rows.columns and c != surrogate:
            new_rows = new_rows.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    new_rows = assign_keys(new_rows, dim, surrogate, [key]).select(*cols)

    is_changed = F.col("_ww_changed").isNotNull()
    marked = dim.join(changed_keys.withColumn("_ww_changed", F.lit(1)), key, "left")
    is_y = F.col(flag) == "Y"
    kept = marked.where(~(is_changed & is_y & (F.col("start_date") == F.lit(as_of))))
    closed_end = F.date_sub(F.lit(as_of), 1)
    end_col = F.when(is_changed & is_y, closed_end).otherwise(F.col("end_date"))
    if open_end is None:
        end_col = F.when(end_col == F.lit(OPEN_END), F.lit(None).cast("date")).otherwise(end_col)
    kept = kept.withColumn("end_date", end_col).withColumn(
        flag, F.when(is_changed & is_y, F.lit("N")).otherwise(F.col(flag))
    ).select(*cols)
    return kept.unionByName(new_rows)


def scd1_on_change(dim: DataFrame, staged: DataFrame, key: str, attrs: Sequence[str], ts: str = "last_updated_at",
                   null_safe: bool = True) -> DataFrame:
    """Type 1: every version of a staged key whose attributes differ takes the
    staged attributes and timestamp; nothing is inserted."""
    s = staged.select(key, *[F.col(a).alias(f"_s_{a}") for a in attrs], F.col(ts).alias("_s_ts"))
    staged_here = F.col("_ww_has").isNotNull()
    j = dim.join(s.withColumn("_ww_has", F.lit(1)), key, "left")
    changed_flag = staged_here & null_safe_differs([F.col(a) for a in attrs], [F.col(f"_s_{a}") for a in attrs],
                                                   null_safe)
    out = j.withColumn("_ww_chg", changed_flag)
    changed = F.col("_ww_chg")
    for a in attrs:
        out = out.withColumn(a, F.when(changed, F.col(f"_s_{a}")).otherwise(F.col(a)))
    out = out.withColumn(ts, F.when(changed, F.col("_s_ts")).otherwise(F.col(ts)))
    return out.select(*dim.columns)


def scd1_upsert(dim: DataFrame, staged: DataFrame, key: str, attrs: Sequence[str], as_of: dt.date,
                run_ts: dt.datetime, surrogate: str = "customer_key", ts: str = "last_updated_at",
                flag: str = "current_flag") -> DataFrame:
    """Type 1 with inserts: rows of a staged key take the staged attributes
    when the staged row is strictly newer (stamped ``inserted_at``); staged keys
    absent from the dimension are inserted as open current versions."""
    s = staged.select(key, *[F.col(a).alias(f"_s_{a}") for a in attrs], F.col(ts).alias("_s_ts"))
    j = dim.join(s, key, "left")
    out = j.withColumn("_ww_newer", F.coalesce(F.col("_s_ts") > F.col(ts), F.lit(False)))
    newer = F.col("_ww_newer")
    for a in attrs:
        out = out.withColumn(a, F.when(newer, F.col(f"_s_{a}")).otherwise(F.col(a)))
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    out = out.withColumn("inserted_at", F.when(newer, stamp).otherwise(F.lit(None).cast("timestamp_ntz")))
    out = out.withColumn(ts, F.when(newer, F.col("_s_ts")).otherwise(F.col(ts)))
    cols = dim.columns + ["inserted_at"]
    updated = out.select(*cols)

    fresh = staged.join(dim.select(key).distinct(), key, "left_anti")
    fresh = fresh.select(key, *attrs, ts).withColumns({
        "start_date": F.lit(as_of), "end_date": F.lit(None).cast("date"), flag: F.lit("Y"), "inserted_at": stamp,
    })
    for c in cols:
        if c not in fresh.columns and c != surrogate:
            fresh = fresh.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    fresh = assign_keys(fresh, dim, surrogate, [key]).select(*cols)
    return updated.unionByName(fresh)


def multiple_current(dim: DataFrame, key: str = "customer_id", flag: str = "current_flag") -> DataFrame:
    """Keys with more than one current row, and how many (dates are not compared)."""
    return dim.groupBy(key).agg(F.count_if(F.col(flag) == "Y").alias("current_count")).where(
        F.col("current_count") > 1
    )


def upsert(fact: DataFrame, staged: DataFrame, keys: Sequence[str], ts: str, literal: bool = False) -> DataFrame:
    """Next snapshot of a fact: staged rows replace rows of the same key only
    when strictly newer; new keys are added; other rows are kept.  ``literal``
    appends every staged row whose key is new or newer without removing the
    old row (an insert-only load)."""
    cols = fact.columns
    s = staged.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols if c not in keys])
    j = fact.withColumn("_ww_f", F.lit(1)).join(s.withColumn("_ww_s", F.lit(1)), list(keys), "full_outer")
    in_f = F.col("_ww_f").isNotNull()
    in_s = F.col("_ww_s").isNotNull()
    take_s = in_s & (~in_f | F.coalesce(F.col(f"_s_{ts}") > F.col(ts), F.lit(False)))
    if literal:
        old = j.where(in_f).select(*keys, *[c for c in cols if c not in keys])
        new = j.where(take_s).select(*keys, *[F.col(f"_s_{c}").alias(c) for c in cols if c not in keys])
        return old.select(*cols).unionByName(new.select(*cols))
    out = j.select(*keys, *[F.when(take_s, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in cols if c not in keys])
    return out.select(*cols)
