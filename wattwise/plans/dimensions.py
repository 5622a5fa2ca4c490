"""Customer dimension maintenance: change extraction, Type 1 and Type 2 loads,
and the validation of current versions.

Each load reads the published dimension, computes the next snapshot and
publishes it as a new version only after the write succeeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.operators.scd import (
    OPEN_END,
    assign_keys,
    extract_changes,
    latest_per_key,
    multiple_current,
    scd1_on_change,
    scd1_upsert,
    scd2,
)
from wattwise.session import fresh_dir
from wattwise.sources.partitions import publish_partitions, read_partitions
from wattwise.sources.sinks import materialize, publish_snapshot
from wattwise.sources.tables import read_table

AS_OF = dt.date(2025, 1, 1)
RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
KEY = "customer_id"
TS = "last_updated_at"
DIM_COLUMNS = ("customer_key", "customer_id", "customer_name", "email", "plan_type", "address",
               "start_date", "end_date", "current_flag", "last_updated_at")


def staged_changes(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates above the dimension's high-water mark, one (newest) row per customer."""
    return latest_per_key(extract_changes(updates, dim, TS), KEY, TS)


def load_scd2(dim: DataFrame, updates: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Versioned load tracking name and address; open versions end 9999-12-31."""
    return scd2(dim.select(*DIM_COLUMNS), staged_changes(dim, updates), KEY, ["customer_name", "address"], as_of,
                carry=["email", "plan_type"])


def load_scd2_days(dim: DataFrame, updates: DataFrame, whole: DataFrame | None = None) -> DataFrame:
    """The versioned dimension after one ``load_scd2`` for each day of the staged
    changes, worked out in one pass.

    A version always has the values of the customer's last day before it, so a
    day opens one exactly when its newest row differs from the day before.  Of
    different rows with the same newest timestamp, the greatest counts.

    Closed versions never change, so ``dim`` may leave them out if ``whole`` has
    them; only its greatest timestamp and key are looked up.
    """
    whole = dim if whole is None else whole
    tracked = ("customer_name", "address")
    day, values = F.to_date(TS), F.struct(*tracked)
    staged = extract_changes(updates, whole, TS).where(F.col(KEY).isNotNull())
    daily = staged.groupBy(KEY, day.alias("start_date")).agg(
        F.max(F.struct(TS, "customer_name", "email", "plan_type", "address")).alias("row")).select(KEY, "start_date", "row.*")
    current = dim.where("current_flag = 'Y'").groupBy(KEY).agg(F.max(F.struct("start_date", "customer_key", *tracked)).alias("held"))
    held = F.when(F.col("held").isNotNull(), F.struct(*[F.col("held")[c].alias(c) for c in tracked]))
    days = Window.partitionBy(KEY).orderBy("start_date")
    before = F.coalesce(F.lag(values).over(days), held)
    opened = daily.join(current, KEY, "left").withColumn("before", before).where(
        F.col("before").isNull() | ~values.eqNullSafe(F.col("before")))
    following = F.lead("start_date").over(days)
    opened = opened.withColumns({
        "end_date": F.coalesce(F.date_sub(following, 1), F.lit(OPEN_END)),
        "current_flag": F.when(following.isNull(), "Y").otherwise("N")})
    opened = materialize(opened.select(*[c for c in DIM_COLUMNS if c != "customer_key"]), "opened_versions")

    first = opened.groupBy(KEY).agg(F.min("start_date").alias("changed"))
    closes = F.col("changed").isNotNull() & (F.col("current_flag") == "Y")
    kept = dim.select(*DIM_COLUMNS).join(first, KEY, "left").where(~F.coalesce(closes & (F.col("start_date") == F.col("changed")), F.lit(False)))
    kept = kept.withColumns({
        "end_date": F.when(closes, F.date_sub("changed", 1)).otherwise(F.col("end_date")),
        "current_flag": F.when(closes, "N").otherwise(F.col("current_flag"))})
    return kept.select(*DIM_COLUMNS).unionByName(assign_keys(opened, whole, "customer_key", [KEY, "start_date"]))


def catch_up(given: DataFrame, updates: DataFrame, table_root: str, until: dt.date) -> DataFrame:
    """Load all days up to ``until`` into the dimension published under
    ``table_root`` (``given``, if there is none yet) and publish the result there.
    A failed run leaves the earlier version published; a repeated one changes nothing.

    The versions that a run closes are written once, as a partition of their
    own.  Later runs read and write current versions only.
    """
    spark, part = given.sparkSession, "closed_by_load"
    whole, load = read_partitions(spark, table_root), 1
    current = given
    if whole is not None:
        current, load = read_partitions(spark, table_root, [None]), (whole.agg(F.max(part)).first()[0] or 0) + 1
    after = load_scd2_days(current, updates.where(F.to_date(TS) <= F.lit(until)), whole)
    publish_partitions(after.withColumn(part, F.when(F.col("current_flag") == "N", F.lit(load))), table_root, part, replaced=[None])
    return read_partitions(spark, table_root).select(*DIM_COLUMNS)


def load_scd2_null_end(dim: DataFrame, updates: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Versioned load tracking name, e-mail, plan and address; open versions end NULL."""
    return scd2(dim.select(*DIM_COLUMNS), staged_changes(dim, updates), KEY,
                ["customer_name", "email", "plan_type", "address"], as_of, open_end=None)


def load_scd1_on_change(dim: DataFrame, updates: DataFrame) -> DataFrame:
    return scd1_on_change(dim.select(*DIM_COLUMNS), staged_changes(dim, updates), KEY, ["customer_name", "address"])


def load_scd1_upsert(dim: DataFrame, updates: DataFrame, as_of: dt.date = AS_OF,
                     run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return scd1_upsert(dim.select(*DIM_COLUMNS), staged_changes(dim, updates), KEY,
                       ["customer_name", "email", "plan_type", "address"], as_of, run_ts)


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "customer_dim"), read_table(spark, root, "customer_updates")


def run_customer_changes_extract(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows above the high-water mark, materialised for the merge that follows."""
    dim, updates = _inputs(spark, root)
    return materialize(extract_changes(updates, dim, TS), "stg_customer")


def run_customer_dim_scd2_load(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 load of the customer dimension (name and address tracked), published as a new snapshot."""
    dim, updates = _inputs(spark, root)
    return publish_snapshot(load_scd2(dim, updates), fresh_dir(spark, "dim_customer"))


def run_customer_dim_successive_loads(spark: SparkSession, root: str) -> DataFrame:
    """Daily Type 2 loads in runs of a month, each from the dimension that the run before published."""
    dim, updates = _inputs(spark, root)
    months = extract_changes(updates, dim, TS).select(F.last_day(TS).alias("until")).distinct().orderBy("until").collect()
    table = fresh_dir(spark, "dim_customer")
    loaded = dim.select(*DIM_COLUMNS)
    for month in months:
        loaded = catch_up(dim, updates, table, month.until)
    return loaded


def run_customer_dim_scd2_null_end(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 load tracking four attributes with NULL open ends, published as a new snapshot."""
    dim, updates = _inputs(spark, root)
    return publish_snapshot(load_scd2_null_end(dim, updates), fresh_dir(spark, "dim_customer_null_end"))


def run_customer_dim_scd1_on_change(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 overwrite of name and address wherever staged values differ."""
    dim, updates = _inputs(spark, root)
    return load_scd1_on_change(dim, updates)


def run_customer_dim_scd1_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 overwrite where staging is newer, inserting unseen customers."""
    dim, updates = _inputs(spark, root)
    return load_scd1_upsert(dim, updates)


def run_customer_dim_multiple_current(spark: SparkSession, root: str) -> DataFrame:
    """Customers with more than one current version."""
    dim, _ = _inputs(spark, root)
    return multiple_current(dim).select(KEY, F.col("current_count").cast("bigint"))
