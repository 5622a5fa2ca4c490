"""Validated load of raw meter readings, with audit logs and a batch summary.

The rules: a reading must have a customer, a date and a usage; usage must be
within [0, 2000]; the date must not be after ``as_of``.  Per (customer, date)
key only the newest reading is kept (greatest load timestamp, then meter id,
then usage; NULLs last), and the key is dropped when that newest reading
fails a rule; an older valid reading is never used instead.

Every log is written per batch and published through a pointer
(``sources.sinks.publish_batch``), so rerunning a batch replaces what readers
see for that batch and adds no rows.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattwise.functions import pct
from wattwise.operators.dedup import any_null, duplicate_keys, keep_latest, range_violation
from wattwise.sources.sinks import materialize, publish_batch, read_batches
from wattwise.sources.tables import read_table
from wattwise.session import work_dir

AS_OF = dt.date(2025, 1, 1)
BATCH_ID = 20250101
RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)

KEYS = ("customer_id", "meter_reading_date")
REQUIRED = ("customer_id", "meter_reading_date", "usage_kwh")
LATEST_ORDER = ("updated_timestamp", "meter_id", "usage_kwh")
USAGE_RANGE = (0, 2000)
NEWEST = "newest_readings"  # per batch, each key's newest reading, valid or not
READING_COLS = ("customer_id", "meter_reading_date", "usage_kwh", "meter_id", "updated_timestamp")


def _ts(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp_ntz")


def failed_rules(as_of: dt.date = AS_OF):
    """Text naming the failed range and date rules of a row ('' when none)."""
    return F.concat_ws(
        ";",
        F.when(range_violation("usage_kwh", *USAGE_RANGE), F.lit("USAGE_OUT_OF_RANGE")),
        F.when(F.coalesce(F.col("meter_reading_date") > F.lit(as_of), F.lit(False)), F.lit("FUTURE_READING_DATE")),
    )


def passes(as_of: dt.date = AS_OF):
    """Whether a reading meets every rule."""
    return (
        ~any_null(REQUIRED)
        & ~range_violation("usage_kwh", *USAGE_RANGE)
        & ~F.coalesce(F.col("meter_reading_date") > F.lit(as_of), F.lit(False))
    )


def readings_by_key(raw: DataFrame) -> DataFrame:
    """Per key its newest reading, as the struct ``latest``, and its rows ``n``."""
    return raw.groupBy(*KEYS).agg(F.max(F.struct(*LATEST_ORDER)).alias("latest"), F.count(F.lit(1)).alias("n"))


def clean_load(raw: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The validated readings: newest row per key, then every rule applied."""
    return keep_latest(raw.select(*READING_COLS), KEYS, LATEST_ORDER).where(passes(as_of))


def current_readings(spark: SparkSession, target_root: str, as_of: dt.date = AS_OF) -> DataFrame | None:
    """The validated readings over all batches loaded under ``target_root``, as
    one load of all their rows would give them: a correction replaces the
    readings of earlier batches, and one that fails a rule removes them."""
    newest = read_batches(spark, f"{target_root.rstrip('/')}/{NEWEST}")
    return None if newest is None else clean_load(newest, as_of)


def literal_clean_load(raw: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The written form of the second load statement: every row of a
    duplicated key is dropped, then NULL, range and date rules apply."""
    dups = duplicate_keys(raw, KEYS).select(*KEYS)
    return raw.select(*READING_COLS).join(dups, list(KEYS), "left_anti").where(passes(as_of))


def error_log(raw: DataFrame, batch_id: int = BATCH_ID, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One NULL_CHECK_FAILED record per raw row missing an essential field."""
    return raw.where(any_null(REQUIRED)).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("customer_id").cast("bigint").alias("record_id"),
        F.lit("NULL_CHECK_FAILED").alias("issue_type"),
        F.lit("Essential field missing").alias("issue_description"),
        _ts(run_ts).alias("created_at"),
    )


def duplicate_log(raw: DataFrame, batch_id: int = BATCH_ID, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One DUPLICATE_RECORD entry per duplicated key."""
    return _duplicates_logged(duplicate_keys(raw, KEYS), batch_id, run_ts)


def _duplicates_logged(keys: DataFrame, batch_id: int, run_ts: dt.datetime) -> DataFrame:
    return keys.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), *KEYS,
        F.lit("DUPLICATE_RECORD").alias("issue_type"), _ts(run_ts).alias("created_at"),
    )


def invalid_log(raw: DataFrame, as_of: dt.date = AS_OF, batch_id: int = BATCH_ID,
                run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Raw rows failing the range or the future-date rule, once each, naming the rules."""
    flagged = raw.withColumn("issue_type", failed_rules(as_of))
    return flagged.where(F.col("issue_type") != "").select(
        "customer_id", "meter_reading_date", "usage_kwh", "meter_id", "updated_timestamp", "batch_id",
        F.lit(batch_id).cast("bigint").alias("batch_id_run"), "issue_type", _ts(run_ts).alias("created_at"),
    )


def batch_summary(raw: DataFrame, loaded: DataFrame, as_of: dt.date = AS_OF, batch_id: int = BATCH_ID,
                  run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One row: raw rows, NULL failures, duplicated keys, invalid rows, loaded rows.

    Raw rows, duplicated keys and loaded rows each contribute 0/1 flags to
    one union, summed by a single global aggregate (partial sums per task).
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    cols = ["total_records", "null_count", "invalid_count", "duplicate_count", "loaded_count"]
    raw_part = raw.select(
        one.alias(cols[0]), any_null(REQUIRED).cast("bigint").alias(cols[1]),
        (failed_rules(as_of) != "").cast("bigint").alias(cols[2]), zero.alias(cols[3]), zero.alias(cols[4]),
    )
    dup_part = duplicate_keys(raw, KEYS).select(zero.alias(cols[0]), zero.alias(cols[1]), zero.alias(cols[2]),
                                                one.alias(cols[3]), zero.alias(cols[4]))
    load_part = loaded.select(zero.alias(cols[0]), zero.alias(cols[1]), zero.alias(cols[2]),
                              zero.alias(cols[3]), one.alias(cols[4]))
    # one aggregate over the union of flags: no join between the three counts
    row = raw_part.unionByName(dup_part).unionByName(load_part).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cols]
    )
    return row.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("total_records").cast("bigint"), F.col("null_count").cast("bigint"),
        F.col("duplicate_count").cast("bigint"), F.col("invalid_count").cast("bigint"),
        F.col("loaded_count").cast("bigint"), _ts(run_ts).alias("processed_at"),
    )


def validated_load(spark: SparkSession, raw: DataFrame, target_root: str, as_of: dt.date = AS_OF,
                   batch_id: int = BATCH_ID, run_ts: dt.datetime = RUN_TS, audit=None) -> dict[str, DataFrame]:
    """Run the whole load: write the clean readings for this batch and append
    the error, duplicate, invalid and summary logs (each published per batch).
    Returns the written tables read back.

    The readings are shuffled once: their newest rows and row counts by key
    give the clean load, the duplicate log and the number of raw rows.  Each
    step's row count is observed while its own write runs
    (``DataFrame.observe``).  ``audit`` is an optional ``StepAudit`` that
    records one row per step.
    """
    base = target_root.rstrip("/")
    outputs: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}

    def step(name: str, table: str, df: DataFrame) -> DataFrame:
        obs = Observation(f"{name}_{batch_id}")
        df = df.drop("batch_id").observe(obs, F.count(F.lit(1)).alias("rows"))
        back = publish_batch(df, f"{base}/{table}", batch_id).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        counts[name] = int(obs.get["rows"])
        if audit is not None:
            audit.record_count(name, table, counts[name])
        outputs[table] = back
        return back

    # the outputs are independent: their jobs are submitted together so the
    # scheduler can overlap them (each still runs as ordinary Spark tasks)
    with ThreadPoolExecutor(max_workers=4) as pool:
        invalid = invalid_log(raw, as_of, batch_id, run_ts).withColumnRenamed("batch_id", "source_batch_id")
        work = [
            pool.submit(step, "null_check", "error_log", error_log(raw, batch_id, run_ts)),
            pool.submit(step, "range_and_date_check", "invalid_data_log", invalid.withColumnRenamed("batch_id_run", "batch_id")),
        ]
        read = Observation()
        newest = readings_by_key(raw).observe(read, F.sum("n").alias("rows")).select(*KEYS, "latest.*", "n")
        keyed = publish_batch(newest, f"{base}/{NEWEST}", batch_id)
        latest = keyed.select(*READING_COLS)
        work += [
            pool.submit(step, "duplicate_check", "duplicate_log", _duplicates_logged(keyed.where("n > 1"), batch_id, run_ts)),
            pool.submit(step, "load_clean", "customer_usage_main", latest.where(passes(as_of))),
        ]
        for f in work:
            f.result()
    summary = spark.createDataFrame(
        [(batch_id, read.get["rows"] or 0, counts["null_check"], counts["duplicate_check"],
          counts["range_and_date_check"], counts["load_clean"], run_ts)],
        "batch_id bigint, total_records bigint, null_count bigint, duplicate_count bigint, invalid_count bigint, "
        "loaded_count bigint, processed_at timestamp_ntz",
    )
    step("batch_summary", "batch_summary_log", summary)
    return outputs


# ---------------------------------------------------------------- jobs


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_readings")


def run_usage_validated_load(spark: SparkSession, root: str) -> DataFrame:
    """Writes the clean readings and every log for the default batch; returns the loaded readings."""
    target = work_dir(spark, "usage_load")
    out = validated_load(spark, _raw(spark, root), target)
    return out["customer_usage_main"].select(*READING_COLS)


def run_load_step_audit(spark: SparkSession, root: str) -> DataFrame:
    """Runs the validated load with a step audit and returns the published audit rows."""
    from wattwise.plans.audit import StepAudit

    audit = StepAudit(spark, RUN_TS)
    target = work_dir(spark, "usage_load")
    validated_load(spark, _raw(spark, root), target, audit=audit)
    return audit.publish(f"{target}/audit_log", BATCH_ID)


def run_usage_error_log(spark: SparkSession, root: str) -> DataFrame:
    """Error-log rows for raw readings missing a customer, date or usage."""
    return error_log(_raw(spark, root))


def run_usage_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reading keys (customer, date) seen more than once, with their counts."""
    return duplicate_keys(_raw(spark, root), KEYS)


def run_usage_invalid_log(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows for readings out of range or dated in the future."""
    return invalid_log(_raw(spark, root))


def run_usage_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """One audit row of raw, failing, duplicated, invalid and loaded readings."""
    raw = _raw(spark, root)
    loaded = materialize(clean_load(raw), "customer_usage_main")
    return batch_summary(raw, loaded)


def reading_lateness(raw: DataFrame, late_days: int = 10) -> DataFrame:
    """Per load batch: readings received, readings that arrived ``late_days``
    or more days after their reading date, the share that was late and the
    greatest delay.  Sizes the backlog of late corrections per load."""
    delay = F.datediff(F.to_date("updated_timestamp"), F.col("meter_reading_date"))
    per = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay >= late_days).alias("late_readings"),
        F.max(delay).alias("max_delay_days"),
    )
    return per.select(
        "batch_id", F.col("readings").cast("bigint"), F.col("late_readings").cast("bigint"),
        pct("late_readings", "readings").alias("late_pct"), F.col("max_delay_days").cast("int"),
    )


def run_meter_reading_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch: readings, late readings, their share and the greatest delay."""
    return reading_lateness(_raw(spark, root))
