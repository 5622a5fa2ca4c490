"""Meter readings from landing files to the monthly usage fact, load after load.

Every run of the stream takes the files that arrived since the last one: it
drops blank lines and repeated headers, logs null, duplicate and invalid
readings, and merges the rest into two tables published by month.  The first
holds the newest reading of each customer and day, valid or not; the second,
the fact, sums the valid ones.  A correction thus replaces the reading it
corrects, and one that fails a rule takes it away, however long ago it was
loaded.  Only months with new readings are read and written.

Merging the same readings again changes nothing, so a load that failed halfway
is simply repeated, and a file delivered twice does no harm.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattwise.operators.dedup import keep_latest
from wattwise.plans.quality import AS_OF, KEYS, LATEST_ORDER, NEWEST, READING_COLS, RUN_TS, passes, validated_load
from wattwise.sources.csv import READING_SCHEMA, text_schema, typed_rows
from wattwise.sources.partitions import publish_partitions, read_partitions
from wattwise.sources.sinks import publish_batch, read_snapshot
from wattwise.streaming.file_ingest import archive_loaded

FACT = "monthly_usage"
CURRENT = "current_readings"


def monthly_fact(readings: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Valid readings, usage and latest change per customer and month, from the newest reading of each day."""
    return readings.where(passes(as_of)).groupBy("customer_id", F.trunc("meter_reading_date", "month").alias("billing_month")).agg(
        F.count("*").alias("readings"), F.sum("usage_kwh").cast("decimal(20,2)").alias("usage_kwh"),
        F.max("updated_timestamp").alias("last_updated_at"))


def merge_readings(newest: DataFrame, root: str, as_of: dt.date = AS_OF) -> None:
    """Merge the newest readings of one load into the published tables under ``root``."""
    spark = newest.sparkSession
    month = F.trunc("meter_reading_date", "month")
    fresh = newest.select(*READING_COLS).dropna(subset=list(KEYS)).withColumn("billing_month", month)
    months = [r[0] for r in fresh.select("billing_month").distinct().collect()]  # one row a month
    if not months:
        return
    known = read_partitions(spark, f"{root}/{CURRENT}", months)
    both = fresh if known is None else known.unionByName(fresh)
    publish_partitions(keep_latest(both, KEYS, LATEST_ORDER), f"{root}/{CURRENT}", "billing_month")
    current = read_partitions(spark, f"{root}/{CURRENT}", months)
    publish_partitions(monthly_fact(current, as_of), f"{root}/{FACT}", "billing_month", replaced=months)


def read_fact(spark: SparkSession, root: str) -> DataFrame | None:
    """The fact as last published."""
    return read_partitions(spark, f"{root}/{FACT}")


def start_usage_loads(spark: SparkSession, landing: str, root: str, checkpoint: str, as_of: dt.date = AS_OF,
                      run_ts: dt.datetime = RUN_TS, interval: str | None = None, sep: str = ",") -> StreamingQuery:
    """Start the loads of CSV files in ``landing``.  Without ``interval``, load what is there and stop."""
    def load(lines: DataFrame, number: int) -> None:
        raw = publish_batch(lines, f"{root}/landed_readings", number)  # parsed once for all that follows
        validated_load(lines.sparkSession, raw, root, as_of, batch_id=number, run_ts=run_ts)
        merge_readings(read_snapshot(lines.sparkSession, f"{root}/{NEWEST}/batch_id={number}"), root, as_of)

    lines = (spark.readStream.schema(text_schema(READING_SCHEMA)).option("sep", sep).option("pathGlobFilter", "*.csv")
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(landing))
    writer = typed_rows(lines, READING_SCHEMA).writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return (writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)).start()


def load_landed_files(spark: SparkSession, landing: str, root: str, checkpoint: str, archive: str, as_of: dt.date = AS_OF,
                      run_ts: dt.datetime = RUN_TS) -> DataFrame | None:
    """One scheduled run: load each new file once, archive it, and return the fact.
    If the load fails, the fact stays as published and the next run takes the same files."""
    start_usage_loads(spark, landing, root, checkpoint, as_of, run_ts).awaitTermination()
    archive_loaded(spark, landing, checkpoint, archive)
    return read_fact(spark, root)
