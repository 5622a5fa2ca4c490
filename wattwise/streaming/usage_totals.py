"""Current daily usage per customer from a stream of meter readings.

Readings arrive in load order and corrections repeat a (customer, date) with a
later load timestamp.  The stream keeps, per key, the newest reading (greatest
load timestamp, then meter id, then usage) and the number of readings seen, as
streaming aggregation state in the checkpoint; no watermark is set because a
correction of any age must still replace the old value.  Each micro-batch
emits only the keys it changed ("update" mode) and merges them into a
snapshot table, published after the write; the batch id is recorded with the
snapshot so that a replayed batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattwise.sources.sinks import publish_snapshot, read_snapshot, read_text_file, write_text_file

KEYS = ("customer_id", "meter_reading_date")
OUTPUT_COLUMNS = ("customer_id", "meter_reading_date", "usage_kwh", "readings_seen")


def daily_state(readings: DataFrame) -> DataFrame:
    """The per-key aggregate: newest reading and readings seen (batch or stream)."""
    keyed = readings.where(F.col("customer_id").isNotNull() & F.col("meter_reading_date").isNotNull())
    return keyed.groupBy(*KEYS).agg(
        F.max(F.struct("updated_timestamp", "meter_id", "usage_kwh")).alias("latest"),
        F.count(F.lit(1)).alias("readings_seen"),
    ).select(*KEYS, F.col("latest.usage_kwh").alias("usage_kwh"), F.col("readings_seen").cast("bigint"))


def _merge_batch(table_root: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = read_text_file(spark, f"{table_root}/_LAST_BATCH")
        if done is not None and int(done) >= batch_id:
            return  # replay of a batch already merged
        current = read_snapshot(spark, table_root)
        changed = batch.select(*OUTPUT_COLUMNS)
        if current is None:
            nxt = changed
        else:
            nxt = current.join(changed.select(*KEYS), list(KEYS), "left_anti").unionByName(changed)
        publish_snapshot(nxt, table_root)
        write_text_file(spark, f"{table_root}/_LAST_BATCH", str(batch_id))
    return merge


def start_daily_totals(spark: SparkSession, src: str, schema: StructType, checkpoint: str, table_root: str,
                       fmt: str = "parquet", interval: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over files arriving in ``src`` (parquet or csv)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = daily_state(reader.load(src))
    writer = (
        state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_batch(table_root.rstrip("/")))
    )
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def current_totals(spark: SparkSession, table_root: str) -> DataFrame | None:
    return read_snapshot(spark, table_root)
