"""Continuous ingestion of CSV files from a landing folder into parquet.

The file source tracks which files it has seen in the checkpoint, so a
restart (or a crash between the write and the archive move) never loads a
file twice; the parquet sink commits each micro-batch atomically through its
own metadata log.  Only ``*.csv`` files are read, with one declared schema.
Processed files are moved to an archive folder once a later batch runs, and
those of the last batch by ``archive_loaded`` after the stream has stopped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattwise.sources.sinks import hadoop_fs


def ingest_files(spark: SparkSession, src: str, dst: str, checkpoint: str, schema: StructType,
                 archive: str | None = None, interval: str | None = "60 seconds",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingestion stream.  ``interval=None`` processes what is there
    now and stops (``availableNow``), which is how a scheduled run uses it."""
    reader = (
        spark.readStream.schema(schema).option("header", True)
        .option("pathGlobFilter", "*.csv")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if archive is not None:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(src)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", dst)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def archive_loaded(spark: SparkSession, src: str, checkpoint: str, archive: str) -> int:
    """Move the files of ``src`` that committed batches have loaded to the
    archive, and return their number.  For use after the stream has stopped:
    by itself it archives a batch's files only when a later batch runs."""
    fs, commits = hadoop_fs(spark, f"{checkpoint}/commits")
    done = [int(name) for s in (fs.listStatus(commits) if fs.exists(commits) else []) if (name := s.getPath().getName()).isdigit()]
    if not done:
        return 0
    # the last committed batch names the last entry of the source's log that it covers
    offsets = spark.read.text(f"{checkpoint}/offsets/{max(done)}")
    upto = offsets.agg(F.max(F.get_json_object("value", "$.logOffset").cast("long"))).first()[0]
    log = spark.read.text(f"{checkpoint}/sources/0/*").select(F.from_json("value", "path string, timestamp long, batchId long").alias("file"))
    plain = lambda path: F.regexp_replace(path, "^file:/+", "file:/")
    loaded = log.where(F.col("file.batchId") <= upto).select(plain("file.path").alias("path"), "file.timestamp")
    fs, landing = hadoop_fs(spark, src)
    files = [s for s in fs.listStatus(landing) if s.isFile()]
    here = {s.getPath().toUri().toString(): s.getPath() for s in files}
    found = spark.createDataFrame([(s.getPath().toUri().toString(), s.getModificationTime()) for s in files], "uri string, timestamp long").withColumn("path", plain("uri"))
    moved = 0
    for row in found.join(loaded, ["path", "timestamp"], "left_semi").collect():  # a file put there since under an old name stays
        target = hadoop_fs(spark, archive.rstrip("/") + here[row.uri].toUri().getPath())[1]
        fs.mkdirs(target.getParent())
        moved += fs.rename(here[row.uri], target)
    return moved


def start_validated_ingest(spark: SparkSession, src: str, target_root: str, checkpoint: str, schema: StructType,
                           as_of=None, archive: str | None = None, interval: str | None = "60 seconds",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land, validate and load in one stream: every micro-batch of newly
    arrived CSV files is one load batch, numbered by the micro-batch id.

    The batch runs the validated load (keep latest per key, rules, error,
    duplicate, invalid and summary logs) and publishes each output under its
    batch id, so a micro-batch replayed after a failure replaces its own
    rows instead of adding them again.
    """
    import datetime as dt

    from wattwise.plans.quality import AS_OF, validated_load

    day = as_of or AS_OF

    def load(batch, batch_id: int) -> None:
        validated_load(batch.sparkSession, batch, target_root, day, batch_id=int(batch_id),
                       run_ts=dt.datetime.now().replace(microsecond=0))

    reader = (
        spark.readStream.schema(schema).option("header", True)
        .option("pathGlobFilter", "*.csv")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if archive is not None:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.csv(src).writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()
