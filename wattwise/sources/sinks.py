"""Writers: materialised tables, versioned snapshots, appends and CSV output.

Parquet files cannot be updated in place, and Spark refuses to overwrite a
table it is reading.  A load therefore writes the *next snapshot* of a table
into a new version folder and publishes it afterwards by writing a small
pointer file; readers follow the pointer.  A failed run leaves the previous
version published.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators.tables import define_view
from wattwise.session import work_dir

_POINTER = "_CURRENT"
# Timestamps in written CSV keep all six fractional digits.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def materialize(df: DataFrame, name: str, spark: SparkSession | None = None,
                partition_by: Sequence[str] = (), temp: bool = False) -> DataFrame:
    """Write ``df`` as a parquet table under the shared work folder and return
    a frame that reads it back (lineage cut, later stages reuse the files).
    With ``temp`` the result is also registered as a session view ``name``,
    the way a temporary table is used by later SQL."""
    spark = spark or df.sparkSession
    path = work_dir(spark, "tables", name, uuid.uuid4().hex[:12])
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = spark.read.parquet(path)
    if temp:
        out = define_view(out, name)
    return out


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object (any store Spark can read)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system (works on any store)."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        line = reader.readLine()
        return line
    finally:
        stream.close()


def publish_snapshot(df: DataFrame, table_root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the next version of a table and publish it after the write succeeds."""
    spark = df.sparkSession
    version = uuid.uuid4().hex[:12]
    path = f"{table_root.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text_file(spark, f"{table_root.rstrip('/')}/{_POINTER}", version)
    return spark.read.parquet(path)


def read_snapshot(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The currently published version of a snapshot table, or None."""
    version = read_text_file(spark, f"{table_root.rstrip('/')}/{_POINTER}")
    if not version:
        return None
    return spark.read.parquet(f"{table_root.rstrip('/')}/v={version.strip()}")


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append a batch to a parquet dataset."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_batch(df: DataFrame, table_root: str, batch_id: int) -> DataFrame:
    """Write one batch of an append-only log and publish it.

    The batch lands in ``<root>/batch_id=<B>/v=<version>`` and the batch's
    pointer file is moved to it afterwards, so rerunning batch B replaces
    what readers see for B and adds no rows; nothing is deleted.
    """
    return publish_snapshot(df, f"{table_root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_root: str) -> DataFrame | None:
    """All published batches of a log written with ``publish_batch``, with
    their ``batch_id``, in one read."""
    fs, root = hadoop_fs(spark, table_root)
    if not fs.exists(root):
        return None
    folders = [s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith("batch_id=")]
    current = [(folder, read_text_file(spark, f"{folder}/{_POINTER}")) for folder in folders]
    paths = [f"{folder}/v={version.strip()}" for folder, version in current if version]
    if not paths:
        return None
    rows = spark.read.option("basePath", table_root).parquet(*paths)
    return rows.select(*[c for c in rows.columns if c not in ("batch_id", "v")], F.col("batch_id").cast("bigint"))


def replace_folder(spark: SparkSession, new: str, target: str) -> str:
    """Put the folder ``new`` in the place of ``target``.  Nothing is deleted:
    the earlier folder is renamed, and its new path is returned."""
    fs, place = hadoop_fs(spark, target)
    source = hadoop_fs(spark, new)[1]
    aside = place.suffix(f".before-{uuid.uuid4().hex[:12]}")
    if not fs.rename(place, aside):
        raise OSError(f"cannot rename {target}")
    if not fs.rename(source, place):
        fs.rename(aside, place)
        raise OSError(f"cannot put {new} in the place of {target}")
    return aside.toString()


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a new CSV folder; every part file gets a header line, leading
    and trailing blanks of values are kept and timestamps keep microseconds."""
    (
        df.write.mode("errorifexists").option("header", True).option("sep", sep)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def insert_into(df: DataFrame, table: str) -> None:
    """Insert rows into an existing catalog table, matching columns by name."""
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    df.select(*target_cols).write.insertInto(table)
