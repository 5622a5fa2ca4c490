"""File-level views of datasets: a size inventory for migration planning and
the arrival status of expected landing files.

Files are read as a table of names and sizes, without their content; row counts
come from scans that group by the hidden ``_metadata`` file columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.sources.sinks import hadoop_fs
from wattwise.sources.tables import table_path


def files_in(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, size_bytes) of the data files in folders, at any depth; marker files
    (``_SUCCESS``, ``.crc``) and files of zero bytes are skipped."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.select("path", F.col("length").alias("size_bytes"))


def table_inventory(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """Rows, data files and stored bytes per table, largest first.

    One scan without columns counts the rows of all tables, from the files'
    footers.  Files without rows still count as files.
    """
    paths = [table_path(root, name) for name in names]
    table = lambda path: F.regexp_extract(path, rf"/({'|'.join(names)})\.parquet(?:/|$)", 1).alias("table_name")
    rows = spark.read.schema("nothing int").option("recursiveFileLookup", True).parquet(*paths).groupBy(table("_metadata.file_path")).agg(F.count("*").alias("row_count"))
    sizes = files_in(spark, paths).groupBy(table("path")).agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    return sizes.join(rows, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).alias("row_count"), "files", "size_bytes").orderBy(F.col("size_bytes").desc())


def feed_status(spark: SparkSession, expected: DataFrame, folder: str, header: bool = True) -> DataFrame:
    """Per expected file name: MISSING when absent, EMPTY when it has no data
    rows (zero bytes or a header only), otherwise OK with its row count.

    Presence comes from a listing of the landing folder, since Spark's readers
    pass over files of zero bytes; data rows are counted by one read of the folder.
    """
    fs, path = hadoop_fs(spark, folder)
    names = [(s.getPath().getName(), True) for s in fs.listStatus(path) if s.isFile()]
    listing = spark.createDataFrame(names, "file_name string, present boolean")
    data = spark.read.schema("first_field string").option("header", header).csv(folder).groupBy(
        F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    j = expected.select("file_name").join(listing, "file_name", "left").join(data, "file_name", "left")
    status = (
        F.when(F.col("present").isNull(), F.lit("MISSING"))
        .when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit("EMPTY"))
        .otherwise(F.lit("OK"))
    )
    return j.select(
        "file_name", status.alias("status"),
        F.when(status == "OK", F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
    )
