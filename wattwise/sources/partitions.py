"""Tables published partition by partition.

A load writes new versions of the partitions that it changes.  One pointer file
names the current version of every partition, and is written last: readers see
the whole load or nothing of it, and the files of all other partitions stay as
they were.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattwise.sources.sinks import hadoop_fs, read_text_file, write_text_file

_POINTER = "_PARTITIONS"
_NULL = "__HIVE_DEFAULT_PARTITION__"


def _published(spark: SparkSession, table_root: str) -> dict:
    text = read_text_file(spark, f"{table_root}/{_POINTER}")
    return json.loads(text) if text else {}


def _folder(by: str, value: object) -> str:
    return f"{by}={_NULL if value is None else value}"


def publish_partitions(df: DataFrame, table_root: str, by: str, replaced: Iterable[object] = ()) -> None:
    """Publish the rows of ``df`` as the new content of their partitions.

    ``by`` is a column of dates or numbers.  The partitions ``replaced`` are
    emptied where ``df`` has no rows for them.
    """
    spark, root, version = df.sparkSession, table_root.rstrip("/"), f"v={uuid.uuid4().hex[:12]}"
    df.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(f"{root}/{version}")  # few files, none too large
    fs, path = hadoop_fs(spark, f"{root}/{version}")
    written = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    kept = _published(spark, root).get("versions", {})
    for value in replaced:
        kept.pop(_folder(by, value), None)
    content = {"schema": df.schema.jsonValue(), "by": by, "versions": kept | dict.fromkeys(written, version)}
    write_text_file(spark, f"{root}/{_POINTER}", json.dumps(content))


def read_partitions(spark: SparkSession, table_root: str, only: Iterable[object] | None = None) -> DataFrame | None:
    """The published rows, of the partitions ``only`` if given.  None if nothing was ever published."""
    root = table_root.rstrip("/")
    if not (now := _published(spark, root)):
        return None
    schema, versions = StructType.fromJson(now["schema"]), now["versions"]
    wanted = versions if only is None else [f for value in only if (f := _folder(now["by"], value)) in versions]
    if not wanted:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{versions[folder]}/{folder}" for folder in wanted]
    return spark.read.option("basePath", root).schema(schema).parquet(*paths).select(*schema.names)
