"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.session import fresh_dir

PARTS = 1024  # numbered parts of one group; 1/1024 of the hottest group meets in a task


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back: later steps
    neither repeat its work nor depend on the executors that did it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_place() -> Column:
    """The place of a row in a sorted table that Spark wrote: the number of its file, then of its row."""
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return file * (1 << 30) + F.col("_metadata.row_index")


def running_total(df: DataFrame, by: Sequence[str], key: Column, amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``by``
    group that come before this row, in an order fixed by ``key``.

    ``key`` should be unique, and ``by`` not null.  Rows are dealt to numbered parts by its hash,
    parts are summed first, and only the small table of parts is scanned in
    order, so a group holding most rows is still spread over ``PARTS`` windows.
    """
    part, before, inside = f"{name}__part", f"{name}__before", f"{name}__key"
    dealt = df.withColumns({inside: F.xxhash64(key), name: amount.cast("long")}).withColumn(
        part, F.pmod(F.col(inside), F.lit(PARTS)))
    sums = dealt.groupBy(*by, part).agg(F.sum(name).alias(before))
    ahead = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn(before, F.coalesce(F.sum(before).over(ahead), F.lit(0)))
    within = Window.partitionBy(*by, part).orderBy(inside, key).rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.withColumn(name, F.coalesce(F.sum(name).over(within), F.lit(0)))
    return dealt.join(sums, [*by, part]).select(
        *[c for c in df.columns if c != name], (F.col(name) + F.col(before)).alias(name))


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is linked with:
    (node, root).

    Alternates two steps that point neighbours at the smallest node around
    them, until a pass changes nothing.  Every pass is a grouping and a join,
    and leaves at most as many links as it found.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "links")
    seen = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(least, "u").where("v > u").select(
            F.col("v").alias("u"), F.least("m", "u").alias("v"))
        # nodes without a larger neighbour keep a link to their smallest one
        large = large.unionAll(least.where("m < u").select("u", F.col("m").alias("v"))).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionAll(links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
