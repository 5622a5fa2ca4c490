"""Order MinHash fingerprints of documents.

A text's k-mers are runs of ``WORDS`` words, each numbered by its occurrence.
Their hashes fall into ``BUCKETS`` buckets.  In each bucket the two smallest are
kept in the order in which they stand in the text, and hashed together.  So a
fingerprint changes with what a text says and with the order it says it in,
about as fast as its edit distance grows.  All of it is built-in array
functions over one row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.llm.frames import read_table

WORDS, BUCKETS = 2, 64
_PLACE = (1 << 24) - 1  # low bits of a k-mer's number: its place in the text, at most this


def with_order_minhash(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the fingerprint of column ``text`` as an array of strings,
    a bucket's two digits and eight of its hash.

    Texts with one word have one k-mer; null texts and texts without words have
    an empty fingerprint.  Words are runs without ASCII white space.
    """
    words, kmers, places, runs, picked = (f"{name}__{x}" for x in ("words", "kmers", "places", "runs", "picked"))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\n\t\r\x0b\x0c", F.coalesce(text, F.lit("")))
    hashes = F.transform(F.filter(F.split(spaced, " "), lambda w: w != ""), lambda w: F.xxhash64(w))
    count = F.greatest(F.size(words) - (WORDS - 1), F.least(F.size(words), F.lit(1)))
    shift = lambda by: F.slice(words, by + 1, count)
    mixed = reduce(lambda a, by: F.zip_with(a, shift(by), lambda x, y: F.xxhash64(x, y)), range(1, WORDS), shift(0))
    pack = lambda h, place: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place)
    top = lambda x: F.shiftright(x, 24)
    place = lambda x: x.bitwiseAND(F.lit(_PLACE))
    bucket = lambda x: F.shiftrightunsigned(x, 64 - (BUCKETS - 1).bit_length())

    def heads(array: str, part) -> Column:  # where a new value of part() begins in a sorted array
        return F.filter(F.transform(array, lambda x, i: F.when((i == 0) | (part(x) != part(F.get(array, i - 1))), i)),
                        lambda i: i.isNotNull())

    df = df.withColumn(words, hashes).withColumn(
        kmers, F.sort_array(F.transform(mixed, lambda h, i: pack(h, F.least(i, F.lit(_PLACE)).cast("long")))))
    # a k-mer's second and later occurrences get numbers, and so hashes, of their own
    df = df.withColumn(runs, heads(kmers, top))
    numbered = F.flatten(F.zip_with(runs, F.slice(runs, 2, F.size(runs)), lambda a, b: F.transform(
        F.slice(kmers, a + 1, F.coalesce(b, F.size(kmers)) - a),
        lambda x, n: F.when(n == 0, x).otherwise(pack(F.xxhash64(top(x), n), place(x))))))
    df = df.withColumn(places, F.when(F.size(runs) == F.size(kmers), F.col(kmers)).otherwise(F.sort_array(numbered)))
    df = df.withColumn(picked, heads(places, bucket))

    def entry(i: Column) -> Column:
        one, two = F.get(places, i), F.get(places, i + 1)
        alone = two.isNull() | (bucket(one) != bucket(two))
        both = F.when(alone, F.xxhash64(top(one))).when(place(one) < place(two), F.xxhash64(top(one), top(two))).otherwise(
            F.xxhash64(top(two), top(one)))
        return F.concat(F.lpad(F.hex(bucket(one)), 2, "0"), F.substring(F.lpad(F.hex(both), 16, "0"), 1, 8))

    return df.withColumn(name, F.transform(picked, entry)).drop(words, kmers, places, runs, picked)


def likeness(a: str, b: str) -> Column:
    """Share of buckets, of those that either text fills, in which two
    fingerprints agree.  Two empty ones are equal."""
    filled = F.size(F.array_union(F.transform(a, lambda x: F.substring(x, 1, 2)), F.transform(b, lambda x: F.substring(x, 1, 2))))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def with_next(df: DataFrame, key: str, columns: list[str],
              derive: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in ascending ``key``
    order; the last row is followed by the first.

    Rows are dealt to ranges of keys.  The first row of each range is also laid
    at the end of the range before it, so no range needs another's rows.  Rows
    that share a key follow each other by their hash.  ``derive`` may add columns
    that are dear to work out; it sees each row once.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.select(F.percentile_approx(key, [i / n for i in range(1, n)] or [0.5], 10 * n)).first()[0] or []
    cuts = sorted({int(c) for c in cuts})
    df = df.withColumns({"__range": F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda c: c < F.col(key))), "__tie": F.xxhash64(*df.columns), "__copy": F.lit(0)})
    firsts = df.groupBy("__range").agg(F.min(key).alias(key)).orderBy("__range").collect()  # a row for each range
    if not firsts:
        return derive(df).withColumns({f"next_{c}": F.col(c) for c in columns}).drop("__range", "__tie", "__copy")
    heads = df.sparkSession.createDataFrame(
        [(f[key], firsts[i - 1]["__range"]) for i, f in enumerate(firsts)], f"`{key}` long, __before int")
    least = df.join(F.broadcast(heads), key).withColumn("__range", F.col("__before")).drop("__before")
    first = Window.partitionBy("__range").orderBy("__tie")
    copies = least.withColumn("__copy", F.row_number().over(first)).where("__copy = 1")
    order = Window.partitionBy("__range").orderBy("__copy", key, "__tie")
    return derive(df.unionByName(copies)).withColumns(
        {f"next_{c}": F.lead(c).over(order) for c in columns}).where("__copy = 0").drop("__range", "__tie", "__copy")


def run_order_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint each document and an edited copy, whose second half is
    replaced by the start of the next document, and compare both and the next."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs, "doc_id", ["text", "print"], lambda df: with_order_minhash(df, "text", "print"))
    half = F.floor(F.length("text") / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
    docs = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "edited", "print", "next_print")
    return with_order_minhash(docs, "edited", "edited_print").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join("print", "").alias("fingerprint"), F.array_join("edited_print", "").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"))
