"""CSV sources: typed bulk loads, load options, inferred schemas, messy
files and external tables read in place.

Every reader is a distributed file scan; cleaning is a narrow filter and a
projection of casts, so it runs in the scan's own stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wattwise.operators.tables import conform
from wattwise.sources.sinks import replace_folder, write_csv

# Declared schemas of the CSV feeds, with the character widths of string columns.
_TYPES = {
    "BIGINT": LongType(), "STRING": StringType(), "DATE": DateType(), "BOOLEAN": BooleanType(),
    "DECIMAL(10,2)": DecimalType(10, 2), "TIMESTAMP_NTZ": TimestampNTZType(),
}


def schema_of(ddl: str) -> StructType:
    """A StructType from 'name TYPE, ...' with the types used by the feeds."""
    fields = []
    for part in ddl.split(", "):
        name, typ = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[typ.strip()]))
    return StructType(fields)


CUSTOMER_SCHEMA = schema_of(
    "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, join_date DATE, state STRING, "
    "region STRING, tariff_plan STRING, status STRING"
)
CUSTOMER_WIDTHS = {
    "first_name": 50, "last_name": 50, "email": 100, "state": 20, "region": 50, "tariff_plan": 50, "status": 20,
}
BILL_SCHEMA = schema_of(
    "bill_id BIGINT, customer_id BIGINT, bill_date DATE, energy_type STRING, usage_kwh DECIMAL(10,2), "
    "amount DECIMAL(10,2), paid BOOLEAN"
)
READING_SCHEMA = schema_of(
    "customer_id BIGINT, meter_reading_date DATE, usage_kwh DECIMAL(10,2), meter_id BIGINT, "
    "updated_timestamp TIMESTAMP_NTZ, batch_id BIGINT"
)


def _reader(spark: SparkSession, sep: str, header: bool):
    return (
        spark.read.option("header", header).option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None, sep: str = ",",
             columns: Sequence[str] | None = None, header: bool = True) -> DataFrame:
    """Read delimited files with a header into ``schema`` (or infer the types
    from the data when no schema is given), optionally keeping some columns."""
    reader = _reader(spark, sep, header)
    if schema is None:
        df = reader.option("inferSchema", True).csv(path)
    else:
        df = reader.schema(schema).csv(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def blank_to_null(col: Column) -> Column:
    """An empty or blank-only string becomes NULL."""
    return F.when(~F.regexp_like(col, F.lit(r"^\s*$")), col)


def apply_load_options(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Empty and blank strings -> NULL; strings cut to their column width in characters."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = blank_to_null(c)
            if field.name in widths:
                c = F.substring(c, 1, widths[field.name])
        out.append(c.alias(field.name))
    return df.select(*out)


def insert_by_name(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Append rows to the typed table at ``path``: columns matched by name,
    cast to the declared types, absent ones NULL.  Returns the table."""
    aligned = conform(df, schema)
    aligned.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def load_customers_csv(spark: SparkSession, path: str, target: str, sep: str = ",",
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Bulk-load customer CSV files into the typed customer table."""
    raw = read_csv(spark, path, CUSTOMER_SCHEMA, sep=sep)
    cleaned = apply_load_options(raw, CUSTOMER_WIDTHS)
    if columns is not None:
        cleaned = cleaned.select(*columns)
    return insert_by_name(cleaned, CUSTOMER_SCHEMA, target)


def read_messy_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType, sep: str = ",") -> DataFrame:
    """Read CSV files that contain blank lines, empty rows and repeated header
    lines, and type them.

    Every line is read as text fields (no header handling, which would take
    a blank first line as the header); rows whose fields are all empty or
    blank, and rows whose every field equals its column name (after
    trimming) are dropped; the rest is cast with ``try_cast`` so a field that
    does not parse becomes NULL.
    """
    return typed_rows(_reader(spark, sep, header=False).schema(text_schema(schema)).csv(path), schema)


def text_schema(schema: StructType) -> StructType:
    """The same columns as text, to read lines that do not all fit ``schema``."""
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


def typed_rows(raw: DataFrame, schema: StructType) -> DataFrame:
    """The rows of CSV lines read as text: without empty rows and repeated
    headers, and cast to ``schema``.  Also works on a stream of lines."""
    names = [f.name for f in schema.fields]
    all_blank = F.lit(True)
    is_header = F.lit(True)
    for n in names:
        all_blank = all_blank & F.coalesce(F.regexp_like(F.col(n), F.lit(r"^\s*$")), F.lit(True))
        is_header = is_header & F.coalesce(F.trim(F.col(n)) == F.lit(n), F.lit(False))
    kept = raw.where(~all_blank & ~is_header)
    return kept.select(*[
        (F.col(f.name) if isinstance(f.dataType, StringType) else F.trim(F.col(f.name))).try_cast(f.dataType)
        .alias(f.name) for f in schema.fields
    ])


def clean_messy_csv(spark: SparkSession, staging: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Clean a staging folder of messy CSV: afterwards it holds only clean
    files, with a header in each.  They are written beside the folder and take
    its place once their rows are all there; the messy files are kept under
    another name.  Returns the clean rows read back from the folder."""
    clean, seen = f"{staging.rstrip('/')}.clean-{uuid.uuid4().hex[:12]}", Observation()
    write_csv(read_messy_csv(spark, staging, schema, sep).observe(seen, F.count(F.lit(1)).alias("rows")), clean, sep)
    if (written := read_csv(spark, clean, schema, sep=sep).count()) != seen.get["rows"]:
        raise RuntimeError(f"{clean} holds {written} rows instead of {seen.get['rows']}")
    replace_folder(spark, clean, staging)
    return read_csv(spark, staging, schema, sep=sep)


def register_csv(spark: SparkSession, name: str, path: str, schema: StructType | None = None,
                 sep: str = ",") -> DataFrame:
    """Expose a CSV folder (files at any depth) as a session table read in
    place; queries see new files after ``refresh_csv``."""
    opts = f"path '{path}', header 'true', sep '{sep}', recursiveFileLookup 'true'"
    if schema is None:
        opts += ", inferSchema 'true'"
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING csv OPTIONS ({opts})")
    else:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} ({cols}) USING csv OPTIONS ({opts})")
    return spark.table(name)


def refresh_csv(spark: SparkSession, name: str) -> DataFrame:
    """Pick up files added to an external CSV table's folder since it was read."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
