"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` applies
them in turn; every stage's result is written to the shared work folder and
read back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.frames import read_table, stored, stored_place
from wattwise.llm.mixing import mix_sources, tempered_weights
from wattwise.llm.near_duplicates import keep_one, near_duplicate_classes
from wattwise.llm.packing import default_tokenizer, pack_documents
from wattwise.llm.personal_data import find_personal_data
from wattwise.llm.quality import apply_quality_rules


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and failing lines from the others."""
    judged = apply_quality_rules(docs.select(F.struct("*").alias("row"), "text"), id_column="row")
    return judged.where("kept").withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(
        *[F.col(c) if c in ("text", "n_chars") else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows are told apart by a key of their own, since ids may be missing or shared.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")), "numbered")
    classes = near_duplicate_classes(rows.select("row_key", "row.text"), id_column="row_key")
    return keep_one(rows, classes, id_column="row_key").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    found = find_personal_data(docs)
    return found.withColumns({"text": F.col("masked_text"), "n_chars": F.length("masked_text").cast("long")}).select(
        *[F.col(c) if c in ("text", "n_chars") else F.col("row")[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which sources keep their target weights."""
    return mix_sources(docs, tempered_weights(docs)).orderBy("mix_slot", "mix_offset", "doc_id").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack neighbours of the mixed order into training sequences, numbered in that order."""
    return pack_documents(docs, default_tokenizer(), place=stored_place())


STAGES = [
    ("quality rules", clean),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
