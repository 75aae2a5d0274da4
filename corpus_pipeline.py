"""Corpus preparation in five stages, from raw documents to packed training sequences.

Each stage works on what the one before it kept: quality rules, near copies, repeated
passages, benchmark contamination, packing.  Every stage's result is written to the shared
checkpoint folder and read back before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tally.llm.common import stored, table
from tally.llm.decontaminate import without_contaminated
from tally.llm.packing import pack_documents
from tally.llm.quality_rules import without_rejected
from tally.llm.repeats import remove_repeats
from tally.llm.setjoin import without_near_copies

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return without_rejected(docs).select(*COLUMNS)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs).select(*COLUMNS)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return remove_repeats(docs, whole_characters=True, carry=("lang", "source")).select(
        "doc_id", F.col("kept").cast("string").alias("text"), "lang", "source").withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark", "item_id", "text")).select(*COLUMNS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what remains into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", contaminated),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents", *COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
