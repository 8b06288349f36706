"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; :func:`run` writes what a
stage returns and reads it again as the next stage's input, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.decontaminate import cut_contamination
from silt.llm.line_dedup import drop_repeated_lines
from silt.llm.near_dedup import drop_near_duplicates
from silt.llm.packing import pack_documents
from silt.llm.quality_rules import passing
from silt.llm.words import put_back, set_aside
from silt.session import work_dir
from silt.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return passing(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many others repeat."""
    kept = drop_repeated_lines(set_aside(docs, "doc_id", "text")).withColumn("text", F.col("kept_text"))
    return _measured(put_back(kept.where("text <> '' OR n_dropped = 0"), docs.columns, "doc_id", "text"))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return _measured(cut_contamination(docs, read_table(spark, tables_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
