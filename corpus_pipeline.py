"""Preparation of a corpus for pretraining, from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, and its result is written
as Parquet before the next stage reads it, so a stage that fails can be run again
by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.contamination import remove_contaminated
from tillroll.llm.near_duplicates import keep_one_of_each
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import keep_good_documents
from tillroll.llm.repeated_lines import remove_repeated_lines
from tillroll.session import ensure_work_dir, new_run_path


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; those with nothing left go."""
    ensure_work_dir(spark)
    cut = remove_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim("text") == "")
    return cut.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ensure_work_dir(spark)
    return keep_one_of_each(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    ensure_work_dir(spark)
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("line deduplication", line_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under sf_dir; returns what the last one wrote."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
