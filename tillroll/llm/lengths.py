"""Exact token counts of a corpus for every context length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import encode, tokenizer_folder
from tillroll.session import ensure_work_dir

BLOCK = 1024


def encoded_lengths(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """`n_tokens` of every row's whole text; 0 for null and empty texts."""
    folder = tokenizer_folder(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(encode(text.as_py(), folder)) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(n, pa.int64())], ["n_tokens"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "n_tokens long")


def length_histogram(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per distinct encoded length, with what a context of that many tokens
    would hold.

    n_tokens, n_docs (documents of exactly this length), docs_within and
    tokens_within (documents no longer than it), docs_over (longer ones),
    total_tokens (of the corpus), truncated_tokens (the corpus total when every
    document is cut to n_tokens) and quantile (share of documents no longer
    than it). Between two rows every limit is answered too: cutting at L between
    them gives tokens_within + L * docs_over of the lower row. An empty table
    gives no rows.

    The sums run over the histogram, not over documents: first within blocks of
    1,024 lengths, then over the blocks' totals, so that no task holds every length.
    """
    counts = encoded_lengths(docs, folder).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    # Both uses below read one copy; the texts are encoded once.
    counts = counts.checkpoint()
    totals = counts.groupBy("block").agg(
        F.sum("n_docs").alias("block_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("block_tokens")
    )
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    totals = totals.select(
        "block",
        F.coalesce(F.sum("block_docs").over(longer), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("later_tokens"),
        F.sum("block_docs").over(every).alias("all_docs"),
        F.sum("block_tokens").over(every).alias("total_tokens"),
    )
    after = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.col("later_docs") + F.coalesce(F.sum("n_docs").over(after), F.lit(0))
    tokens_over = F.col("later_tokens") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(after), F.lit(0))
    rows = counts.join(totals, "block").withColumn("docs_over", over).withColumn("tokens_over", tokens_over)
    within = F.col("total_tokens") - F.col("tokens_over")
    return rows.select(
        "n_tokens",
        "n_docs",
        (F.col("all_docs") - F.col("docs_over")).alias("docs_within"),
        within.alias("tokens_within"),
        "docs_over",
        "total_tokens",
        (within + F.col("n_tokens") * F.col("docs_over")).alias("truncated_tokens"),
        ((F.col("all_docs") - F.col("docs_over")) / F.col("all_docs")).alias("quantile"),
    )


def token_length_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length histogram of all documents."""
    ensure_work_dir(spark)
    return length_histogram(spark.read.parquet(f"{tables_dir}/documents.parquet"))
