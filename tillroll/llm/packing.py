"""Packing of documents into training sequences of a fixed length.

Documents are range-sorted by length and numbered within their length. Best-fit
decreasing then runs in bulk: a sweep goes from the longest documents to the
shortest and gives all documents of one length the smallest gaps that hold them.
Documents that want the same gap are told apart by their rank, the gaps left over
are updated, and the sweep goes on. Equal documents and equal gaps are handled as
one run, so the sweep has at most a few runs per possible length however many
documents there are; its outcome is a small table of runs in which every
document looks up its place by length and rank.
"""

from __future__ import annotations

import bisect
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import encode, tokenizer_folder
from tillroll.operators.ordering import keyed_scan
from tillroll.session import ensure_work_dir

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
RUN_SCHEMA = "run_length long, first_rank long, last_rank long, n_sequences long, first_sequence long, first_offset long"


def document_pieces(docs: DataFrame, folder: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token ids with an end mark, as one piece, or cut into pieces of
    `limit` tokens of which the first may be shorter. A null text is empty."""
    folder = tokenizer_folder(folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(array("I", [*encode(text.as_py(), folder), END_OF_TEXT]))
                start, stop = 0, len(ids) % limit or min(limit, len(ids))
                for piece in range(-(-len(ids) // limit)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start, stop = stop, stop + limit
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECE_SCHEMA)


def best_fit_runs(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over runs of equal pieces and equal gaps.

    Takes the number of pieces of each length. In each run returned, the pieces of
    one length with ranks first..last are dealt in turn to n_sequences sequences
    from first_sequence on, one behind the other from first_offset on.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    runs, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                bisect.insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 1, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (limit // length))
                leave(limit, opened, new)
                opened += new
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(at)
            each = min(gap // length, left)
            used = min(n, left // each)
            runs.append((length, rank, rank + used * each - 1, used, first, limit - gap))
            leave(gap - each * length, first, used)
            leave(gap, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return runs


def pack_documents(docs: DataFrame, folder: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document into as few sequences of at most `limit` tokens as best-fit
    decreasing finds.

    One row per piece: doc_id, piece, start (the document's ids before it),
    length, ids_crc32 (of its ids as little-endian 32-bit integers), sequence_id
    and offset (its place there; sequences are gapless from 0). Null and empty
    texts are one end mark; repeated rows and null ids are packed like any
    other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = document_pieces(docs, folder, limit).checkpoint()
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(best_fit_runs(counts, limit), RUN_SCHEMA)
    ranked = keyed_scan(pieces, ["length"], [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")], pos_col="rank")
    # The runs number a few per possible length, whatever the size of the corpus.
    placed = ranked.join(
        F.broadcast(runs),
        (F.col("length") == F.col("run_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
    )
    turn = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + turn % F.col("n_sequences")).alias("sequence_id"),
        (F.col("first_offset") + F.floor(turn / F.col("n_sequences")) * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    ensure_work_dir(spark)
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
