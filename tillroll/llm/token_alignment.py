"""Alignment of two tokenizers over a corpus, with corpus-wide counts of aligned tokens.

A byte-level vocabulary (A) and a vocabulary of pieces (B) cut the same bytes. Where a
token of each ends at one byte offset, the two are linked, and the tokens up to there form
a group. Encoding takes most of the time, so it is done once and the ids are written. Links
are then counted in two passes over them:

1. Every task counts its pairs of ids. A minimal perfect hash then gives each distinct pair
   an index, so that counts are plain vectors, which are summed as a tree of tasks.
2. The ids are aligned again, and each link looks up its count. The pair stored at its
   index tells whether the pair is known.

The index holds at most INDEXED pairs, those that most tasks have seen. Any further, rare
ones are counted and looked up by joins.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import VOCABULARY, encode, tokenizer_folder
from tillroll.llm.words import mix, row_slices, text_bytes
from tillroll.session import ensure_work_dir

PIECES = "piece_bpe_32k.model"
#: Pairs that the broadcast index holds at most; each takes about 30 bytes.
INDEXED = 1 << 21
#: Entries of a count vector that travel together, and vectors that one task adds up.
BLOCK, FAN_IN = 1 << 16, 64

ALIGNED_SCHEMA = "doc_id {}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, others array<long>"


@functools.cache
def _byte_tokens(folder: str) -> list[bytes]:
    """The bytes of every id of the byte-level vocabulary. Its entries write each byte as
    one character: printable Latin-1 as it is, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    tokens = [b""] * (max(ids.values()) + 1)
    for entry, i in ids.items():
        tokens[i] = bytes(byte_of[c] for c in entry) if all(c in byte_of for c in entry) else entry.encode()
    return tokens


@functools.cache
def _pieces(folder: str):
    """The piece encoder and the bytes of every piece."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


@functools.cache
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers under n, left-aligned, and how many each has."""
    texts = np.arange(n).astype(f"S{len(str(n))}")
    return texts.view(np.uint8).reshape(n, -1), np.char.str_len(texts)


def _id_type(folder: str) -> np.dtype:
    """The smallest type that holds every id of both vocabularies."""
    return np.min_scalar_type(max(len(_byte_tokens(folder)), len(_pieces(folder)[1])))


def _encoded(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, and as `a` and `b` the ids that the two tokenizers give each text, none for texts
    that one of them does not give back byte by byte."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_bytes, (model, b_bytes), kind = _byte_tokens(folder), _pieces(folder), _id_type(folder)
        for batch in (part for whole in batches for part in row_slices(whole)):
            columns = [], []
            for text in batch.column("text").to_pylist():
                a, b = [], []
                if text:
                    spaced = " " + text
                    a, b, plain = encode(spaced, folder), model.encode(text, num_threads=1), spaced.encode()
                    if not b"".join(map(a_bytes.__getitem__, a)) == plain == b"".join(map(b_bytes.__getitem__, b)):
                        a, b = [], []
                for column, ids in zip(columns, (a, b)):
                    column.append(np.array(ids, kind).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.binary()) for c in columns]], ["doc_id", "a", "b"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, a binary, b binary")


class Alignment:
    """The tokens and links of some encoded texts, end to end."""

    def __init__(self, batch: pa.RecordBatch, folder: str):
        a_bytes, b_bytes, kind = _byte_tokens(folder), _pieces(folder)[1], _id_type(folder)

        def ids(column: str) -> tuple[np.ndarray, np.ndarray]:
            raw, begins = text_bytes(batch.column(column))
            return np.frombuffer(raw.tobytes(), kind).astype(np.int64), np.diff(begins) // kind.itemsize

        (self.a_ids, a_count), (self.b_ids, b_count) = ids("a"), ids("b")
        self.a_count, self.b_count, self.n_b = a_count, b_count, len(b_bytes)
        a_ends = np.cumsum(np.array([len(t) for t in a_bytes])[self.a_ids])
        b_ends = np.cumsum(np.array([len(t) for t in b_bytes])[self.b_ids])
        is_end = np.zeros((2, a_ends[-1] + 1 if len(a_ends) else 1), bool)
        is_end[0, a_ends], is_end[1, b_ends] = True, True
        self.a_at, self.b_at = np.flatnonzero(is_end[1, a_ends]), np.flatnonzero(is_end[0, b_ends])
        self.pairs = self.a_ids[self.a_at] * self.n_b + self.b_ids[self.b_at]
        self.links = np.searchsorted(self.a_at, np.append(0, np.cumsum(a_count)))

    def groups(self) -> pa.Array:
        """Each text's groups as a1,a2|b1;a3|b2,b3 in order of the text."""
        n_a, n_b = len(self.a_ids), len(self.b_ids)
        marks_a, marks_b = np.full(n_a, ord(",")), np.full(n_b, ord(","))
        marks_a[self.a_at], marks_b[self.b_at] = ord("|"), ord(";")
        group_a = np.searchsorted(self.a_at, np.arange(n_a))
        group_b = np.searchsorted(self.b_at, np.arange(n_b))
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        ids, marks = np.concatenate([self.a_ids, self.b_ids])[order], np.concatenate([marks_a, marks_b])[order]
        digits, lengths = _decimals(max(self.n_b, 1 << 16))
        cells = np.concatenate([digits[ids], marks[:, None].astype(np.uint8)], axis=1)
        used = np.arange(cells.shape[1]) < lengths[ids][:, None]
        used[:, -1] = True
        tokens = np.append(0, np.cumsum(self.a_count + self.b_count))
        # No separator follows a text's last group.
        used[tokens[1:][np.diff(tokens) > 0] - 1, -1] = False
        ends = np.append(0, np.cumsum(used.sum(axis=1)))[tokens]
        return pa.LargeStringArray.from_buffers(len(tokens) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(cells[used])).cast(pa.string())


class PairIndex:
    """A minimal perfect hash of distinct pairs. On every level, pairs that share their slot
    with no other take it, and the others go to the next level."""

    def __init__(self, pairs: np.ndarray):
        self.levels, placed, left = [], [], np.sort(pairs)
        while len(left):
            slot = self._slots(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slot, minlength=2 * len(left))[slot] == 1
            index = np.full(2 * len(left), -1, np.int32)
            index[slot[alone]] = sum(map(len, placed)) + np.arange(alone.sum())
            placed.append(left[alone])
            self.levels.append(index)
            left = left[~alone]
        self.pairs = np.concatenate([np.zeros(0, np.int64), *placed])

    @staticmethod
    def _slots(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(pairs.view(np.uint64), salt=level) % np.uint64(size)).astype(np.int64)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The index of each pair, -1 for one that is not held."""
        found, left = np.full(len(pairs), -1), np.arange(len(pairs))
        for level, index in enumerate(self.levels):
            found[left] = index[self._slots(pairs[left], level, len(index))]
            left = left[found[left] < 0]
        known = found >= 0
        known[known] = self.pairs[found[known]] == pairs[known]
        return np.where(known, found, -1)


def _partial_counts(encoded: DataFrame, folder: str) -> DataFrame:
    """Pairs and how often tasks have linked them: a row per pair and a few megabytes of text
    at most, most often one per pair and task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in (part for whole in batches for part in row_slices(whole, "a")):
            new, times = np.unique(Alignment(batch, folder).pairs, return_counts=True)
            pairs, back = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, times]), len(pairs)).astype(np.int64)
            if len(pairs) > INDEXED:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return encoded.mapInArrow(count, "pair long, n long")


def _summed_vector(partial: DataFrame, index) -> np.ndarray:
    """The counts of all indexed pairs: every task fills a vector, and FAN_IN vectors at a time are added."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(index.value.pairs), np.int64)
        for batch in batches:
            at = index.value.find(batch.column("pair").to_numpy())
            np.add.at(vector, at[at >= 0], batch.column("n").to_numpy()[at >= 0])
        blocks = [(k, vector[k * BLOCK : (k + 1) * BLOCK]) for k in range(-(-len(vector) // BLOCK))]
        rows = [(k, TaskContext.get().partitionId(), block.tobytes()) for k, block in blocks if block.any()]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())], ["block", "part", "counts"])

    def add(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer(), np.int64) for v in vectors.column("counts"))
        return vectors.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))

    schema, parts = "block long, part long, counts binary", partial.rdd.getNumPartitions()
    sums = partial.mapInArrow(fill, schema)
    while parts > 1:
        parts = -(-parts // FAN_IN)
        sums = sums.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("block", "part").applyInArrow(add, schema)
    vector = np.zeros(len(index.value.pairs), np.int64)
    for row in sums.toLocalIterator():
        block = np.frombuffer(row.counts, np.int64)
        vector[row.block * BLOCK : row.block * BLOCK + len(block)] = block
    return vector


def align_tokens(docs: DataFrame, folder: str | None = None, indexed: int = INDEXED) -> DataFrame:
    """Per row of docs: doc_id, the numbers of A tokens, B tokens, groups and links, n_best
    (links whose count is the highest of their B id in the corpus, ties included), count_sum
    (over links) and groups (as a1,a2|b1;a3|b2,b3).

    A is given a space and the text, B the text, before which it puts a space itself. Strings
    of special tokens are plain text. Null and empty texts, and those that one of the
    tokenizers does not give back byte by byte, have no tokens: zeros and an empty
    string. Repeated rows count each time. `indexed` bounds the index of pairs, not the result.
    """
    spark, folder = docs.sparkSession, tokenizer_folder(folder)
    encoded = _encoded(docs, folder).checkpoint()
    partial = _partial_counts(encoded, folder).checkpoint()
    seen = partial.groupBy("pair").agg(F.count(F.lit(1)).alias("tasks"))
    held = seen.orderBy(F.desc("tasks"), "pair").limit(indexed + 1).select("pair").toArrow().column(0).to_numpy()
    index = spark.sparkContext.broadcast(PairIndex(held[:indexed]))
    counts = _summed_vector(partial, index)
    n_b = len(_pieces(folder)[1])
    best = np.zeros(n_b, np.int64)
    np.maximum.at(best, index.value.pairs % n_b, counts)
    rare = None
    if len(held) > indexed:
        rare = partial.mapInArrow(lambda batches: (b.filter(pa.array(index.value.find(b.column(0).to_numpy()) < 0)) for b in batches), partial.schema)
        rare = rare.groupBy("pair").agg(F.sum("n").alias("count")).checkpoint()
        for b, count in rare.groupBy(F.col("pair") % n_b).agg(F.max("count")).collect():  # at most one row per B id
            best[b] = max(best[b], count)
    table = spark.sparkContext.broadcast((counts, best))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = table.value
        for batch in (part for whole in batches for part in row_slices(whole, "a")):
            found = Alignment(batch, folder)
            at = index.value.find(found.pairs)
            count = np.where(at >= 0, np.append(counts, 0)[at], 0)
            is_best = (at >= 0) & (count == best[found.pairs % n_b])
            per_text = lambda values: np.diff(np.append(0, np.cumsum(values))[found.links])
            n_links = np.diff(found.links)
            others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(at < 0))[found.links], pa.int32()), pa.array(found.pairs[at < 0]))
            columns = [found.a_count, found.b_count, n_links, n_links, per_text(is_best), per_text(count)]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "others"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns], found.groups(), others], names)

    out = encoded.mapInArrow(look_up, ALIGNED_SCHEMA.format(docs.schema["doc_id"].dataType.simpleString()))
    return out.drop("others") if rare is None else _with_rare(out, rare, best)


def _with_rare(out: DataFrame, rare: DataFrame, best: np.ndarray) -> DataFrame:
    """Add the counts of links whose pairs the index does not hold."""
    spark, out = out.sparkSession, out.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    highest = spark.createDataFrame(pa.table({"b": np.arange(len(best)), "highest": best}))
    rare = rare.join(highest, F.col("pair") % len(best) == F.col("b"))
    links = out.select("_row", F.explode("others").alias("pair")).groupBy("_row", "pair").agg(F.count(F.lit(1)).alias("n"))
    more = links.join(rare, "pair").groupBy("_row").agg(
        F.sum(F.col("n") * F.col("count")).alias("_sum"), F.sum(F.when(F.col("count") == F.col("highest"), F.col("n")).otherwise(0)).alias("_best")
    )
    added = lambda c, extra: (F.col(c) + F.coalesce(extra, F.lit(0))).alias(c)
    sums = {"n_best": added("n_best", F.col("_best")), "count_sum": added("count_sum", F.col("_sum"))}
    return out.join(more, "_row", "left").select(*[sums.get(c, F.col(c)) for c in out.columns if c not in ("_row", "others")])


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the figures of its alignment, with a digest of its groups (none
    without tokens)."""
    ensure_work_dir(spark)
    found = align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
