"""Similarity join of documents on their word shingles, and groups of near copies.

1. Each document becomes a sketch: the number of its distinct shingles, a 128-bit
   fingerprint of their set, and MinHash values. Documents with one fingerprint
   form a class, which the rest handles as one text.
2. Classes that share all values of a band of the sketch meet in a bucket. Each pair
   there has its MinHash values compared a few at a time and is dropped as soon
   as the posterior probability that its similarity reaches the threshold is
   under the tolerance.
3. Surviving links join classes into clusters, within which every pair is compared
   exactly on the shingles themselves.

No step writes out pairs. A task compares pairs in memory and returns a count and
one link to its group per class. Large buckets and clusters are cut into blocks,
and each pair of blocks is a unit of work of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, local_roots
from tillroll.llm.words import mix, row_slices, text_shingles
from tillroll.session import ensure_work_dir

SIMILARITY = 0.8
#: 24 bands of 4 values: a pair at the threshold shares none with probability 3e-6.
BANDS, BAND_VALUES = 24, 4
VALUES = BANDS * BAND_VALUES
TOLERANCE = 1e-7
STEP = 16
BUCKET_BLOCK = 1024
CLUSTER_BLOCK_SHINGLES = 1_000_000

_FACTORS = np.random.RandomState(7).randint(1, 2**31, (2, VALUES)).astype(np.uint32) | np.uint32(1)


def sketch(found: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """MinHash values (a row per text) and the set fingerprint of each text that has shingles."""
    starts = begins[:-1]
    low, high = found.astype(np.uint32), (found >> np.uint64(32)).astype(np.uint32)
    values = np.empty((len(starts), VALUES), np.uint32)
    for k in range(VALUES):
        hashed = (low * _FACTORS[0, k]) ^ (high * _FACTORS[1, k])
        values[:, k] = np.minimum.reduceat((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D), starts)
    sums = np.stack([np.add.reduceat(mix(found, salt), starts) for salt in (1, 2)], axis=1)
    return values, [row.tobytes() for row in sums]


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, fingerprint and MinHash values of every row; the
    last two are null for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in row_slices(batch)):
            found, begins = text_shingles(part.column(2))
            sizes = np.diff(begins)
            full = np.flatnonzero(sizes)
            prints, signs = [None] * len(sizes), [None] * len(sizes)
            if len(full):
                values, marks = sketch(found, np.append(begins[full], len(found)))
                for row, i in enumerate(full):
                    prints[i], signs[i] = marks[row], values[row].tobytes()
            columns = [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(signs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "print", "signature"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, print binary, signature binary")


def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After how many compared values a pair needs how many matches to stay: with a
    uniform prior, fewer leave a probability under the tolerance that the
    similarity reaches the threshold."""

    def reaches(matches: int, n: int) -> float:
        # The upper tail of Beta(matches + 1, n - matches + 1), as a binomial sum.
        return sum(math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(matches + 1))

    return {n: next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(STEP, VALUES + 1, STEP)}


def in_blocks(rows: DataFrame, key: str, weight: F.Column, limit: int) -> DataFrame:
    """Rows of every key that has two or more, dealt to units of work: `unit` and `side`.

    A key whose weights sum to at most `limit` is one unit. A heavier one is cut into
    blocks by a hash, with a unit for each pair of blocks: side 0 and 1 are its two
    blocks, and side -1 marks the unit of a block with itself.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w")).where("_n > 1")
    blocks = F.ceil(F.col("_w") / limit).cast("int")
    cut = rows.join(sizes, key).withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("print", F.lit(5)), "_blocks").cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    unit = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    side = F.when(F.col("_own") == F.col("_other"), -1).when(F.col("_own") < F.col("_other"), 0).otherwise(1)
    return cut.select(*rows.columns, unit.alias("unit"), side.cast("int").alias("side"))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole units from batches sorted by unit, many small ones together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        units = batch.column("unit").to_numpy()
        cut = int(np.searchsorted(units, units[-1])) if len(units) else 0
        if cut or (held and len(units) and held[-1].column("unit")[-1].as_py() != units[0]):
            if ready := [*held, batch.slice(0, cut)]:
                yield pa.Table.from_batches(ready).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _per_unit(rows: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _units(batches):
            if table.num_rows:
                yield compare(table)

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, schema)


def likely_links(classes: DataFrame, threshold: float) -> DataFrame:
    """Links (u, v) between fingerprints that connect every pair of classes which shares
    a band and isn't dropped by the comparison of MinHash values."""
    needed = fewest_matches(threshold)
    width = 4 * BAND_VALUES
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 1 + b * width, width)) for b in range(BANDS)])
    rows = classes.select("print", F.explode(bands).alias("bucket"))
    met = in_blocks(rows, "bucket", F.lit(1), BUCKET_BLOCK)
    met = met.join(classes.select("print", "signature"), "print")

    def compare(table: pa.Table) -> pa.RecordBatch:
        units, side = table["unit"].to_numpy(), table["side"].to_numpy()
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)
        left, right, alive = [], [], np.arange(len(units))
        for apart in range(1, len(units)):
            alive = alive[alive + apart < len(units)]
            alive = alive[units[alive] == units[alive + apart]]
            if not len(alive):
                break
            # Between two blocks, only pairs across them.
            i = alive[(side[alive] < 0) | (side[alive] != side[alive + apart])]
            matches = np.zeros(len(i), np.int64)
            for at in range(0, VALUES, STEP):
                matches += (values[i, at : at + STEP] == values[i + apart, at : at + STEP]).sum(axis=1)
                stay = matches >= needed[at + STEP]
                i, matches = i[stay], matches[stay]
            left.append(i)
            right.append(i + apart)
        empty = [np.zeros(0, np.int64)]
        root = local_roots(np.concatenate(left or empty), np.concatenate(right or empty), len(units))
        tied = np.flatnonzero(root != np.arange(len(units)))
        return pa.RecordBatch.from_arrays([table["print"].take(pa.array(x)).combine_chunks() for x in (tied, root[tied])], ["u", "v"])

    return _per_unit(met, compare, "u binary, v binary")


def _shared(lists: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    _, where, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    common = count[where] > 1
    column, owner = np.unique(where[common], return_inverse=True)[1], owner[common]
    shared = np.zeros((len(lists), len(lists)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((len(lists), 4096), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    return shared


def exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """For rows (print, cluster, n_rows, shingles): each class's number of linked rows of
    other classes within a unit, and a link to the smallest class it is tied to there."""
    met = in_blocks(members, "cluster", F.size("shingles"), CLUSTER_BLOCK_SHINGLES)

    def compare(table: pa.Table) -> pa.RecordBatch:
        units, side = table["unit"].to_numpy(), table["side"].to_numpy()
        rows, prints = table["n_rows"].to_numpy(), table["print"].combine_chunks()
        values, ends = table["shingles"].combine_chunks(), np.flatnonzero(np.diff(units)) + 1
        links, root = np.zeros(len(units), np.int64), np.arange(len(units))
        for a, b in zip([0, *ends], [*ends, len(units)]):
            lists = [values[int(i)].values.to_numpy() for i in range(a, b)]
            sizes, shared = np.array([len(x) for x in lists]), _shared(lists)
            near = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
            np.fill_diagonal(near, False)
            if side[a] >= 0:
                near &= side[a:b, None] != side[None, a:b]
            links[a:b] = near @ rows[a:b]
            root[a:b] = a + local_roots(*np.nonzero(near), b - a)
        found = [prints, pa.array(links), prints.take(pa.array(root))]
        return pa.RecordBatch.from_arrays(found, ["print", "links", "tied_to"])

    return _per_unit(met, compare, "print binary, links long, tied_to binary")


def _shingle_lists(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in row_slices(batch)):
            found, begins = text_shingles(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("print"), part.column("cluster"), part.column("n_rows"), lists], ["print", "cluster", "n_rows", "shingles"])

    return docs.mapInArrow(run, "print binary, cluster binary, n_rows long, shingles array<long>")


def near_duplicate_groups(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, text_hash, root, class_id, n_links.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles is `threshold` or more. n_links counts the other rows that a document
    is linked to. Documents reachable over links share a `root`, and a class_id, which is
    the smallest doc_id among them. A text under five words has one shingle, all its
    words. A text without words (or null) has no links, a null root, and its own id as
    class_id. Rows that repeat an id are separate rows; where every id of a group is
    null, so is the class_id.
    """
    rows = sketches(docs).checkpoint()
    classes = rows.where("print is not null").groupBy("print").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("doc_id").alias("least_id"), F.min("text_hash").alias("any_text"), F.first("signature").alias("signature")
    )
    classes = classes.checkpoint()
    clusters = connected_components(likely_links(classes, threshold)).select(F.col("node").alias("print"), F.col("root").alias("cluster"))
    clusters = clusters.join(classes.select("print", "n_rows", "any_text"), "print")
    texts = docs.select(F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("any_text"))
    one_each = texts.join(clusters, "any_text").groupBy("print", "cluster", "n_rows").agg(F.first("text").alias("text"))
    exact = exact_links(_shingle_lists(one_each), threshold).checkpoint()
    groups = connected_components(exact.select(F.col("print").alias("u"), F.col("tied_to").alias("v")))
    links = exact.groupBy("print").agg(F.sum("links").alias("links"))
    known = (
        classes.select("print", "n_rows", "least_id")
        .join(groups.withColumnRenamed("node", "print"), "print", "left")
        .join(links, "print", "left")
        .withColumn("root", F.coalesce("root", "print"))
    )
    least = known.groupBy("root").agg(F.min("least_id").alias("class_id"))
    known = known.join(least, "root").select("print", "root", "class_id", (F.coalesce("links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"))
    found = rows.select("doc_id", "text_hash", "print").join(known, "print", "left")
    own = F.when(F.col("print").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return found.select("doc_id", "text_hash", "root", own.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Of every group of near copies the document with the smallest id, all columns as
    they are. Texts without words all stay."""
    groups = near_duplicate_groups(docs, threshold).where("root is not null")
    first = groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    kept = docs.withColumn("_text_hash", F.xxhash64("text")).join(first, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
    worded = F.regexp_like(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]"))
    return kept.unionByName(docs.where(~worded))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    ensure_work_dir(spark)
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_hash", "root")
