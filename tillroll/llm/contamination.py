"""Search for benchmark items inside training documents.

A MinHash sketch of a long document says nothing about a passage of thirty words
in it. The items are therefore parted by size, and each size class has its own
sketch: the shingles whose hash lies under a threshold, set so that an item of
the class keeps about SKETCH_SIZE of them. A document is read once; where one of
its shingles is in an item's sketch, the item is a candidate, and its containment
in the document is then computed exactly from all its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import mix, row_slices, text_shingles

CONTAINMENT = 0.8
SKETCH_SIZE = 32
#: Item shingles that one pass over the documents searches for (about 100 MB in a task).
BLOCK_SHINGLES = 4_000_000

_FILTER_BITS = 24


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of the texts in lower case, so that a change of case hides no item."""
    return text_shingles(pc.utf8_lower(texts))


class ItemIndex:
    """Sketches and shingles of a block of items, in arrays that tasks share."""

    def __init__(self, ids: np.ndarray, shingles: np.ndarray, begins: np.ndarray):
        self.ids, self.sizes = ids, np.diff(begins)
        owner = np.repeat(np.arange(len(ids)), self.sizes)
        classes = np.frexp(self.sizes.astype(float))[1]
        share = np.minimum(1.0, SKETCH_SIZE / np.exp2(classes - 1.0))
        kept = (mix(shingles, 77) >> np.uint64(11)).astype(float) / 2**53 < share[owner]
        # An item always keeps its smallest hash, so no item is without a sketch.
        order = np.lexsort((mix(shingles, 77), owner))
        kept[order[np.flatnonzero(np.diff(owner[order], prepend=-1))]] = True
        by_hash = np.argsort(shingles, kind="stable")
        self.shingles, self.owner, self.sketched = shingles[by_hash], owner[by_hash], kept[by_hash]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.shingles >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, found: np.ndarray, begins: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, item number and containment of each item that a text holds."""
        texts = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        near = self.seen[found >> np.uint64(64 - _FILTER_BITS)]
        found, texts = found[near], texts[near]
        low, high = np.searchsorted(self.shingles, found), np.searchsorted(self.shingles, found, side="right")
        n = high - low
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        pairs, where = np.unique(np.repeat(texts, n) * len(self.ids) + self.owner[at], return_inverse=True)
        candidate = np.bincount(where, self.sketched[at], len(pairs)) > 0
        shared = np.bincount(where, minlength=len(pairs))
        text, item = np.divmod(pairs, max(len(self.ids), 1))
        part = shared / self.sizes[item]
        hit = candidate & (part >= threshold)
        return text[hit], item[hit], part[hit]


def _item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """The items' shingles in blocks of bounded size, one block in memory at a time."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in row_slices(batch)):
            found, begins = _shingles(part.column(1))
            lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["item_id", "shingles"])

    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    rows = rows.mapInArrow(hashed, "item_id long, shingles array<long>").where("size(shingles) > 0")
    ids, lists, total = [], [], 0
    for row in rows.toLocalIterator():
        ids.append(row.item_id)
        lists.append(np.array(row.shingles, np.int64).view(np.uint64))
        total += len(lists[-1])
        if total >= BLOCK_SHINGLES:
            yield _index(ids, lists)
            ids, lists, total = [], [], 0
    if ids:
        yield _index(ids, lists)


def _index(ids: list, lists: list[np.ndarray]) -> ItemIndex:
    return ItemIndex(np.array(ids, object), np.concatenate(lists), np.cumsum([0, *map(len, lists)]))


def find_items(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item of which it holds `threshold` or more of the
    distinct five-word shingles, in upper or lower case: doc_id, item_id, containment.

    Items under five words count as one shingle, which only a text of the same
    words has. Null and wordless texts hold nothing and are held by nothing;
    repeated rows give repeated pairs; null ids are returned as null. A large
    item table is searched in blocks, each in its own pass over the documents.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, containment double"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for batch in batches for p in row_slices(batch)):
                text, item, share = index.value.search(*_shingles(part.column(1)), threshold)
                found = [part.column(0).take(pa.array(text)), pa.array(index.value.ids[item], pa.int64()), pa.array(share, pa.float64())]
                yield pa.RecordBatch.from_arrays(found, ["doc_id", "item_id", "containment"])

        return rows.mapInArrow(run, schema)

    found = [search(spark.sparkContext.broadcast(block)) for block in _item_blocks(items)]
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def remove_contaminated(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no item, all columns as they are."""
    schema = docs.schema

    def clean(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for batch in batches for p in row_slices(batch)):
                text, _, _ = index.value.search(*_shingles(part.column("text")), threshold)
                keep = np.ones(part.num_rows, bool)
                keep[text] = False
                yield part.filter(pa.array(keep))

        return run

    for block in _item_blocks(items):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(block)), schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its containment."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return find_items(read("documents"), read("benchmark"))
