"""Removal of byte strings that earlier documents hold, by refined buckets of q-grams.

A string of MATCH bytes goes if it also starts in a document with a smaller id. Sorting
every position of a corpus would shuffle many times its size, so buckets are built over a
few positions and refined only where they leave something open:

1. Each string of MATCH bytes is looked up by its least short gram (by hash), which equal
   strings share. About one position in eighteen is such a gram.
2. Within the bucket of a gram, positions are sorted by the identifier of their context:
   all strings of MATCH bytes around the gram. Contexts that an earlier document holds are
   repeated as a whole; a gram that only one document holds settles its strings too.
3. What stays open is put into buckets of longer grams, in the end of whole strings. The
   identifier of a longer gram comes from the identifiers of two shorter ones, at its begin
   and at a later offset.

Two strings count as equal if both their gram's and their context's identifiers are, which
have 40 bits each in the rows of the buckets. Within a document, 63 of these bits name a context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import mix, row_slices, text_bytes
from tillroll.session import ensure_work_dir

#: Bytes of a string that counts as repeated.
MATCH = 50
#: Lengths of the grams whose buckets are built one after the other.
GRAMS = (20, 36, MATCH)
#: Offsets at which two identifiers make a longer one, from single bytes on.
OFFSETS = (1, 2, 4, 8, 4, 16, MATCH - 36)
#: Bytes of text that are worked on at once.
PIECE = 1 << 18
#: Contexts of one gram within a few megabytes of text from which on they skip its bucket.
COMMON = 64

_BYTES = mix(np.arange(256, dtype=np.uint64), salt=12)
_ODD = mix(np.arange(len(OFFSETS) + 2, dtype=np.uint64), salt=13) | np.uint64(1)
_LAST = np.uint64(2**64 - 1)
#: A context's name is its identifier in the upper 40 bits, then the lowest 23 bits of its
#: gram's. The last bit is free for a verdict.
_CONTEXT, _GRAM = 2**64 - 2**24, 2**23 - 1
#: Columns of a bucket's row. Context and gram stand side by side, with their empty bytes
#: outwards, so that a shuffle packs all of a row but these ten bytes well.
BUCKET_ROW = "context long, gram long, doc long, known boolean"


def gram_identifiers(raw: np.ndarray) -> dict[int, np.ndarray]:
    """For each length of GRAMS the identifiers of all grams of the text."""
    ids, size, found = _BYTES[raw], 1, {}
    for offset, odd in zip(OFFSETS, _ODD):
        longer = ids[:-offset] * odd
        longer += ids[offset:]
        ids, size = longer, size + offset
        if size in GRAMS:
            found[size] = mix(ids)
    return found


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every `width` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def _of_row(identifiers: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Identifiers that differ between the rows of a batch."""
    return mix(identifiers + rows.astype(np.uint64) * _ODD[-1])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values a sorted array holds."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


class Strings:
    """The strings of MATCH bytes in parts of texts laid end to end, by start, and what is
    known of them. `parts` has the text's row, first byte and end of every part."""

    def __init__(self, raw: np.ndarray, parts: np.ndarray):
        rows, begins, ends = parts.T
        stops = np.cumsum(ends - begins)
        text = np.concatenate([raw[a:b] for a, b in zip(begins, ends)])
        self.ids, own = gram_identifiers(text), np.repeat(np.arange(len(parts)), ends - begins)
        n = len(self.ids[MATCH])
        self.row, self.moved = rows[own], (begins - stops + ends - begins)[own]
        self.first, self.last = (stops - ends + begins)[own], (stops - MATCH)[own]
        self.open = np.arange(n) <= self.last[:n]
        self.repeated = np.zeros(n, bool)

    def anchors(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The grams that are the least of an open string: places, context names, first
        and last string of each context; and the least gram of every string."""
        grams, width, whole = self.ids[size], MATCH - size + 1, self.ids[MATCH]
        least = _slide(grams, width, np.minimum)
        edge = np.zeros(width - 1, np.uint64)
        at = np.flatnonzero(_slide(np.concatenate([edge, np.where(self.open, least, 0), edge]), width, np.maximum) == grams)
        first, last = np.maximum(at - width + 1, self.first[at]), np.minimum(at, self.last[at])
        shape = ((at - first) * MATCH + last - first).astype(np.uint64)
        contexts = mix(whole[first] * _ODD[-2] + whole[last] + shape * _ODD[-1], salt=size)
        names = contexts & np.uint64(_CONTEXT) | (grams[at] >> np.uint64(24) & np.uint64(_GRAM)) << np.uint64(1)
        return at, names, first, last, least

    def settle(self, size: int, repeated: np.ndarray, unsettled: np.ndarray) -> None:
        """Apply what the buckets of grams of one size have shown."""
        at, contexts, first, last, least = self.anchors(size)
        contexts, change = _of_row(contexts, self.row[at]), np.zeros(len(self.open) + 1, np.int64)
        gone = _among(contexts, repeated)
        np.add.at(change, first[gone], 1)
        np.add.at(change, last[gone] + 1, -1)
        self.repeated |= np.cumsum(change[:-1]) > 0
        going_on, live = np.full(len(self.ids[size]), _LAST), at[_among(contexts, unsettled)]
        going_on[live] = self.ids[size][live]
        self.open &= ~self.repeated & (_slide(going_on, MATCH - size + 1, np.minimum) == least)


def _known(batch: pa.RecordBatch, levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the first levels have shown for a batch: contexts that are repeated and those still
    open, both sorted, and for each row whether there are any."""
    repeated, unsettled, some = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], np.zeros(batch.num_rows, bool)
    for level in range(levels):
        lists = batch.column(f"level_{level}")
        marks, rows = lists.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
        some[rows] = True
        contexts, again = _of_row(marks & ~np.uint64(1), rows), (marks & np.uint64(1)) > 0
        repeated.append(contexts[again])
        unsettled.append(contexts[~again])
    return np.sort(np.concatenate(repeated)), np.sort(np.concatenate(unsettled)), some


def _strings(batch: pa.RecordBatch, levels: int, piece: int) -> Iterator[Strings]:
    """The strings of all texts that the first levels leave open, a piece at a time."""
    raw, begins = text_bytes(batch.column("text"))
    repeated, unsettled, some = _known(batch, levels)
    parts, size = [], 0
    for row, (begin, end) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
        for start in range(begin, end - MATCH + 1, piece) if some[row] or not levels else ():
            parts.append((row, start, min(start + piece + MATCH - 1, end)))
            size += parts[-1][2] - start
            if size >= piece:
                yield _settled(Strings(raw, np.array(parts)), levels, repeated, unsettled)
                parts, size = [], 0
    if parts:
        yield _settled(Strings(raw, np.array(parts)), levels, repeated, unsettled)


def _settled(strings: Strings, levels: int, repeated: np.ndarray, unsettled: np.ndarray) -> Strings:
    for size in GRAMS[:levels]:
        strings.settle(size, repeated, unsettled)
    return strings


def _rows(batches: Iterator[pa.RecordBatch], level: int, piece: int, common: int) -> Iterator[pa.RecordBatch]:
    """One row for each gram and context that a document has at this level."""
    for batch in (part for whole in batches for part in row_slices(whole)):
        docs, found = batch.column("doc").to_numpy(), [np.zeros((3, 0), np.uint64)]
        for strings in _strings(batch, level, piece):
            at, contexts, *_ = strings.anchors(GRAMS[level])
            # Five bytes tell grams apart well enough to find those that documents share.
            grams = strings.ids[GRAMS[level]][at] >> np.uint64(24)
            found.append(np.stack([grams, contexts & np.uint64(_CONTEXT), docs[strings.row[at]].view(np.uint64)]))
        grams, contexts, owners = np.concatenate(found, axis=1)
        yield _bucket_rows(grams, contexts, owners.view(np.int64), common)


def _bucket_rows(grams: np.ndarray, contexts: np.ndarray, docs: np.ndarray, common: int) -> pa.RecordBatch:
    """Distinct rows for the buckets. Rows of common grams that are decided by the rows at
    hand carry the decision and a bucket of their own, so that no bucket grows with the
    number of documents that hold a common line."""
    order = np.lexsort((docs, contexts, grams))
    changed = lambda x: np.append(True, x[order][1:] != x[order][:-1])[: len(order)]
    new_gram = changed(grams)
    new_context = new_gram | changed(contexts)
    new = new_context | changed(docs)
    order, new_gram, new_context = order[new], new_gram[new], new_context[new]
    repeated, unsettled = np.zeros(len(order), bool), np.zeros(len(order), bool)
    if len(order):
        begins = np.flatnonzero(new_gram)
        sizes = np.diff(np.append(begins, len(order)))
        repeated = np.repeat(sizes > common, sizes) & ~new_context
        firsts = np.flatnonzero(new_context)
        begins, owners = np.searchsorted(firsts, begins), docs[order[firsts]]
        sizes = np.diff(np.append(begins, len(firsts)))
        lows, highs = np.minimum.reduceat(owners, begins), np.maximum.reduceat(owners, begins)
        several = np.repeat((sizes > common) & (lows < highs), sizes)
        unsettled[firsts[several]] = True
        # Two contexts of different documents stay as witnesses that the gram is shared.
        for extremes in (lows, highs):
            hits = np.flatnonzero(several & (owners == np.repeat(extremes, sizes)))
            unsettled[firsts[hits[np.unique(np.repeat(begins, sizes)[hits], return_index=True)[1]]]] = False
    decided = repeated | unsettled
    # In the order of the texts again, in which neighbours share a document and compress better.
    back = np.argsort(order)
    order, repeated, decided = order[back], repeated[back], decided[back]
    grams, contexts, docs = grams[order], contexts[order], docs[order]
    own = mix(contexts + docs.view(np.uint64)) & ~np.uint64(_GRAM) | grams & np.uint64(_GRAM)
    grams = np.where(decided, own, grams)
    return pa.RecordBatch.from_arrays(
        [pa.array(contexts.view(np.int64)), pa.array(grams.view(np.int64)), pa.array(docs), pa.array(repeated, mask=~decided)],
        ["context", "gram", "doc", "known"],
    )


def _verdicts(rows: DataFrame) -> DataFrame:
    """Per document the contexts that an earlier one repeats, with the lowest bit set, and
    those that are still open."""
    in_order, bucket = Window.partitionBy("gram", "context").orderBy("doc"), Window.partitionBy("gram")
    differ = lambda c: F.min(c).over(bucket) < F.max(c).over(bucket)
    judged = rows.withColumn("repeated", F.coalesce("known", F.first("doc").over(in_order) < F.col("doc")))
    judged = judged.withColumn("shared", F.col("known").isNotNull() | (differ("context") & differ("doc")))
    mark = F.col("context") + F.col("gram").bitwiseAND(F.lit(_GRAM)) * 2 + F.col("repeated").cast("long")
    return judged.where("repeated or shared").groupBy("doc").agg(F.collect_list(mark).alias("marks"))


def _removed(batches: Iterator[pa.RecordBatch], piece: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in (part for whole in batches for part in row_slices(whole)):
        raw, begins = text_bytes(batch.column("text"))
        change = np.zeros(len(raw) + 1, np.int64)
        for strings in _strings(batch, len(GRAMS), piece):
            at = np.flatnonzero(strings.repeated)
            np.add.at(change, at + strings.moved[at], 1)
            np.add.at(change, at + strings.moved[at] + MATCH, -1)
        gone, spans, kept = np.cumsum(change[:-1]) > 0, [], []
        for begin, end in zip(begins[:-1], begins[1:]):
            cut = gone[begin:end]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], cut, [False]]).astype(np.int8))) if cut.any() else np.zeros(0, int)
            spans.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
            kept.append((raw[begin:end][~cut] if len(edges) else raw[begin:end]).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])


def remove_repeated_bytes(docs: DataFrame, piece: int = PIECE, common: int = COMMON) -> DataFrame:
    """doc_id, removed (spans of byte offsets, end exclusive) and kept (the remaining
    bytes of the UTF-8 text) of every row of docs.

    Each byte goes that a string of MATCH bytes covers which also starts in a document with
    a smaller id. Strings are judged on the texts as given and never cross documents. The
    first document with a string keeps it, and so do all rows that share this
    document's id. A null id counts as the smallest. Null and empty texts, and those under
    MATCH bytes, lose nothing. Other columns of docs are ignored. `piece` and `common`
    bound the memory and the size of buckets and don't change the result.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = marked = docs.select("doc_id", key.alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    # One plan without checkpoints, in which all passes share one shuffle of the texts.
    verdicts = []
    for level in range(len(GRAMS)):
        rows = marked.mapInArrow(lambda batches, level=level: _rows(batches, level, piece, common), BUCKET_ROW)
        verdicts.append(_verdicts(rows).withColumnRenamed("marks", f"level_{level}"))
        marked = texts
        for found in verdicts:
            marked = marked.join(found, "doc", "left")
    return marked.mapInArrow(lambda batches: _removed(batches, piece), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, removed array<struct<start:long,stop:long>>, kept binary")


def kept_bytes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them earlier documents repeat, in how many
    spans, and the digest of the rest."""
    ensure_work_dir(spark)
    found = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
