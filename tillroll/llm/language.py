"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to two bytes. A byte is coded in
the longest context that has seen it; escapes to shorter contexts cost the
probability that a context gives to bytes it hasn't seen (method C: distinct
followers over total plus distinct followers). The statistics are frozen after
training, so the cost of every byte after every context is a table, and a text's
code length is a sum of lookups. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import WHITE, row_slices, text_bytes

#: Texts per language that the statistics are learned from, at most about so many.
TRAINING_TEXTS = 5000
#: Bytes with a symbol of their own; all rarer ones share one.
SYMBOLS = 95
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[list(WHITE)] = 32


def _triples(texts: pa.Array, code: np.ndarray, blank: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the two before it as one number, and where each text begins.
    A text starts after blanks."""
    raw, ends = text_bytes(texts)
    last = code[raw].astype(np.int32)
    starts = ends[:-1][np.diff(ends) > 0]
    middle = np.concatenate([[blank], last[:-1]]) if len(last) else last
    middle[starts] = blank
    first = np.concatenate([[blank], middle[:-1]]) if len(last) else last
    first[starts] = blank
    return ((first * base + middle) * base + last).astype(np.int32), ends


def _costs(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each two, from counts[first, middle, last]."""
    cost = np.full(counts.shape[-1], 1.0 / counts.shape[-1])
    for table in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total, kinds = table.sum(axis=-1, keepdims=True), (table > 0).sum(axis=-1, keepdims=True)
        seen = np.maximum(total + kinds, 1)
        cost = np.where(table > 0, table / seen, np.where(total > 0, kinds / seen, 1.0) * cost)
    return -np.log2(cost).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    costs: list[np.ndarray]

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text (row) in each language (column)."""
        triples, ends = _triples(texts, self.code, int(self.code[32]), SYMBOLS + 1)
        out = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(np.diff(ends))
        for k, cost in enumerate(self.costs):
            if len(full):
                out[full, k] = np.add.reduceat(cost[triples], ends[full], dtype=np.float64)
        return out


def learn_languages(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from rows (text, lang); rows with a null in either don't count. Of a
    language with more than `training_texts` texts, a random share of about that
    many is read."""
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], _FOLD, [])
    sample = labelled.sampleBy("lang", {lang: min(1.0, training_texts / n) for lang, n in sizes.items()}, seed=5)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in row_slices(batch)):
            langs = part.column(1).to_pylist()
            for lang in sorted(set(langs)):
                own = part.column(0).filter(pa.array([x == lang for x in langs]))
                triples, n = np.unique(_triples(own, _FOLD.astype(np.int32), 32, 256)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(triples), pa.array(n)], ["lang", "triple", "n"])

    rows = sample.select(F.col("text").cast("string").alias("text"), "lang").mapInArrow(count, "lang string, triple int, n long")
    found = rows.groupBy("lang", "triple").agg(F.sum("n").alias("n")).toArrow()
    langs, triples, n = np.array(found["lang"].to_pylist(), object), found["triple"].to_numpy(), found["n"].to_numpy()
    frequent = np.argsort(-np.bincount(triples & 255, n, 256), kind="stable")[:SYMBOLS]
    symbol = np.full(256, SYMBOLS)
    symbol[frequent] = np.arange(SYMBOLS)
    base, costs, languages = SYMBOLS + 1, [], sorted(sizes)
    for lang in languages:
        own = langs == lang
        at = (symbol[triples[own] >> 16] * base + symbol[(triples[own] >> 8) & 255]) * base + symbol[triples[own] & 255]
        costs.append(_costs(np.bincount(at, n[own], base**3).reshape(base, base, base)).ravel())
    return LanguageModel(languages, symbol[_FOLD].astype(np.int32), costs)


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` to docs(…, text): the language with the shortest code,
    and its share of the likelihood. Texts that are null or have no letter are
    `und` with score 0, as is every text if no language was learned. The text
    column itself is dropped; the others stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "text"]
    fields = docs.select(kept).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in (p for batch in batches for p in row_slices(batch)):
            texts = part.column("text")
            known = np.array([_has_letter(text) for text in texts.to_pylist()], bool) & bool(model.languages)
            names, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
            if known.any():
                bits = model.bits(texts)
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                names[known] = np.array(model.languages, object)[best[known]]
                score[known] = share[known]
            columns = [part.column(c) for c in kept] + [pa.array(names, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(run, fields)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(rows, model)
