"""Quality rules: text measures, a base check, and a short-circuit cascade.

Every document gets its measures and the base check. Documents that pass it go
through the rules of a cascade, which stops at the first rule that rejects them.
The rules run in the order of rejections per second, both measured on a small
sample; the order changes only the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import WHITE, row_slices, shingles, text_bytes, word_hashes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
SAMPLE_ROWS = 1000

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_WHITE_TEXT = WHITE.decode()


@dataclass
class Measured:
    """One text with the measures that are known before the cascade."""

    text: str
    n_words: int
    word_chars: int
    n_symbols: int


def _many_symbols(t: Measured) -> bool:
    return t.n_symbols > 0.1 * t.n_words


def _odd_word_length(t: Measured) -> bool:
    return not 2 * t.n_words <= t.word_chars <= 15 * t.n_words


def _few_letters(t: Measured) -> bool:
    raw = t.text.encode()
    return len(raw) - len(raw.translate(None, _LETTERS)) < 0.4 * t.word_chars


def _capitals(t: Measured) -> bool:
    raw = t.text.encode()
    return len(raw) - len(raw.translate(None, _UPPER)) > 0.3 * t.word_chars


def _exclamations(t: Measured) -> bool:
    return t.text.count("!") > 0.5 * t.n_words


def _repeated_lines(t: Measured) -> bool:
    lines = [line for line in t.text.split("\n") if line.strip(_WHITE_TEXT)]
    return len(lines) - len(set(lines)) > 0.5 * len(lines)


#: Rules of the cascade: a name and a test that is true for a text to reject.
RULES: tuple[tuple[str, Callable[[Measured], bool]], ...] = (
    ("symbols", _many_symbols),
    ("word length", _odd_word_length),
    ("letters", _few_letters),
    ("capitals", _capitals),
    ("exclamations", _exclamations),
    ("repeated lines", _repeated_lines),
)


def _repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its words, and how many of them lie in a five-word window that
    occurs twice or more in the text."""
    words, begins = word_hashes(texts)
    counts = np.diff(begins)
    full = np.where(counts >= 5, counts - 4, 0)
    windows, at = shingles(words, begins)
    owner = np.repeat(np.arange(len(counts)), np.diff(at))
    first_word = np.arange(len(windows)) - np.repeat(at[:-1], np.diff(at)) + np.repeat(begins[:-1], np.diff(at))
    order = np.lexsort((windows, owner))
    same = (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.zeros(len(words) + 6, np.int64)
    np.add.at(cover, first_word[twice & (full[owner] > 0)], 1)
    covered = np.cumsum(cover) - np.concatenate([np.zeros(5, np.int64), np.cumsum(cover)[:-5]]) > 0
    total = np.concatenate([[0], np.cumsum(covered[: len(words)])])
    return counts, total[begins[1:]] - total[begins[:-1]]


def _per_text(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[ends[1:]] - total[ends[:-1]]


def _duplicate_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(_WHITE_TEXT)]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array, rules: Sequence[tuple[str, Callable[[Measured], bool]]]) -> dict[str, np.ndarray | list]:
    """Measures, base check and cascade verdict of each text."""
    raw, ends = text_bytes(texts)
    counted = {}
    counted["n_words"], counted["n_repeat_words"] = _repeated_words(texts)
    kinds = np.zeros(256, np.int8)
    kinds[128:192] = kinds[list(WHITE)] = 1  # white space, and bytes that continue a character
    counted["word_chars"] = _per_text(kinds[raw] == 0, ends)
    kinds[:] = 0
    kinds[list(SYMBOLS)] = 1
    counted["n_symbols"] = _per_text(kinds[raw], ends)
    values = texts.to_pylist()
    counted["n_dup_lines"] = np.array([_duplicate_lines(text) for text in values], np.int64)
    failed = (counted["n_words"] < MIN_WORDS) | (100 * counted["n_repeat_words"] > MAX_REPEAT_PERCENT * counted["n_words"])
    verdicts = []
    for i, text in enumerate(values):
        if failed[i]:
            verdicts.append("base")
            continue
        known = Measured(text, int(counted["n_words"][i]), int(counted["word_chars"][i]), int(counted["n_symbols"][i]))
        verdicts.append(next((name for name, rejects in rules if rejects(known)), None))
    return counted | {"base_failed": failed, "rejected_by": verdicts}


def order_rules(docs: DataFrame, rules=RULES, sample_rows: int = SAMPLE_ROWS) -> list:
    """The rules by rejections per second, most first, as measured on sample_rows
    documents of the first partitions. With no documents the order stays."""

    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in row_slices(batch)):
            raw = measure(part.column(0), ())
            seen = []
            for i, text in enumerate(part.column(0).to_pylist()):
                known = Measured(text or "", int(raw["n_words"][i]), int(raw["word_chars"][i]), int(raw["n_symbols"][i]))
                row = []
                for _, rejects in rules:
                    began = time.perf_counter_ns()
                    hit = rejects(known)
                    row.append([float(hit), float(time.perf_counter_ns() - began)])
                seen.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.list_(pa.list_(pa.float64())))], ["seen"])

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(timed, "seen array<array<double>>").limit(sample_rows).collect()
    if not rows:
        return list(rules)
    hits, cost = np.array([row.seen for row in rows]).sum(axis=0).T
    # Half a hit more keeps a rule that met nothing in the sample in order of its cost.
    return [rules[i] for i in np.argsort(-(hits + 0.5) / (cost + 1), kind="stable")]


def quality_report(docs: DataFrame, rules=RULES) -> DataFrame:
    """One row per document with its measures and verdict.

    doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    five-word windows that the text holds twice or more), base_failed (under ten
    words, or over a fifth of them repeated), kept, and rejected_by (the rule
    that rejected the text, or null). A null text has no words. Other columns of
    the input don't matter; repeated rows each get their row.
    """
    ordered = order_rules(docs, rules)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in row_slices(batch)):
            found = measure(part.column(1), ordered)
            verdict = pa.array(found["rejected_by"], pa.string())
            columns = [part.column(0), *[pa.array(found[n], pa.int64()) for n in names]]
            columns += [pa.array(found["base_failed"], pa.bool_()), verdict.is_null(), verdict]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, "base_failed", "kept", "rejected_by"])

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", base_failed boolean, kept boolean, rejected_by string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(report, schema)


def keep_good_documents(docs: DataFrame, rules=RULES) -> DataFrame:
    """The documents that pass the base check and every rule, all columns as they are."""
    ordered, schema = order_rules(docs, rules), docs.schema

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in row_slices(batch)):
            found = measure(part.column("text"), ordered)["rejected_by"]
            yield part.filter(pa.array([x is None for x in found], pa.bool_()))

    return docs.mapInArrow(passing, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report of all documents."""
    return quality_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
