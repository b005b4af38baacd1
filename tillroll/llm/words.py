"""Words and word shingles of Arrow text columns as 64-bit hashes.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return. Texts are read as the bytes that Arrow
holds, a few megabytes at a time, so no Python object is made per word and a
batch of very long texts needs no more memory than a batch of short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
SHINGLE_WORDS = 5
WHITE = b" \t\n\v\f\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE)] = True
_BYTE_CODES = np.random.RandomState(20_11).randint(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix finalizer)."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about max_bytes of the column, or one row."""
    size = np.cumsum(_offsets(batch.column(column))[1:] - _offsets(batch.column(column))[:-1])
    at = 0
    while at < batch.num_rows:
        before = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, kept between calls."""

    up = down = np.ones(0, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, 2 * n), _powers(pow(_BASE, -1, 2**64), 2 * n)
        return cls.up, cls.down


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins in them (one
    more entry than texts). A null text is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    ends = _offsets(texts)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and where each text's words begin in them
    (one more entry than texts)."""
    raw, ends = text_bytes(texts)
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    space, edge = _IS_SPACE[raw], np.zeros(n + 1, bool)
    edge[ends] = True
    starts = np.flatnonzero(~space & (np.concatenate([[True], space[:-1]]) | edge[:-1]))
    stops = np.flatnonzero(~space & (np.concatenate([space[1:], [True]]) | edge[1:])) + 1
    up, down = _Powers.get(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * up[:n], out=total[1:])
    return mix((total[stops] - total[starts]) * down[starts]), np.searchsorted(starts, ends)


def shingles(words: np.ndarray, begins: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of `size` words within a text, and where each text's
    begin. A text with fewer words, but any, has one shingle: all its words."""
    counts = np.diff(begins)
    full = np.maximum(counts - size + 1, 0)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + words[k : k + len(runs)]
    short = np.flatnonzero((counts > 0) & (counts < size))
    owned = full.copy()
    owned[short] = 1
    out_begins = np.concatenate([[0], np.cumsum(owned)])
    out = np.empty(out_begins[-1], np.uint64)
    at = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)
    out[np.repeat(out_begins[:-1], full) + at] = runs[np.repeat(begins[:-1], full) + at]
    for i in short:
        value = 0
        for word in words[begins[i] : begins[i + 1]]:
            value = (value * _BASE + int(word) + 1) % 2**64
        out[out_begins[i]] = value
    return mix(out), out_begins


def text_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, ascending within a text, and where each
    text's begin."""
    found, begins = shingles(*word_hashes(texts), size)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    order = np.lexsort((found, owner)) if len(found) else np.zeros(0, np.int64)
    found, owner = found[order], owner[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[first], np.searchsorted(owner[first], np.arange(len(begins)))
