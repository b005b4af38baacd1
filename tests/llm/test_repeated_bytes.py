import random

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import repeated_bytes


def plain_removal(docs):
    """Spans that go from each (id, text), by a table of all strings."""
    first, out = {}, []
    texts = [(doc, (text or "").encode()) for doc, text in docs]
    place = lambda doc: -(2**63) if doc is None else doc
    for doc, text in texts:
        for s in range(len(text) - repeated_bytes.MATCH + 1):
            w = text[s : s + repeated_bytes.MATCH]
            first[w] = min(first.get(w, place(doc)), place(doc))
    for doc, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - repeated_bytes.MATCH + 1):
            if first[text[s : s + repeated_bytes.MATCH]] < place(doc):
                gone[s : s + repeated_bytes.MATCH] = b"\1" * repeated_bytes.MATCH
        edges = [i for i in range(len(text) + 1) if (i and gone[i - 1]) != (i < len(text) and gone[i])]
        out.append((doc, list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


def removal(spark, docs, **limits):
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    return sorted(((r.doc_id, [tuple(s) for s in r.removed], bytes(r.kept)) for r in repeated_bytes.remove_repeated_bytes(frame, **limits).collect()), key=str)


@pytest.mark.parametrize("common", [4, repeated_bytes.COMMON])
def test_removal_matches_a_table_of_all_strings(spark, common):
    rng = random.Random(common)
    words = ["stone", "river", "light", "ähre", "of", "the", "a", "7", "under"]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(12)]
    docs = []
    for doc in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=8)) for _ in range(rng.randint(0, 6))]
        text = rng.choice([" ", "\n", ""]).join(parts)
        docs.append((doc * 3 - 50, text[rng.randint(0, 9) :]))
    docs += [(None, passages[0] * 2), (None, None), (7, ""), (8, "=" * 700), (9, "=" * 90 + passages[1]), (9, passages[1]), (9, passages[1])]
    assert removal(spark, docs, common=common) == plain_removal(docs)


def test_long_texts_are_cut_into_overlapping_pieces(spark):
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh", k=900))
    docs = [(1, text), (2, "x" + text[100:700] + "y"), (3, text[650:760])]
    assert removal(spark, docs, piece=64) == plain_removal(docs)


def test_no_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, doc string, removed int, gram int")
    assert repeated_bytes.remove_repeated_bytes(docs).collect() == []


def test_rows_of_buckets_hold_ten_bytes_that_do_not_pack():
    """A shuffle of them is most of the disk that the removal needs."""
    rng = np.random.default_rng(3)
    batch = pa.RecordBatch.from_pydict({"doc": [5], "text": [rng.integers(97, 123, 1 << 16).astype(np.uint8).tobytes().decode()]})
    (rows,) = repeated_bytes._rows(iter([batch]), 0, repeated_bytes.PIECE, repeated_bytes.COMMON)
    changing = [np.ptp(np.frombuffer(rows.column(c).buffers()[1], np.uint8)[: 8 * len(rows.column(c))].reshape(-1, 8), axis=0) > 0 for c in ("context", "gram")]
    assert np.concatenate(changing).tolist() == [False] * 3 + [True] * 10 + [False] * 3
