import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import token_alignment as ta


def plain_alignment(docs):
    """The same figures by plain loops over the libraries' own tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = {}
    for byte in range(256):
        keep = 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174
        shown[chr(byte) if keep else chr(256 + len([b for b in range(byte) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]))] = byte

    def ends(tokens):
        total, out = 0, []
        for t in tokens:
            total += len(t)
            out.append(total)
        return out

    aligned = []
    for doc, text in docs:
        a = a_model.encode(" " + text, add_special_tokens=False) if text else None
        a_ids, b_ids = (a.ids, b_model.encode(text)) if text else ([], [])
        a_bytes = [bytes(shown[c] for c in t) for t in a.tokens] if text else []
        pieces = [b_model.id_to_piece(i) for i in b_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a_ids, b_ids, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        a_at, b_at = {end: k + 1 for k, end in enumerate(a_ends)}, {end: k + 1 for k, end in enumerate(b_ends)}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            i2, j2 = a_at[end], b_at[end]
            groups.append(",".join(map(str, a_ids[i:i2])) + "|" + ",".join(map(str, b_ids[j:j2])))
            links.append((a_ids[i2 - 1], b_ids[j2 - 1]))
            i, j = i2, j2
        aligned.append((doc, len(a_ids), len(b_ids), links, ";".join(groups)))
    counts = Counter(link for *_, links, _ in aligned for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return sorted(
        (
            (doc, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for doc, n_a, n_b, links, groups in aligned
        ),
        key=str,
    )


TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "The quick brown fox jumps over the lazy dog.",
    "  leading and trailing  \n\n",
    "Größe, naïve café — 日本語 \U0001f600 \x00 tab\tend",
    "a▁b is not given back",
    "<|endoftext|> </s> <0x41> <unk>",
    "1234567890 " * 40,
    "",
    None,
    "x",
    " ",
    "=" * 500,
]


@pytest.mark.parametrize("indexed", [ta.INDEXED, 20])
def test_alignment_matches_plain_loops(spark, indexed):
    docs = [(i // 2 if i else None, text) for i, text in enumerate(TEXTS)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = ta.align_tokens(frame, indexed=indexed)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_alignment(docs)


def test_documents_match_plain_loops(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    plain = [(*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest()) for row in plain_alignment(docs)]
    assert sorted((tuple(r) for r in ta.aligned_documents(spark, folder).collect()), key=str) == sorted(plain, key=str)


def test_index_is_minimal_and_knows_strangers():
    pairs = np.random.RandomState(3).choice(10**9, 5000, replace=False)
    index = ta.PairIndex(pairs)
    assert sorted(index.find(pairs)) == list(range(5000))
    assert (index.find(pairs + 10**9) == -1).all()
    assert len(ta.PairIndex(pairs[:0]).find(pairs)) == 5000


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, pair long, groups string")
    assert ta.align_tokens(docs).collect() == []
