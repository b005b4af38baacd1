"""Token ids of texts under a public byte-level BPE vocabulary.

The encoder reads the vocabulary's rank file with tiktoken, which gives the same
ids as the vocabulary's JSON file does through the tokenizers library, about
five times as fast. The few texts with white space so long that its regular
expression engine would run out of stack go through the tokenizers library.
"""

from __future__ import annotations

import base64
import functools
import os
import re

RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
#: The vocabulary's published split pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{10000}")


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files: the argument, or TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


@functools.cache
def _fast(folder: str):
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@functools.cache
def _plain(folder: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode(text: str | None, folder: str) -> list[int]:
    """Ids of the whole text; none for null or empty text. Strings that look like
    special tokens are ordinary text."""
    if not text:
        return []
    if len(text) >= 10_000 and _LONG_SPACE.search(text):
        return _plain(folder).encode(text, add_special_tokens=False).ids
    return _fast(folder).encode_ordinary(text)
