"""Token ids of texts inside a task, by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The file that is used when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _bytes_by_letter() -> dict[str, int]:
    """The letters that stand for bytes in the file: a printable byte is its own letter, the
    others follow from letter 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer in a ``tokenizer.json`` of byte-level BPE whose ids follow the order of
    its merges. It gives the same ids as the tokenizers library, several times faster."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = _bytes_by_letter()
    special = {t["content"] for t in content.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each text; none for null. Names of special tokens are ordinary text."""
    tokenizer = load_tokenizer(path)
    for text in texts:
        yield tokenizer.encode_to_numpy(text.as_py() or "", disallowed_special=())
