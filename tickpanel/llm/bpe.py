"""Byte-pair token ids of whole texts from a tokenizer file: the ids that the ``tokenizers`` library gives, in a fourth of its time."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE files of this kind cut a text before merging; the file names it "use_regex".
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a tokenizer file (JSON, byte-level BPE without a normalizer), once per process."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    cut = spec["pre_tokenizer"]
    if spec["model"]["type"] != "BPE" or spec["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]:
        raise ValueError(f"{path} is not a byte-level BPE tokenizer without a normalizer")
    byte_of, special = _byte_of(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids (uint32) of a text; special strings inside it become their special token, which is the default of ``tokenizers``."""
    return encoding.encode_to_numpy(text, allowed_special="all")


def token_bytes(encoding: tiktoken.Encoding) -> np.ndarray:
    """Length in bytes of every token, by its id."""
    lengths = np.zeros(encoding.n_vocab, np.int64)
    for token, i in encoding._special_tokens.items():
        lengths[i] = len(token.encode())
    for token, i in encoding._mergeable_ranks.items():
        lengths[i] = len(token)
    return lengths
