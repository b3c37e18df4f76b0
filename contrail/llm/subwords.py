"""Fast byte-level BPE encoding from a tokenizer's JSON file.

The ids are those of the ``tokenizers`` library; tiktoken, given the same
merges, finds them several times faster.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken
from pyspark import SparkFiles
from tokenizers import Tokenizer

BYTE_BPE_NAME = "byte_bpe_50k.json"

# How the ByteLevel pre-tokenizer splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# tiktoken's pattern matching runs out of stack on longer runs than this.
LONGEST_RUN = 20_000
_LONG_RUN = re.compile(rf"\s{{{LONGEST_RUN}}}|\S{{{LONGEST_RUN}}}")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE tokenizer read from its JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        symbols = byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._path, self._special = path, special
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.token_bytes[i] = token

    def encode(self, text: str, special: bool = True) -> list[int]:
        """The ids of ``text``; with ``special``, special tokens' strings in it become those tokens."""
        if len(text) > LONGEST_RUN and _LONG_RUN.search(text):
            library = Tokenizer.from_file(self._path)
            library.encode_special_tokens = not special
            return library.encode(text, add_special_tokens=False).ids
        if special and any(t in text for t in self._special):
            return self._fast.encode(text, allowed_special="all")
        return self._fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def shipped_tokenizer(name: str) -> ByteTokenizer:
    """The tokenizer in a file that Spark sent to this task's executor."""
    return ByteTokenizer(SparkFiles.get(name))
