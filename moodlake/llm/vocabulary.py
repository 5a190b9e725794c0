"""Byte-level BPE token ids from a public vocabulary file.

The file lists ``base64(token) id`` per line.  A text is cut before each space that
follows a word, where no token can span, so a part has the same ids wherever it
stands and each worker encodes frequent parts once.  The end-of-text mark has the id
behind the last rank and separates what stands around it.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
REMEMBERED = 800_000  # parts a worker keeps; all are forgotten when full
_WIDE_GAP = re.compile(r"\s ")


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Maps a part of a text, without its leading space, to packed 32-bit ids."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks,
                                       special_tokens={})

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[part] = self.ids(" " + part)
        return ids

    def ids(self, text: str) -> bytes:
        return array("I", self.plain.encode_ordinary(text)).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if END_OF_TEXT in text:
            return array("I", [self.plain.n_vocab]).tobytes().join(map(self.encode, text.split(END_OF_TEXT)))
        if _WIDE_GAP.search(text):
            return self.ids(text)
        first, *rest = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The worker's encoder of a vocabulary file."""
    return Encoder(path)


def token_ids(text: Column | str, path: str) -> Column:
    """Token ids as packed little-endian 32-bit integers; none for NULL and empty texts."""
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(path).encode)

    return F.pandas_udf(encode, BinaryType())(text)
