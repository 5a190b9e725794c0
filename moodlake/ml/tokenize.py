"""Word-piece tokenizing of text columns for a BERT-style model.

Texts are lower-cased, split into words and word pieces, wrapped in [CLS]
and [SEP] and cut at 512 tokens, special tokens included.  The vocabulary is
either a user's ``vocab.txt`` (one token per line, id = line number) or is
built from the data with Spark: distinct characters, their '##' continuation
pieces and the most frequent words, counted by a grouped aggregation.  The
tokenizer itself runs inside tasks through an iterator pandas UDF and is
built once per Python worker.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Special tokens of a BERT vocabulary, in the order they take the first ids.
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
MAX_LENGTH = 512
# Words are runs of letters, digits or marks; everything else separates them.
WORD_SPLIT = r"[^\p{L}\p{N}\p{M}]+"

_TOKENIZERS: dict[int, object] = {}


def read_vocab(path: str) -> list[str]:
    with open(path, encoding="utf-8") as fh:
        return [line.rstrip("\n") for line in fh]


def build_vocab(texts: DataFrame, text_col: str, size: int = 30000) -> list[str]:
    """A word-piece vocabulary of at most ``size`` entries learned from a text column."""
    lowered = texts.select(F.lower(F.col(text_col)).alias("t"))
    words = (lowered.select(F.explode(F.split("t", WORD_SPLIT)).alias("w"))
             .where(F.col("w") != ""))
    chars = (lowered.select(F.explode(F.split(F.regexp_replace("t", r"\s+", ""), "")).alias("c"))
             .where(F.col("c") != "").distinct().orderBy("c").limit(size).collect())
    base = list(SPECIAL_TOKENS) + [r["c"] for r in chars] + ["##" + r["c"] for r in chars]
    room = max(size - len(base), 0)
    top = (words.groupBy("w").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("w").asc()).limit(room).collect())
    known = set(base)
    return (base + [r["w"] for r in top if r["w"] not in known])[:size]


def _tokenizer(vocab: list[str], max_length: int):
    key = hash((tuple(vocab), max_length))
    tok = _TOKENIZERS.get(key)
    if tok is None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers, processors
        from tokenizers.models import WordPiece
        ids = {t: i for i, t in enumerate(vocab)}
        tok = Tokenizer(WordPiece(vocab=ids, unk_token="[UNK]"))
        tok.normalizer = normalizers.BertNormalizer(lowercase=True, strip_accents=False)
        tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
        tok.post_processor = processors.TemplateProcessing(
            single="[CLS] $A [SEP]", special_tokens=[("[CLS]", ids["[CLS]"]),
                                                      ("[SEP]", ids["[SEP]"])])
        tok.enable_truncation(max_length=max_length)
        _TOKENIZERS[key] = tok
    return tok


def token_ids_udf(vocab: list[str], max_length: int = MAX_LENGTH):
    """pandas UDF: text -> token ids (NULL text gives NULL)."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = _tokenizer(vocab, max_length)
        for texts in batches:
            values = texts.tolist()
            keep = [i for i, t in enumerate(values) if isinstance(t, str)]
            out: list = [None] * len(values)
            for i, enc in zip(keep, tok.encode_batch([values[i] for i in keep])):
                out[i] = enc.ids
            yield pd.Series(out, dtype=object)

    return encode


def tokenize(df: DataFrame, text_col: str, vocab: list[str],
             max_length: int = MAX_LENGTH) -> Column:
    """Column of token ids for ``text_col`` of ``df``."""
    return token_ids_udf(vocab, max_length)(F.col(text_col))
