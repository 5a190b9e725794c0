"""Locality-sensitive digests: texts that share much of their content get similar ones.

Every triplet of bytes (at distances 0, 3 and 7) is hashed into one of BUCKETS
counters.  The digest holds two bits per counter, the quartile its count falls in,
and a step of the text's length on a logarithmic scale.  Spaced triplets tell texts
of one language apart better than neighbouring bytes, whose frequencies they share.
"""

from __future__ import annotations

import base64
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1024
SPREAD = (3, 7)
LENGTH_STEP = 1.1     # lengths within a factor of 1.1 share a step
_PIECE = 1 << 22      # bytes counted at a time
_WEIGHTS = np.array([0, 1, 2, 6])     # cost of quartiles 0 to 3 apart
# What two unrelated texts cost on average per counter: quartiles drawn at random.
_UNRELATED = (6 * 1 + 4 * 2 + 2 * 6) / 16
_K1, _K2, _K3 = (np.uint32(k) for k in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))


def digest(text: str | None) -> str:
    """The digest of a text in base64; NULL counts as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts, (near, far) = np.zeros(BUCKETS, np.int64), SPREAD
    for start in range(0, max(len(data) - far, 0), _PIECE):
        part = data[start:start + _PIECE + far].astype(np.uint32)
        size = len(part) - far
        code = part[:size] * _K1
        code ^= code >> np.uint32(15)
        code += part[near:near + size] * _K2
        code ^= code >> np.uint32(13)
        code *= _K3
        code += part[far:] * _K2
        code ^= code >> np.uint32(16)
        code *= _K1
        counts += np.bincount(code >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = np.searchsorted(cuts, counts, "left").astype(np.uint8).reshape(-1, 4)
    packed = quartiles @ np.array([1, 4, 16, 64], np.uint8)
    step = min(255, round(math.log(len(data) + 1, LENGTH_STEP)))
    return base64.b64encode(bytes([step]) + packed.astype(np.uint8).tobytes()).decode()


def _quartiles(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(map(base64.b64decode, digests)), np.uint8).reshape(len(digests), -1)
    return data[:, 0].astype(int), (data[:, 1:, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3


def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    known = (a.notna() & b.notna()).to_numpy()
    out = np.full(len(a), np.nan)
    if known.any():
        (steps_a, a_quartiles), (steps_b, b_quartiles) = _quartiles(a[known]), _quartiles(b[known])
        apart = np.abs(a_quartiles.astype(np.int8) - b_quartiles.astype(np.int8))
        cost = _WEIGHTS[apart].sum(axis=(1, 2)) + np.abs(steps_a - steps_b)
        out[known] = np.clip(1 - cost / (_UNRELATED * BUCKETS), 0, 1)
    return pd.Series(out).where(known, None)


def digest_column(text: str) -> Column:
    """Digests of a text column."""
    return F.pandas_udf(lambda texts: texts.map(digest, na_action=None), "string")(text)


def likeness(a: str, b: str) -> Column:
    """1 for equal digests down to 0 for those as far apart as unrelated texts; NULL if one is."""
    return F.pandas_udf(_likeness, "double")(a, b)
