"""A bitmap of hashed keys, equally large for any number of keys, that lets a scan skip most other rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def place(key: Column) -> Column:
    return F.pmod(key, F.lit(BITS).cast("long"))


def bitmap(keys: DataFrame, key: Column) -> np.ndarray:
    """Bytes in which the bit at `place(key)` is set for every row; `key` is a long with well-mixed bits."""
    words = (keys.select(place(key).alias("at")).groupBy(F.floor(F.col("at") / 32768).alias("word"))
             .agg(F.bitmap_construct_agg(F.col("at") % 32768).alias("bits")).collect())
    out = np.zeros((BITS // 32768, 4096), np.uint8)
    for w in words:
        out[w.word] = np.frombuffer(w.bits, np.uint8)
    return out.ravel()


def among(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """True where a key's bit is set: for every key in the bitmap, and for few others while it is sparse."""
    at = keys.astype(np.int64) & (BITS - 1)
    return bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
