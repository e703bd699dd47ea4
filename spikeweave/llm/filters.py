"""Bitmaps of fixed size that rule keys out before they are shuffled: a key whose bit is unset is not in the table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 24


def slots(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def slot_filter(rows: DataFrame, key: Column) -> np.ndarray:
    """Bitmap of the slots that the keys of ``rows`` use: at most 2 MB, whatever the number of rows.

    Its parts come in one job; an iterator would start one for every partition.
    """
    slot = key.bitwiseAND(FILTER_BITS - 1) + 1
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in (rows.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()):
        bits[(r["bucket"] - 1) * 4096:r["bucket"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bits


def in_filter(bits: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
