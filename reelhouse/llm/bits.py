"""A filter of fixed size for any number of integers.

It leaves out most rows that can't match before they move.  Some that can't match pass, more
of them the more integers the filter holds, so an exact join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26
#: Bits of one of Spark's bitmaps.
PART = 32768


def filter_of(rows: DataFrame, column: str) -> np.ndarray:
    """The filter, 8 MB, of all values in ``column``."""
    slot = F.pmod(F.col(column).cast("long"), F.lit(SLOTS)) + 1
    parts = rows.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros((SLOTS // PART, PART // 8), np.uint8)
    for row in parts:
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each of the signed integers ``values``."""
    slot = values.astype(np.int64) % SLOTS
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
