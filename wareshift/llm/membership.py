"""A fixed-size filter over 64-bit hashes, for dropping rows before a shuffle.

The filter has one bit per hash class, so its size does not depend on the
data.  It lets every wanted hash pass and a few others, which a join removes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The filter (4 MB) for the single bigint column of ``hashes``."""
    cell = F.shiftrightunsigned(hashes.columns[0], 64 - BITS)
    words = (hashes.dropna()
                   .select(F.shiftright(cell, 5).cast("int").alias("word"),
                           F.pow(F.lit(2.0), cell.bitwiseAND(F.lit(31))).cast("bigint").alias("bit"))
                   .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << (BITS - 5), np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def passes(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` (unsigned) may be among the wanted ones."""
    cell = hashes >> np.uint64(64 - BITS)
    return (wanted[(cell >> np.uint64(5)).astype(np.int64)] >> (cell & np.uint64(31)).astype(np.uint32)) & 1 == 1
