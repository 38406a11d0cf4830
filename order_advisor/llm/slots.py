"""A set of hashes as a bitmap of fixed size.

The bitmap takes 2 MiB, unless told otherwise, however many hashes it holds, so it can go to every task. It
never misses a hash of the set; it lets some others pass, more of them as the set
grows, and a join afterwards settles those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24


class SlotFilter:
    """The hashes of a long column, as set bits."""

    def __init__(self, hashes: DataFrame, slots: int = SLOTS):
        slot = F.col(hashes.columns[0]).bitwiseAND(slots - 1)
        self._fill(
            hashes.select(slot.alias("slot"))
            .groupBy((F.bitmap_bucket_number(F.col("slot") + 1) - 1).alias("piece"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("bits")),
            slots,
        )

    @classmethod
    def of_pieces(cls, pieces: DataFrame, slots: int) -> SlotFilter:
        """A filter from parts of its bitmap: their number (``piece``) and ``bits``, all of one length."""
        new = cls.__new__(cls)
        new._fill(pieces, slots)
        return new

    def _fill(self, pieces: DataFrame, slots: int) -> None:
        self.mask = np.uint64(slots - 1)
        self.bits = np.zeros(slots // 8, dtype=np.uint8)
        for row in pieces.toLocalIterator():
            start = row.piece * len(row.bits)
            self.bits[start : start + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.astype(np.uint64) & self.mask
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
