"""A bounded-size Bloom filter that lets a scan discard most non-matching keys before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MIN_SLOTS, MAX_SLOTS = 1 << 16, 1 << 22
# Each key sets three bits in one 64-bit slot. The key's low bits select the slot, and the 6-bit field at each of
# these offsets selects a bit within it.
_BIT_FIELDS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at 32 MB regardless of key count. More keys only raise the false positive rate."""

    slots: np.ndarray

    @staticmethod
    def of(df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter from a column of 64-bit hashes. ``df`` should already be materialized."""
        size = min(MAX_SLOTS, max(MIN_SLOTS, 2 << df.count().bit_length()))
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {offset}) & 63))"
            for offset in _BIT_FIELDS
        )
        slot_bits = (
            df.groupBy(expr(f"{key} & {size - 1} AS slot"))
            .agg(expr(f"bit_or({mask}) AS bits"))
            .toArrow()
        )
        slots = np.zeros(size, np.int64)
        slots[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
        return BloomFilter(slots)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        slots = self.slots[keys & (len(self.slots) - 1)]
        matches = np.ones(len(keys), np.int64)
        for offset in _BIT_FIELDS:
            matches &= slots >> ((keys >> offset) & 63)
        return matches == 1
