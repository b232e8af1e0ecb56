"""A size-bounded Bloom filter built with Spark and queried with NumPy."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

_MAX_BLOCKS = 1 << 23
_BLOCKS_PER_HASH = 4
# A hash's low bits select a 64-bit block. The 6-bit field at each offset here selects a bit in it.
_BIT_FIELDS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of at most 64 MB, with rare false positives and no false negatives."""

    blocks: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, expected_count: int) -> BloomFilter:
        """Build a filter from a single-column DataFrame of about ``expected_count`` hashes."""
        num_blocks = min(
            1 << (_BLOCKS_PER_HASH * expected_count).bit_length(), _MAX_BLOCKS
        )
        bits = (
            expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
            for shift in _BIT_FIELDS
        )
        by_block = hashes_df.toDF("hash").groupBy(
            col("hash").bitwiseAND(num_blocks - 1)
        )
        indices, masks = by_block.agg(
            bit_or(reduce(lambda a, b: a.bitwiseOR(b), bits))
        ).toArrow()
        blocks = np.zeros(num_blocks, np.uint64)
        blocks[indices.to_numpy()] = masks.to_numpy().view(np.uint64)
        return cls(blocks)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        blocks = self.blocks[hashes.view(np.int64) & (len(self.blocks) - 1)]
        indices = np.flatnonzero(blocks)
        for shift in _BIT_FIELDS:
            indices = indices[
                (blocks[indices] >> (hashes[indices] >> shift & 63) & 1).astype(bool)
            ]
        return indices
