"""A blocked Bloom filter for dropping non-matching rows before a join's shuffle.

Based on Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007). Each
key hashes to one cache-line-sized block and sets one bit in each of the block's eight words.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, expr, lit, pmod, xxhash64

BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS
MAX_BYTES = 2**26


class BloomFilter:
    """A Bloom filter over a single-column DataFrame of keys, with no false negatives.

    Only the filter is broadcast, and it never exceeds ``max_bytes``. Sixteen bits per key give a
    false positive rate of about 0.1%; the rate rises once the filter reaches its size limit.
    ``keys`` is scanned twice, so it should be backed by a table.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 16, max_bytes: int = MAX_BYTES
    ):
        required_blocks = math.ceil(keys.count() * bits_per_key / 8 / BLOCK_BYTES)
        self.n_blocks = max(1, min(required_blocks, max_bytes // BLOCK_BYTES))

        block, bits = self._place(col("key"))
        hashed_df = keys.toDF("key").select(block.alias("block"), bits.alias("bits"))
        word_aggs = [
            bit_or(expr(f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))"))
            for word in range(BLOCK_WORDS)
        ]
        block_ids, *word_columns = (
            hashed_df.groupBy("block").agg(*word_aggs).toArrow().columns
        )
        self._blocks = np.zeros((self.n_blocks, BLOCK_WORDS), np.int64)
        self._blocks[block_ids.to_numpy()] = np.column_stack(
            [word.to_numpy() for word in word_columns]
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        """Return the key's block index and a hash whose six-bit fields select one bit per word."""
        return pmod(xxhash64(key), lit(self.n_blocks)), xxhash64(key, lit(1))

    def might_contain(self, key: Column) -> Column:
        """Return false only if ``key`` is absent. Its data type must match the filter's keys."""
        blocks = self._blocks

        def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for block_ids, bits in batches:
                bit_positions = (
                    bits.to_numpy()[:, None] >> 6 * np.arange(BLOCK_WORDS) & 63
                )
                yield pa.array(
                    (blocks[block_ids.to_numpy()] >> bit_positions & 1).all(axis=1)
                )

        return arrow_udf(probe, "boolean")(*self._place(key))
