"""A blocked Bloom filter built and probed in Spark (Putze, Sanders and Singler, 2007).

A key sets one bit in each of the eight 64-bit words of a single block, so a probe is one lookup
in a broadcast table of blocks. That table is capped at ``max_bytes``: exceeding its capacity
raises the false positive rate, but never causes false negatives.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from pricetide.sources.scratch import measured

MAX_FILTER_BYTES = 64 << 20
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


class BlockedBloomFilter:
    """Bloom filter over the ``key`` columns of a DataFrame. Null is treated as a regular value."""

    def __init__(
        self,
        keys_df: DataFrame,
        key: Sequence[str],
        bits_per_key: int = 12,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        self.key = list(key)
        target_bytes = keys_df.count() * bits_per_key / 8
        self.n_blocks = max(1, math.ceil(min(target_bytes, max_bytes) / _BLOCK_BYTES))
        block, bits = self._place(keys_df)
        one = lit(1).cast("bigint")
        words = array(*(bit_or(call_function("shiftleft", one, bit)) for bit in bits))
        self.blocks = measured(
            keys_df.groupBy(block.alias("block")).agg(words.alias("words"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        block, bits = self._place(df)
        probed_df = df.join(
            broadcast(self.blocks), block == self.blocks["block"], "left"
        )
        bit_checks = (
            getbit(self.blocks["words"][i], bit) == 1 for i, bit in enumerate(bits)
        )
        might_contain = coalesce(reduce(and_, bit_checks), lit(False))
        return probed_df.where(might_contain).select(df["*"]), probed_df.where(
            ~might_contain
        ).select(df["*"])

    def _place(self, df: DataFrame) -> tuple[Column, list[Column]]:
        key_cols = [df[name] for name in self.key]
        bit_hash = xxhash64(lit("bits"), *key_cols)
        bits = [
            shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_WORDS_PER_BLOCK)
        ]
        return pmod(xxhash64(*key_cols), lit(self.n_blocks)), bits
