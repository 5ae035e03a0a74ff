"""Bloom filter pre-filtering for joins in which only a few rows match.

A key set that is too large to broadcast still fits in a Bloom filter, where each key sets a few bits of one 64-bit
word. The filter is capped at the broadcast limit: exceeding its capacity only raises the false positive rate.
"""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.idsets import BLOCK_BITS, id_bit
from gradmart.operators.sizing import (
    BYTES_PER_VALUE,
    get_broadcast_limit_bytes,
    can_broadcast,
)
from gradmart.sources.scratch import materialize

# These give a false positive rate of about 1 in 200 while the filter is within capacity.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4


class BloomFilter:
    """Splits rows, without a shuffle, by whether they might match a row of `keys` on its columns. Nulls can match.

    `keys` is read twice, so it should be materialized. Input columns are cast to its types for comparison. If
    broadcast joins are disabled, `is_open` is true and every row is a candidate.
    """

    def __init__(self, keys: DataFrame):
        max_words = get_broadcast_limit_bytes(keys.sparkSession) // (
            2 * BYTES_PER_VALUE
        )
        self.is_open = not max_words
        if max_words:
            key_hash = F.xxhash64(
                *(F.col(field.name).try_cast(field.dataType) for field in keys.schema)
            )
            num_words = min(ceil(keys.count() / KEYS_PER_WORD) or 1, max_words)
            word_idx = F.pmod(
                F.shiftright(key_hash, BITS_PER_KEY * BLOCK_BITS), F.lit(num_words)
            )
            shifted_hashes = (
                F.shiftright(key_hash, i * BLOCK_BITS) for i in range(BITS_PER_KEY)
            )
            mask = reduce(
                lambda left, right: left.bitwiseOR(right), map(id_bit, shifted_hashes)
            )
            self._words = materialize(
                keys.groupBy(word_idx.alias("_word")).agg(
                    F.bit_or(mask).alias("_bits")
                ),
                "sieve",
            )
            self._passes = (F.col("_word") == word_idx) & (
                F.col("_bits").bitwiseAND(mask) == mask
            )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return (
            df
            if self.is_open
            else df.join(F.broadcast(self._words), self._passes, "left_semi")
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded from `candidates`, which definitely match no key."""
        return (
            df.limit(0)
            if self.is_open
            else df.join(F.broadcast(self._words), self._passes, "left_anti")
        )


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `df` with the materialized `keys` on their columns, shuffling little more than the dropped rows."""
    if can_broadcast(keys, to=df):
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    bloom_filter = BloomFilter(keys)
    return (
        bloom_filter.candidates(df)
        .join(keys, keys.columns, "left_anti")
        .unionByName(bloom_filter.others(df))
    )
