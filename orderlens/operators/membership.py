"""Bloom filter that identifies rows with no match in another DataFrame without shuffling them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in the filter, which caps its broadcast size.
_BLOOM_FILTER_WORDS = 2**19
_BITS_PER_KEY = 3


def with_bloom_filter_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the flag ``output_col``, which is true if a row's ``key`` may exist in ``lookup_df``.

    False positives are possible, and common once ``lookup_df`` has tens of millions of keys, so an
    exact check must follow. Equal keys get equal flags. The key must have the same type in both
    DataFrames.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(_BLOOM_FILTER_WORDS))
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = [
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        df.withColumn("_word", word_index)
        .join(broadcast(bloom_filter), "_word", "left")
        .select(
            *df.columns,
            col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(output_col)
        )
    )
