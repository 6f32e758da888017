"""Bloom filtering to drop most non-matching rows before a join shuffles them."""

from collections.abc import Sequence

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

from tillvoice.operators.skew import fits_broadcast
from tillvoice.sources.workspace import materialize

# Session config for the maximum Bloom filter size in 64-bit words. Allow one per eight keys or so.
BLOOM_FILTER_WORDS_CONF = "spark.tillvoice.sieveWords"
_DEFAULT_BLOOM_FILTER_WORDS = "2000000"
_BITS_PER_KEY = 3


def apply_bloom_filter(
    df: DataFrame,
    keys: Sequence[Column | str],
    build_df: DataFrame,
    build_keys: Sequence[str],
) -> DataFrame:
    """Keep rows of `df` whose `keys` match `build_keys` in `build_df`, plus some false positives.

    The Bloom filter is a table whose row count is capped by `BLOOM_FILTER_WORDS_CONF`, so it can
    always be broadcast. Too many keys only raise the false positive rate. Key types must match on
    both sides, and nulls compare equal. Filtering is skipped if `df` is small enough to broadcast.
    """
    if fits_broadcast(df):
        return df
    num_words = int(
        df.sparkSession.conf.get(BLOOM_FILTER_WORDS_CONF, _DEFAULT_BLOOM_FILTER_WORDS)
    )

    def word_index(columns: Sequence[Column | str]) -> Column:
        return pmod(shiftright(xxhash64(*columns), 6 * _BITS_PER_KEY), lit(num_words))

    def bit_mask(columns: Sequence[Column | str]) -> Column:
        mask, one = lit(0), lit(1).cast("long")
        for i in range(_BITS_PER_KEY):
            bit_index = shiftright(xxhash64(*columns), 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
        return mask

    bloom_filter = (
        build_df.groupBy(word_index(build_keys))
        .agg(bit_or(bit_mask(build_keys)))
        .toDF("_word", "_bits")
    )
    might_contain = (word_index(keys) == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask(keys)) == bit_mask(keys)
    )
    return df.join(broadcast(materialize(bloom_filter)), might_contain, "left_semi")
