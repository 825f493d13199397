"""Join helpers for skewed keys, such as a placeholder photo shared by many rows, and for very wide tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shorelens.functions.once import evaluate_once

# Bloom filter size in 64-bit words. The broadcast has at most this many rows, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 21
MAX_BROADCAST_BYTES = 64 << 20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one row per key, using a plan that allows skew join optimization.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits a skewed
    partition of `rows` across several tasks, but only when both sides come directly from a shuffle. A lookup table that
    was just grouped or joined on the same key would skip that shuffle, so its key is passed through a generator
    expression to hide its partitioning from the planner.
    """
    return rows.join(
        lookup_df.withColumn(join_keys[0], evaluate_once(F.col(join_keys[0]))),
        list(join_keys),
        how,
    )


def estimate_broadcast_size(df: DataFrame) -> Column:
    """Return an aggregate that estimates the broadcast size of `df` in bytes. All columns must be strings."""
    return F.sum(sum(F.octet_length(col_name) + 32 for col_name in df.columns))


def only_named(
    rows: DataFrame,
    keys_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    size: int | None = None,
) -> DataFrame:
    """Semi-join the wide `rows` to `keys_df` on all of the latter's columns, which must be strings.

    `rows` is shuffled only if the keys are too large to broadcast. Pass the result of `estimate_broadcast_size` as
    `size` to avoid an extra scan of the keys.
    """
    if size is None:
        (size,) = keys_df.select(estimate_broadcast_size(keys_df)).first()
    if (size or 0) <= max_broadcast_bytes:
        return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return bloom_semi_join(rows, keys_df.columns[0], keys_df.select(keys_df[0])).join(
        keys_df, keys_df.columns, "left_semi"
    )


def bloom_semi_join(
    rows: DataFrame, join_key: Column | str, keys_df: DataFrame
) -> DataFrame:
    """Return the rows whose `join_key` is in the single-column `keys_df`, plus false positives, without shuffling `rows`.

    Use it as a pre-filter before a join to avoid shuffling most of a wide table. The Bloom filter has a fixed size,
    with a false positive rate of 1% at a million keys and 50% at a hundred million.
    """
    return _bloom_filter_join(rows, join_key, keys_df, "left_semi")


def bloom_anti_join(
    rows: DataFrame, join_key: Column | str, keys_df: DataFrame
) -> DataFrame:
    """Return the rows that `bloom_semi_join` filters out."""
    return _bloom_filter_join(rows, join_key, keys_df, "left_anti")


def _bloom_filter_join(
    rows: DataFrame, join_key: Column | str, keys_df: DataFrame, how: str
) -> DataFrame:
    def locate_bit(value: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(value)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS)), bit_mask

    word_index, bit_mask = locate_bit(keys_df[0])
    bloom_filter_df = keys_df.groupBy(word_index.alias("_filter_word")).agg(
        F.bit_or(bit_mask).alias("_filter_bits")
    )
    word_index, bit_mask = locate_bit(join_key)
    is_bit_set = (word_index == F.col("_filter_word")) & (
        bit_mask.bitwiseAND(F.col("_filter_bits")) != 0
    )
    return rows.join(F.broadcast(bloom_filter_df), is_bit_set, how)
