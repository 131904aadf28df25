"""Deterministic deduplication. ``dropDuplicates`` would keep an arbitrary row for each key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    lookup_join,
)
from orderlake.session import materialize

MAX_FILTER_WORDS = BROADCAST_LIMIT_BYTES // 16
# At this many hashes per word, the Bloom filter's false positive rate is about one in six.
MAX_BROADCAST_HASHES = 16 * MAX_FILTER_WORDS
HOT_KEY_THRESHOLD = 5_000
_SAMPLE_FRACTION = 0.01


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = ("row_seq",),
    count: int = 1,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, with all their columns. Null keys compare equal.

    Spark also applies a small rank limit before the shuffle, so each input task emits at most ``count`` rows
    per key, regardless of the number of duplicates.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_copy", rank).filter(F.col("_copy") <= count).drop("_copy")


def deduplicate_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Apply ``keep_first`` to hot keys only, ahead of a shuffle that would send all of a key's rows to one task.

    Hot keys are detected by sampling. This only affects performance, as the rows must still be deduplicated afterwards.
    """
    if row_count < HOT_KEY_THRESHOLD:
        return rows
    key_hash = F.xxhash64(*keys)
    sample_counts = rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash).count()
    if not (
        hot_hashes := [
            row[0]
            for row in sample_counts.filter(
                F.col("count") >= HOT_KEY_THRESHOLD * _SAMPLE_FRACTION
            ).collect()
        ]
    ):
        return rows
    return rows.filter(~key_hash.isin(hot_hashes)).union(
        keep_first(rows.filter(key_hash.isin(hot_hashes)), keys)
    )


def split_by_hash(
    rows: DataFrame, key_hash: Column, hashes: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key_hash`` is definitely not in ``hashes`` and those whose hash may be.

    ``hashes`` holds ``count`` values in its first column. They are broadcast as a Bloom filter of bounded size, with
    each hash setting four bits in one word, so ``rows`` is not shuffled.
    """

    def word_index(value: Column) -> Column:
        return F.shiftrightunsigned(value, 24) % max(1, min(count, MAX_FILTER_WORDS))

    def bit_mask(value: Column) -> Column:
        positions = (
            F.shiftright(value, shift).bitwiseAND(63).cast("int")
            for shift in range(0, 24, 6)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

    build_hash = F.col(hashes.columns[0])
    probe_hash = F.col("_key_hash")
    bloom_filter = F.broadcast(
        hashes.groupBy(word_index(build_hash).alias("_word")).agg(
            F.bit_or(bit_mask(build_hash)).alias("_bits")
        )
    )
    might_contain = (word_index(probe_hash) == F.col("_word")) & (
        bit_mask(probe_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    hashed_df = rows.withColumn("_key_hash", key_hash)
    unmatched_df, candidates_df = (
        hashed_df.join(bloom_filter, might_contain, how).drop("_key_hash")
        for how in ("anti", "semi")
    )
    return unmatched_df, candidates_df


def deduplicate_for_write(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``keep_first`` for a write partitioned by batch date, without shuffling unique rows.

    Only the keys are shuffled to find duplicates. Candidate rows are selected by key hash, so a collision only
    shuffles a row unnecessarily. If there are too many duplicate keys to broadcast, all rows are shuffled.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_copies"))
    duplicate_hashes = materialize(
        key_counts.filter("_copies > 1").select(key_hash.alias("_repeated"))
    )
    if (hash_count := duplicate_hashes.count()) > MAX_BROADCAST_HASHES:
        return keep_first(rows, keys).hint("rebalance", "batch_date")
    unique_df, candidates_df = split_by_hash(
        rows, key_hash, duplicate_hashes, hash_count
    )
    return unique_df.union(
        keep_first(candidates_df, keys).hint("rebalance", "batch_date")
    )


def find_dropped_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that ``keep_first`` drops, with ``kept_row_seq`` identifying the row retained for each key."""
    retained_df = (
        rows.groupBy(*keys)
        .agg(F.min("row_seq").alias("kept_row_seq"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    return lookup_join(rows, broadcast_if_small(retained_df), keys, "inner").filter(
        "row_seq <> kept_row_seq"
    )
