"""A blocked Bloom filter stored as a table, so that it can scale beyond a single machine's memory.

Each key sets one bit in each of the eight words of its block. Building is a ``bit_or`` aggregation per block, and
probing is a join on the block index. See Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import quote_identifier
from orderlake.operators.joins import lookup_join

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


class BloomTable:
    """A persisted Bloom filter with no false negatives and about 0.3% false positives at 13 bits per key."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def build(
        self, df: DataFrame, key: str, expected_keys: int, bits_per_key: int = 13
    ) -> None:
        """Build and write a filter over the ``key`` column of ``df``. The path must not already exist."""
        num_blocks = max(1, math.ceil(expected_keys * bits_per_key / _BLOCK_BITS))
        word_aggs = [F.bit_or(mask).alias(word) for word, mask in _bits(key).items()]
        blocks_df = df.groupBy(_block(key, num_blocks).alias("block")).agg(*word_aggs)
        blocks_df.withColumn("blocks", F.lit(num_blocks)).write.parquet(self.path)

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Probe the filter and add a ``maybe_seen`` column, which is false only if the key is definitely absent."""
        blocks_df = self.spark.read.parquet(self.path)
        first_row = blocks_df.select("blocks").first()
        probe_df = df.withColumn(
            "block", _block(key, first_row.blocks if first_row else 1)
        )
        all_bits_set = F.least(
            *[F.col(word).bitwiseAND(mask) != 0 for word, mask in _bits(key).items()]
        )
        maybe_seen = F.coalesce(all_bits_set, F.lit(False)).alias("maybe_seen")
        return lookup_join(probe_df, blocks_df, ["block"]).select(
            *df.columns, maybe_seen
        )


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bits(key: str) -> dict[str, Column]:
    second_hash = f"xxhash64('bits', {quote_identifier(key)})"
    return {
        word: F.expr(f"shiftleft(1L, int(shiftright({second_hash}, {6 * index}) & 63))")
        for index, word in enumerate(_WORD_COLUMNS)
    }
