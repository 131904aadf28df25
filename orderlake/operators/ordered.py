"""Window calculations that scale to groups of any size.

A standard window sorts each group in a single task. Here the rows are first range-partitioned by ``groups`` and
``order`` into equally sized slices, so a large group spans many slices. The window runs within each slice, and a
small per-slice summary supplies the contribution of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import zero_if_null
from orderlake.operators.joins import broadcast_if_small, lookup_join
from orderlake.session import materialize

# Capped because every row in a block is compared with all of the block's gaps.
MAX_LISTED_GAPS = 512

_SLICE_GROUP_KEY = ["_slice", "_group"]
_BLOCK_BITS = 16


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    terms: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (up to and including the current row) and ``total_<name>`` for each term.

    ``order`` must have no ties within a group. If ``groups`` is empty, the whole table is one group.
    """
    partitioned_df = _range_partition(df, groups, order)
    group_window = Window.partitionBy("_group")
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_summary = (
        partitioned_df.groupBy(*_SLICE_GROUP_KEY)
        .agg(*[F.sum(term).alias(name) for name, term in terms.items()])
        .select(
            *_SLICE_GROUP_KEY,
            *[
                zero_if_null(F.sum(name).over(preceding_slices)).alias(
                    f"running_{name}"
                )
                for name in terms
            ],
            *[F.sum(name).over(group_window).alias(f"total_{name}") for name in terms],
        )
    )
    running_window = (
        Window.partitionBy(*_SLICE_GROUP_KEY)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(term).over(running_window)
        for name, term in terms.items()
    }
    return (
        partitioned_df.join(slice_summary, _SLICE_GROUP_KEY)
        .withColumns(running_totals)
        .drop(*_SLICE_GROUP_KEY)
    )


def with_positions(
    df: DataFrame, groups: Sequence[str], sequence_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``sequence_col``, an integer that is unique per group.

    ``df`` must be materialized. Row counts are accumulated over blocks of adjacent sequence values. A row's position in
    its block is derived from its value and the gaps below it, so only blocks with too many gaps to list are shuffled.
    """
    block_keys = [*groups, "_block"]
    blocked_df = df.withColumn("_block", F.shiftright(sequence_col, _BLOCK_BITS))
    block_stats = materialize(_summarize_blocks(blocked_df, block_keys, sequence_col))
    block_offsets = with_running_totals(
        block_stats, groups, ["_block"], {"rows": F.col("_rows")}
    ).select(*block_keys, "_low", "_gaps", F.expr("running_rows - _rows AS _before"))
    joined_df = lookup_join(
        blocked_df, broadcast_if_small(block_offsets), block_keys, "inner"
    )
    offset = F.col(sequence_col) - F.col("_low")
    preceding_gaps = F.array_size(F.filter("_gaps", lambda gap: gap < offset))
    numbered_df = joined_df.filter("_gaps IS NOT NULL").withColumn(
        output_col, offset - preceding_gaps + 1
    )
    if not block_stats.filter("_gaps IS NULL").isEmpty():
        block_window = Window.partitionBy(*block_keys).orderBy(sequence_col)
        numbered_df = numbered_df.union(
            joined_df.filter("_gaps IS NULL").withColumn(
                output_col, F.row_number().over(block_window)
            )
        )
    return numbered_df.select(
        *df.columns, (F.col("_before") + F.col(output_col)).alias(output_col)
    )


def with_previous(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among the preceding rows of the same group.

    ``order`` is ascending and must have no ties within a group.
    """
    partitioned_df = _range_partition(df, groups, order).withColumn("_value", value)
    sort_key = F.when(F.col("_value").isNotNull(), F.struct("_group", *order))
    slice_boundaries = partitioned_df.groupBy("_slice").agg(
        F.min("_group").alias("_group"),
        F.max_by(F.struct("_group", "_value"), sort_key).alias("_tail"),
    )
    heads = slice_boundaries.select(*_SLICE_GROUP_KEY, F.lit(False).alias("_is_tail"))
    tails = slice_boundaries.select("_slice", "_tail.*", F.lit(True).alias("_is_tail"))
    cross_slice_window = Window.partitionBy("_group").orderBy("_slice", "_is_tail")
    carryover_df = (
        heads.unionByName(tails, allowMissingColumns=True)
        .withColumn(
            "_carried", F.last("_value", ignorenulls=True).over(cross_slice_window)
        )
        .filter("NOT _is_tail")
        .select(*_SLICE_GROUP_KEY, "_carried")
    )
    preceding_rows = (
        Window.partitionBy(*_SLICE_GROUP_KEY)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a slice's first group can continue from an earlier slice, so the broadcast has one row per shuffle partition.
    return (
        partitioned_df.withColumn(
            "previous", F.last("_value", ignorenulls=True).over(preceding_rows)
        )
        .join(F.broadcast(carryover_df), _SLICE_GROUP_KEY, "left")
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .drop(*_SLICE_GROUP_KEY, "_value", "_carried")
    )


def _summarize_blocks(
    df: DataFrame, block_keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return each block's row count ``_rows``, minimum sequence value ``_low``, and ``_gaps`` as offsets from ``_low``.

    ``_gaps`` is null if there are more than ``MAX_LISTED_GAPS``. Sequence values are shuffled as 64-bit bitmap words.
    """
    sequence_value = F.col(sequence_col).cast("long")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), sequence_value.bitwiseAND(63).cast("int")
    )
    bitmap_words = df.groupBy(
        *block_keys, sequence_value.bitwiseAND(-64).alias("_base")
    ).agg(
        F.bit_or(bit).alias("_bits"),
        F.min(sequence_value).alias("_low"),
        F.max(sequence_value).alias("_high"),
    )
    block_stats = bitmap_words.groupBy(*block_keys).agg(
        F.sum(F.bit_count("_bits")).alias("_rows"),
        F.min("_low").alias("_low"),
        F.expr("max(_high) - min(_low) AS _last"),
        F.collect_list(F.struct("_base", "_bits")).alias("_words"),
    )
    word_offsets_sql = "filter(sequence(word._base - _low, word._base - _low + 63), (_, bit) -> getbit(word._bits, bit) = 1)"
    gaps = F.expr(
        f"array_except(sequence(0L, _last), flatten(transform(_words, word -> {word_offsets_sql})))"
    )
    gap_count = F.expr("_last + 1 - _rows")
    listed_gaps = F.when(gap_count == 0, F.array()).when(
        gap_count <= MAX_LISTED_GAPS, gaps
    )
    return block_stats.select(*block_keys, "_rows", "_low", listed_gaps.alias("_gaps"))


def _range_partition(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep the slices stable across reads.
    partitioned_df = df.repartitionByRange(*groups, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    return materialize(partitioned_df).withColumn(
        "_group", F.struct(*groups) if groups else F.lit(0)
    )
