"""Repartition data once, with a partition count based on row count, so that several steps can reuse the partitioning."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.day_layout import SLICE_COLUMN, DatePartitionLayout
from orderlake.operators.dedupe import (
    MAX_BROADCAST_HASHES,
    keep_first,
    split_by_hash,
    deduplicate_hot_keys,
)
from orderlake.operators.joins import lookup_join, lookup_join_by_batch
from orderlake.session import materialize
from orderlake.sources.buckets import BucketStore

ROWS_PER_SLICE = 1_000_000
ROWS_PER_AGGREGATION = 500_000

_SLICE_KEY = ["batch_date", SLICE_COLUMN]


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` so that each task's hash table stays small. ``row_count`` is an upper bound on the input.

    Adaptive query execution sizes partitions by compressed bytes, which puts many millions of narrow rows in each.
    """
    default_parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(default_parallelism, math.ceil(row_count / ROWS_PER_AGGREGATION)), *keys
    )


def split_duplicate_candidates(
    rows: DataFrame, key: str, row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose ``key`` is definitely unique, unshuffled, and the remaining rows, repartitioned by ``key``.

    Only the keys are shuffled to find duplicates. Candidate rows are selected by key hash, so a collision only
    shuffles a row unnecessarily. If there are too many duplicate keys to broadcast, all rows are repartitioned.
    """
    key_hash = F.xxhash64(key)
    key_counts = (
        repartition_by_keys(rows.select(key), [key], row_count)
        .groupBy(key)
        .agg(F.count("*").alias("_copies"))
    )
    duplicate_hashes = materialize(
        key_counts.filter("_copies > 1").select(key_hash.alias("_repeated"), "_copies")
    )
    hash_count, duplicate_row_count = duplicate_hashes.agg(
        F.count("*"), F.sum("_copies")
    ).first()
    if hash_count > MAX_BROADCAST_HASHES:
        return rows.limit(0), repartition_by_keys(rows, [key], row_count)
    unique_df, candidates_df = split_by_hash(
        rows, key_hash, duplicate_hashes, hash_count
    )
    return unique_df, repartition_by_keys(
        candidates_df, [key], duplicate_row_count or 0
    )


def colocated_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Apply ``lookup_join`` on batch date and ``key`` to tables co-partitioned by slice. Neither side is shuffled."""
    return lookup_join(
        rows, table.hint("shuffle_hash"), [*_SLICE_KEY, key], how, never_null=_SLICE_KEY
    )


class DateSlices:
    """Rows partitioned into slices by batch date and, for large dates, by the hash of ``keys``, with one task per slice.

    The rows are repartitioned once, through ``buckets`` for large inputs. They are then deduplicated, joined and written
    without another shuffle, one file per slice. Slice counts come from the unfiltered ``raw_df``, which is cheaper to count.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        raw_df: DataFrame,
        buckets: BucketStore | None = None,
    ) -> None:
        self.layout = DatePartitionLayout(raw_df, ROWS_PER_SLICE, buckets)
        self._keys = keys
        self._placed = self.layout.place(
            deduplicate_hot_keys(rows, ["batch_date", *keys], self.layout.row_count),
            keys,
        )
        self._dealt = self.layout.deal(self._placed)

    def first_rows(self) -> DataFrame:
        """Return the first row per batch date and key, including ``SLICE_COLUMN``."""
        return keep_first(self._dealt, [*_SLICE_KEY, *self._keys])

    def attach(
        self, rows: DataFrame, key: str, resolve: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Enrich sliced ``rows`` with the columns ``resolve`` adds per ``batch_date`` and ``key``, without shuffling them.

        Only each slice's distinct keys are resolved and shuffled to it. A hot key therefore appears once per slice,
        and a task's hash table never has more entries than its slice has rows.
        """
        return colocated_lookup_join(
            rows, self.layout.send(resolve(self._distinct(key))), key
        )

    def fetch(self, snapshots: DataFrame, key: str) -> DataFrame:
        """Return the same-date snapshot rows each slice references by ``key``, partitioned for ``colocated_lookup_join``.

        Large snapshots get their own slice layout, and only the referenced keys are shuffled.
        """
        lookup_keys = self._distinct(key)
        snapshot_layout = self.layout.buckets and DatePartitionLayout(
            snapshots, ROWS_PER_SLICE, self.layout.buckets
        )
        if not (snapshot_layout and snapshot_layout.buckets):
            return self.layout.send(lookup_join_by_batch(lookup_keys, snapshots, key))
        colocated_keys = snapshot_layout.send(
            snapshot_layout.place(
                lookup_keys.withColumnRenamed(SLICE_COLUMN, "_asked_by"), [key]
            )
        )
        matched_df = colocated_lookup_join(
            colocated_keys,
            snapshot_layout.deal(snapshot_layout.place(snapshots, [key])),
            key,
            "inner",
        )
        return self.layout.deal(
            matched_df.drop(SLICE_COLUMN).withColumnRenamed("_asked_by", SLICE_COLUMN)
        )

    def _distinct(self, key: str) -> DataFrame:
        return (
            (self._dealt if self.layout.buckets else self._placed)
            .select(*_SLICE_KEY, key)
            .distinct()
        )
