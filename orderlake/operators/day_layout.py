"""Partition each batch date of a table into slices of bounded size, with one task per slice."""

import math
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.session import create_local_df
from orderlake.sources.buckets import BucketStore, find_bucket_labels

SLICE_COLUMN = "_day_slice"
# Below this row count, the per-file overhead outweighs the compression benefit.
MIN_ROWS_PER_FILE = 10_000


class DatePartitionLayout:
    """Allocates slices to each batch date of ``table`` by row count, and repartitions rows into them.

    Rows go through the given ``buckets`` if the bucket files would be large enough, and through a shuffle otherwise.
    Each input task writes one file per slice of the dates it reads. The ``buckets`` attribute is None when unused.
    """

    def __init__(
        self, table: DataFrame, rows_per_slice: int, buckets: BucketStore | None = None
    ) -> None:
        spark = table.sparkSession
        task_dates = table.select("batch_date").withColumn(
            "_task", F.spark_partition_id()
        )
        date_stats = (
            task_dates.groupBy("batch_date")
            .agg(F.count("*"), F.count_distinct("_task"))
            .collect()
        )
        slice_counts = {
            day: math.ceil(num_rows / rows_per_slice) for day, num_rows, _ in date_stats
        }
        num_files = sum(
            slice_counts[day] * num_tasks for day, _, num_tasks in date_stats
        )
        self.dates = list(slice_counts)
        self.row_count = sum(num_rows for _, num_rows, _ in date_stats)
        self.buckets = (
            buckets if self.row_count > MIN_ROWS_PER_FILE * num_files else None
        )
        # Use at least two partitions, because Spark would reshuffle a single partition for every join.
        self._tasks = max(2, sum(slice_counts.values()))
        slice_ids = iter(
            find_bucket_labels(spark, self._tasks)
            if self.buckets
            else range(self._tasks)
        )
        slices_by_date = [
            (day, list(islice(slice_ids, num_slices)))
            for day, num_slices in slice_counts.items()
        ]
        self._slices = create_local_df(
            spark, slices_by_date, "batch_date date, _slices array<int>"
        )

    def place(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``SLICE_COLUMN``, assigning each row to a slice by its batch date and the hash of ``keys``."""
        slice_id = F.get("_slices", F.pmod(F.hash(*keys), F.array_size("_slices")))
        joined_df = lookup_join(
            df, F.broadcast(self._slices), ["batch_date"], never_null=["batch_date"]
        )
        return joined_df.withColumn(SLICE_COLUMN, F.coalesce(slice_id, F.lit(0))).drop(
            "_slices"
        )

    def deal(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition the output of ``place`` by slice, through the bucket store if it is in use."""
        return (
            self.buckets.deal(assigned_df, SLICE_COLUMN, self._tasks)
            if self.buckets
            else self.send(assigned_df)
        )

    def send(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition like ``deal``, but always with a shuffle. Use for inputs that are small or not clustered by date."""
        return (
            assigned_df.repartition(self._tasks, SLICE_COLUMN)
            if self.buckets
            else assigned_df.repartitionById(self._tasks, SLICE_COLUMN)
        )
