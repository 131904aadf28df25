"""Compact small daily order files into larger files partitioned by order week."""

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import order_day, week_start
from orderlake.functions.money import cast_amounts_to_double
from orderlake.operators.joins import lookup_join
from orderlake.operators.slices import repartition_by_keys
from orderlake.plans.marts import distinct_orders, revenue
from orderlake.session import create_local_df
from orderlake.sources.dated_table import DatePartitionedTable
from orderlake.sources.releases import ReleasedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Each file is sorted by a single task, and an order takes about ten times its on-disk size in memory.
MAX_ROWS_PER_FILE = 2_000_000


class CompactionError(RuntimeError):
    """Raised when the compacted table's row counts do not match the daily table's."""


def compact_by_week(
    daily: DatePartitionedTable, path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> ReleasedTable:
    """Copy all orders into a table partitioned by ``order_week``, and publish it only if the weekly row counts match.

    The number of files (and tasks) per week is based on its share of the daily table's size, and is increased if
    files would exceed ``MAX_ROWS_PER_FILE`` rows.
    """
    spark = daily.spark
    orders = daily.read().withColumn("order_week", week_start(order_day()))
    expected_counts = _count_rows_by_week(orders)
    rows_per_file = max(
        1,
        target_file_bytes
        * sum(expected_counts.values())
        // daily.folder.size_in_bytes(),
    )
    file_counts = {
        week: math.ceil(n_rows / min(rows_per_file, MAX_ROWS_PER_FILE))
        for week, n_rows in expected_counts.items()
    }

    layout_rows = zip(
        file_counts,
        file_counts.values(),
        accumulate(file_counts.values(), initial=0),
        strict=False,
    )
    layout = create_local_df(
        spark, layout_rows, "order_week date, _files int, _first_file int"
    )
    partition_id = F.col("_first_file") + F.pmod(
        F.hash("batch_date", "order_id"), "_files"
    )
    repartitioned = (
        lookup_join(orders, layout, ["order_week"], "inner")
        .repartitionById(max(1, sum(file_counts.values())), partition_id)
        .select(*orders.columns)
        .sortWithinPartitions("order_week", "order_ts")
    )

    weekly = ReleasedTable(spark, path, partition_by="order_week")
    staged = weekly.stage(repartitioned, replacing=weekly.latest().slots)
    if _count_rows_by_week(weekly.read(release=staged)) != expected_counts:
        raise CompactionError(
            f"row counts in {path} differ from {daily.folder.path}; nothing was published"
        )
    weekly.publish(staged)
    return weekly


def describe_weeks(weekly: ReleasedTable) -> DataFrame:
    """Return summary statistics and the file count for each week of a compacted table."""
    orders = weekly.read()
    order_ids = repartition_by_keys(
        orders.select("order_week", "order_id"), ["order_id"], orders.count()
    )
    counts = order_ids.groupBy("order_week").agg(
        F.count("*").alias("order_rows"), distinct_orders().alias("distinct_orders")
    )
    stats = (
        orders.withColumn("file", F.input_file_name())
        .groupBy("order_week")
        .agg(
            F.count_distinct("batch_date").alias("source_batches"),
            revenue().alias("amount"),
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
            F.count_distinct("file").alias("file_count"),
        )
    )
    return cast_amounts_to_double(lookup_join(counts, stats, ["order_week"], "inner"))


def _count_rows_by_week(orders: DataFrame) -> dict[date | None, int]:
    return dict(orders.groupBy("order_week").count().collect())
