"""Overwrite date partitions with redelivered batches, and summarize a raw table's partitions."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import create_local_df
from orderlake.sources.dated_table import DatePartitionedTable


def apply_redeliveries(
    table: DatePartitionedTable, deliveries: Iterable[tuple[date, DataFrame]]
) -> None:
    """Apply the deliveries in order. Each overwrites its entire date partition, even if it has no rows."""
    for batch_date, df in deliveries:
        table.replace(df, batch_date)


def describe_dates(
    table: DatePartitionedTable, batch_dates: Sequence[date]
) -> DataFrame:
    """Report each partition's state (``absent``, ``empty`` or ``filled``), row count and ``row_seq`` range."""
    written_dates = set(table.dates())
    dates_df = create_local_df(
        table.spark,
        [(day, day in written_dates) for day in batch_dates],
        "batch_date date, written boolean",
    )
    stats_df = (
        table.read_as("batch_date date, row_seq long")
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("rows"),
            F.min("row_seq").alias("min_row_seq"),
            F.max("row_seq").alias("max_row_seq"),
        )
    )
    return dates_df.join(stats_df, "batch_date", "left").selectExpr(
        "batch_date",
        "CASE WHEN rows > 0 THEN 'filled' WHEN written THEN 'empty' ELSE 'absent' END AS state",
        "CASE WHEN written THEN coalesce(rows, 0) END AS row_count",
        "min_row_seq",
        "max_row_seq",
    )
