"""Trade desk orders: a second feed into the fact table, validated and overwritten independently of the shop feed."""

from pyspark.sql import functions as F

from orderlake.functions.dates import (
    BatchDates,
    normalize_batch_dates,
    batch_date_filter,
)
from orderlake.plans.daily_run import RunReport, with_gold
from orderlake.plans.lake import Lake
from orderlake.plans.silver import build_silver
from orderlake.schemas import ORDER_FEEDS, TRADE_DESK, TRADE_DESK_COLUMNS
from orderlake.sources.drops import ABSENT_COLUMNS, CORRUPT_RECORD, with_lineage
from orderlake.sources.landing import collect_batch_dates
from orderlake.sources.order_files import OrderFiles


def run_trade_desk(
    lake: Lake, files: OrderFiles, dates: BatchDates | None = None
) -> RunReport:
    """Ingest the given dates (default: all) into Bronze, publish those that pass validation, and refresh Gold.

    Customers and products come from the lake. A whole batch is blocked if any of its files has a malformed record or
    is missing an order column, or if it fails the same checks as the shop feed. Files are processed in name order.
    """
    records_df = files.read(columns=TRADE_DESK_COLUMNS, absent_as=ABSENT_COLUMNS)
    if dates is not None:
        records_df = records_df.filter(batch_date_filter(normalize_batch_dates(dates)))
    bronze_df = with_lineage(
        records_df.withColumnRenamed("corrupt_record", CORRUPT_RECORD), TRADE_DESK
    ).withColumns(
        {
            "_source_file": F.col("file_name"),
            "row_seq": F.struct("file_name", "record_no"),
        }
    )
    batch_dates = collect_batch_dates(records_df)
    lake.bronze[ORDER_FEEDS[TRADE_DESK]].replace(
        bronze_df.drop("file_name", "record_no", "shape"), batch_dates
    )
    return with_gold(lake, RunReport(build_silver(lake, batch_dates, feed=TRADE_DESK)))
