"""Entry points that run the streaming jobs by replaying a folder of landing tables.

Rows arrive as files in three increments, with each boundary in the middle of a batch date. The jobs stop after each
increment and resume from their checkpoints. Every result is read back from the jobs' persisted output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderlake.plans.marts import CUSTOMER_VALUE, DAILY_SALES, Mart
from orderlake.schemas import DIMENSIONS
from orderlake.session import new_workspace
from orderlake.sources.landing import Landing
from orderlake.streaming.aggregates import (
    StreamingAggregateTable,
    fault_counts,
    build_streaming_mart,
    sliding_revenue,
)
from orderlake.streaming.events import LateOrderRouter, StatusChanges
from orderlake.streaming.feeds import Feed, run_available_now
from orderlake.streaming.layers import FactLog, StreamedFacts, bronze_writer
from orderlake.streaming.waiting import BufferedOrderJoin


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest order CSV files into Bronze exactly once across restarts."""
    feed = _feed(spark, "orders", "csv")
    bronze_path = new_workspace(spark, "bronze-orders")
    for _ in feed.replay(Landing(spark, sf_dir).raw("orders")):
        run_available_now(spark, bronze_writer(feed, bronze_path))
    bronze_df = spark.read.schema(f"{feed.schema.toDDL()}, source_file string").parquet(
        bronze_path
    )
    return bronze_df.select(*feed.schema.names, "source_file")


def stream_silver_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, deduplicate and enrich streaming orders into a fact table, replaying the newest increment first."""
    landing = Landing(spark, sf_dir)
    feed = _feed(spark, "orders")
    silver = StreamedFacts(
        spark, new_workspace(spark, "silver"), landing.raw_tables(*DIMENSIONS)
    )
    for _ in feed.replay(landing.raw("orders"), newest_first=True):
        run_available_now(spark, silver.writer(feed))
    return silver.read()


def stream_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the daily sales mart, restating past days for late-arriving orders."""
    return _run_streaming_mart(Landing(spark, sf_dir), DAILY_SALES)


def stream_customer_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each customer's lifetime value without reprocessing history."""
    return _run_streaming_mart(Landing(spark, sf_dir), CUSTOMER_VALUE)


def stream_sliding_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute revenue per category over one-hour windows of order time that slide every fifteen minutes."""
    sink = StreamingAggregateTable(
        spark, new_workspace(spark, "sliding-revenue"), ["window_start", "category"]
    )
    _replay_fact_log(
        Landing(spark, sf_dir),
        ["products"],
        lambda facts_df: [sink.writer(sliding_revenue(facts_df))],
    )
    return sink.read()


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running counts of data quality failures and an alert flag for each batch date of incoming orders.

    The alert is set when more than 25% of a date's rows fail a check.
    """
    feed = _feed(spark, "orders")
    sink = StreamingAggregateTable(
        spark, new_workspace(spark, "fault-counts"), ["batch_date"]
    )
    writer = sink.writer(fault_counts(feed.stream()))
    for _ in feed.replay(Landing(spark, sf_dir).raw("orders")):
        run_available_now(spark, writer)
    return sink.read()


def stream_status_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an event with the revenue adjustment whenever a re-sent order changes status."""
    changes = StatusChanges(spark, new_workspace(spark, "status-changes"))
    _replay_fact_log(
        Landing(spark, sf_dir), [], lambda orders_df: [changes.writer(orders_df)]
    )
    return changes.events.read()


def stream_late_order_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route sales arriving more than three days after their order date to a side table, and summarize both tables."""
    router = LateOrderRouter(spark, new_workspace(spark, "routed-sales"))
    _replay_fact_log(Landing(spark, sf_dir), [], router.writers)
    return router.summary()


def stream_orders_await_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join order and customer feeds that alternately lag each other, buffering unmatched orders for three days."""
    landing = Landing(spark, sf_dir)
    join = BufferedOrderJoin(spark, new_workspace(spark, "waiting-orders"))
    feeds = {table: _feed(spark, table) for table in ("orders", "customers")}
    replays = {table: feed.replay(landing.raw(table)) for table, feed in feeds.items()}
    writer = join.writer(feeds["orders"], feeds["customers"])
    for tables_to_advance in (
        ["orders", "orders", "customers"],
        ["customers", "customers"],
        ["orders"],
    ):
        for table in tables_to_advance:
            next(replays[table])
        run_available_now(spark, writer)
    join.finish()
    return join.settled.read()


def _feed(spark: SparkSession, table: str, file_format: str = "parquet") -> Feed:
    return Feed(spark, new_workspace(spark, f"{table}-feed"), table, file_format)


def _replay_fact_log(
    landing: Landing,
    dimensions: Sequence[str],
    build_writers: Callable[[DataFrame], list[DataStreamWriter]],
) -> None:
    """Replay orders into a Silver fact log, with the downstream queries running one increment behind."""
    spark = landing.spark
    feed = _feed(landing.spark, "orders")
    fact_log = FactLog(
        spark,
        new_workspace(spark, "fact-log"),
        {name: landing.raw(name) for name in dimensions},
    )
    downstream_writers = build_writers(fact_log.log.stream())
    for _ in feed.replay(landing.raw("orders")):
        run_available_now(spark, fact_log.writer(feed), *downstream_writers)
    run_available_now(spark, *downstream_writers)


def _run_streaming_mart(landing: Landing, mart: Mart) -> DataFrame:
    sink = StreamingAggregateTable(
        landing.spark, new_workspace(landing.spark, mart.name), mart.keys
    )
    _replay_fact_log(
        landing,
        [mart.dimension],
        lambda facts_df: [sink.writer(build_streaming_mart(facts_df, mart))],
    )
    return sink.read()
