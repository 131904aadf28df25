"""Stateful streaming aggregations and the sink that upserts their results into a table.

Late orders must never be dropped, so these streams set no watermark. Their state grows with history and should use
the RocksDB state store, but each micro-batch updates only the keys that it contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderlake.config import DEFAULT_RULES, CleaningRules
from orderlake.functions.money import cast_amounts_to_double
from orderlake.operators.dedupe import keep_first
from orderlake.operators.joins import union_by_name
from orderlake.plans import cleaning
from orderlake.plans.marts import Mart, revenue, units
from orderlake.plans.star import is_sale
from orderlake.schemas import ID_COLUMN, UNKNOWN
from orderlake.sources.layered_table import UPSERT_NO_COLUMN, LayeredTable
from orderlake.streaming.feeds import checkpointed_writer


class StreamingAggregateTable:
    """A table that materializes a streaming aggregate. Each micro-batch upserts only the rows that changed."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.table = LayeredTable(
            spark, path, lambda df: keep_first(df, keys, [F.desc(UPSERT_NO_COLUMN)])
        )

    def writer(self, aggregate_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts ``aggregate_df``. It writes totals, not deltas, so replays are idempotent."""
        self.table.create(aggregate_df.schema)
        update_writer = checkpointed_writer(aggregate_df, self.table.folder).outputMode(
            "update"
        )
        return update_writer.foreachBatch(
            lambda batch_df, _: self.table.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        """Read the aggregate as of the last completed micro-batch."""
        return cast_amounts_to_double(self.table.read())


def build_streaming_mart(facts_df: DataFrame, mart: Mart) -> DataFrame:
    """Aggregate a stream of facts into a mart that includes ``total_orders``.

    Structured Streaming does not support distinct counts. Instead, each order's first occurrence in a group is added
    to the stream as a marker row with null amounts, and the markers are counted.
    """
    sales_df = facts_df.filter(is_sale() & mart.keeps())
    markers_df = (
        sales_df.select(*mart.keys, "order_id")
        .dropDuplicates()
        .withColumn("marker", F.lit(True))
    )
    return mart.aggregate(
        union_by_name([sales_df, markers_df]), total_orders=F.count("marker")
    )


def sliding_revenue(
    facts_df: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate sales per category over sliding windows of order time."""
    return (
        facts_df.filter(is_sale() & cleaning.all_not_null(["order_ts", "category"]))
        .groupBy(F.window("order_ts", window_duration, slide_duration), "category")
        .agg(
            F.count("*").alias("sale_rows"),
            units().alias("units"),
            revenue().alias("revenue"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


def fault_counts(
    raw_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    alert_threshold: float = 0.25,
) -> DataFrame:
    """Count data quality failures in raw orders per batch date.

    ``alert`` is true when the fraction of rows that fail any check exceeds ``alert_threshold``.
    """
    failure_conditions = {
        "missing_keys": ~cleaning.all_not_null(list(ID_COLUMN.values())),
        "bad_quantities": ~cleaning.meets_min_quantity(rules),
        "unknown_statuses": cleaning.normalize_status(rules) == UNKNOWN,
        "unreadable_values": cleaning.unreadable("order_ts")
        | cleaning.unreadable("unit_price"),
    }
    return (
        cleaning.nullify_missing_values(raw_df, "orders")
        .withColumns(failure_conditions)
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("rows_seen"),
            *[F.count_if(name).alias(name) for name in failure_conditions],
            F.count_if(F.greatest(*failure_conditions)).alias("faulty_rows"),
        )
        .withColumn(
            "alert", F.col("faulty_rows") > F.col("rows_seen") * alert_threshold
        )
    )
