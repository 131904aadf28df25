"""Incremental refresh of the daily sales mart, avoiding a full rebuild for each batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import (
    BatchDates,
    normalize_batch_dates,
    batch_date_filter,
    order_day,
    week_start,
)
from orderlake.functions.money import sum_amounts
from orderlake.operators.joins import lookup_join
from orderlake.plans.marts import DAILY_SALES
from orderlake.session import materialize
from orderlake.sources.releases import ReleasedTable

_ORDER_INDEX_KEY = [*DAILY_SALES.keys, "order_id"]


class IncrementalDailySales:
    """Maintains the daily sales mart, its processed batch dates, and an index of the orders counted in each row.

    Revenue and units are additive. Distinct order counts are not, so new sales are checked against the index. The mart
    and the index are partitioned by order week, and a refresh touches only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.mart = ReleasedTable(spark, f"{path}/mart", partition_by="order_week")
        self.index_path = f"{path}/counted_orders"

    def covered_dates(self) -> list[date]:
        """Return the batch dates already merged into the mart."""
        return normalize_batch_dates(self.mart.latest().notes.get("covered", []))

    def refresh(self, sales: DataFrame, available_dates: BatchDates) -> list[date]:
        """Merge the sales for any ``available_dates`` not yet processed, and return those dates."""
        covered = self.covered_dates()
        pending = sorted(set(normalize_batch_dates(available_dates)) - set(covered))
        if covered and not pending:
            return []
        new_sales = materialize(
            sales.filter(batch_date_filter(pending) & DAILY_SALES.keeps()).select(
                *_ORDER_INDEX_KEY,
                "batch_date",
                "quantity",
                "line_total",
                week_start(order_day()).alias("order_week"),
            )
        )
        index_entries = new_sales.drop("quantity", "line_total")
        counted_orders = self._counted_before(index_entries, covered).withColumn(
            "counted", F.lit(True)
        )
        changes = DAILY_SALES.aggregate(
            lookup_join(new_sales, counted_orders, _ORDER_INDEX_KEY),
            total_orders=F.count_distinct(
                F.when(F.isnull("counted"), F.col("order_id"))
            ),
            first_batch_date=F.min("batch_date"),
            last_batch_date=F.max("batch_date"),
            order_week=F.min("order_week"),
        )
        # Index entries are ignored until the mart commits their batch date, so a failure between the writes is safe.
        index_entries.hint("rebalance", "order_week").write.mode("append").partitionBy(
            "order_week"
        ).parquet(self.index_path)
        self.mart.merge(
            changes,
            _apply_deltas,
            covered=[str(day) for day in sorted(covered + pending)],
        )
        return pending

    def read(self) -> DataFrame:
        """Return the mart with exact amounts, and the first and last batch date that contributed to each row."""
        return self.mart.read().drop("order_week")

    def _counted_before(
        self, index_entries: DataFrame, covered: list[date]
    ) -> DataFrame:
        if not covered:
            return index_entries.select(*_ORDER_INDEX_KEY).limit(0)
        weeks = [
            row.order_week
            for row in index_entries.select("order_week").distinct().collect()
        ]
        partition_filter = F.col("order_week").isin(weeks) | (
            F.isnull("order_week") & F.lit(None in weeks)
        )
        index = self.spark.read.schema(index_entries.schema).parquet(self.index_path)
        return (
            index.filter(partition_filter & batch_date_filter(covered))
            .select(*_ORDER_INDEX_KEY)
            .distinct()
        )


def _apply_deltas(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.unionByName(changes)
        .groupBy(*DAILY_SALES.keys, "order_week")
        .agg(
            sum_amounts("total_revenue").alias("total_revenue"),
            F.sum("total_orders").alias("total_orders"),
            sum_amounts("total_units").alias("total_units"),
            F.min("first_batch_date").alias("first_batch_date"),
            F.max("last_batch_date").alias("last_batch_date"),
        )
    )
