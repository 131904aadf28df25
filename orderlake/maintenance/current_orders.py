"""A current-state table with one row per order. Redelivered orders are upserted rather than duplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.dedupe import keep_first
from orderlake.sources.layered_table import UPSERT_NO_COLUMN, LayeredTable


class CurrentOrders:
    """The latest version of each order, with the batch date on which it was first seen."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = LayeredTable(spark, path, _get_latest_orders)

    def merge(self, orders: DataFrame) -> None:
        """Upsert cleaned orders from any batch dates. Loads may arrive out of order or be replayed.

        Only the incoming rows are written. Existing orders are not scanned or rewritten until layers are compacted.
        """
        value_columns = [
            name for name in orders.columns if name not in ("order_id", "batch_date")
        ]
        first_batch_date = F.col("batch_date").alias("first_batch_date")
        self.table.upsert(
            orders.select("order_id", "batch_date", first_batch_date, *value_columns)
        )

    def read(self) -> DataFrame:
        """Return the latest row for each order."""
        return self.table.read()


def _get_latest_orders(deliveries: DataFrame) -> DataFrame:
    # A layer has at most one row per order and batch date, which bounds the size of each window partition.
    with_first_date = deliveries.withColumn(
        "first_batch_date",
        F.min("first_batch_date").over(Window.partitionBy("order_id")),
    )
    return keep_first(
        with_first_date, ["order_id"], [F.desc("batch_date"), F.desc(UPSERT_NO_COLUMN)]
    )
