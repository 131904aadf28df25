"""Join the order stream to the customer stream, where a customer record may arrive days after the order.

Spark's stream-stream outer join cannot select the earliest of several matches, and never emits the unmatched
orders of the final days. Here each micro-batch processes only its own orders and the buffered pending orders.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlake.functions.dates import batch_date
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.plans.cleaning import standardize, filter_valid_orders
from orderlake.session import materialize
from orderlake.sources.dated_table import DatePartitionedTable
from orderlake.sources.files import Folder
from orderlake.sources.landing import collect_batch_dates
from orderlake.sources.releases import ReleasedTable
from orderlake.streaming.feeds import Feed, checkpointed_writer
from orderlake.streaming.layers import deduplicate_stream
from orderlake.streaming.logs import IncrementLog

_END_OF_FEEDS = -1
_ORDER_SCHEMA = "batch_date date, order_id string, customer_id string"
_ATTRIBUTE_SCHEMA = "customer_name string, city string"


class BufferedOrderJoin:
    """Writes each valid order once, joined to the earliest record of its customer within ``max_wait_days``.

    Each feed arrives in batch date and file order, and either may run ahead. An order is written as soon as its
    customer arrives, or with null customer attributes once the customer feed has passed the order's wait window.
    """

    def __init__(self, spark: SparkSession, path: str, max_wait_days: int = 3) -> None:
        self.max_wait_days = max_wait_days
        self.folder = Folder(spark, path)
        self.customers = DatePartitionedTable(spark, f"{path}/customers")
        self.waiting = ReleasedTable(
            spark, f"{path}/waiting", partition_by="batch_date"
        )
        self.settled = IncrementLog(
            spark,
            f"{path}/settled",
            f"{_ORDER_SCHEMA}, {_ATTRIBUTE_SCHEMA}, wait_days int",
        )
        self._order = StructType.fromDDL(_ORDER_SCHEMA)
        self._customer = StructType.fromDDL(
            f"batch_date date, customer_id string, {_ATTRIBUTE_SCHEMA}"
        )

    def writer(self, orders: Feed, customers: Feed) -> DataStreamWriter:
        """Return a writer that consumes both feeds under one checkpoint. Customer rows have a null order ID."""
        self.waiting.create(self._order)
        combined_df = union_by_name(
            [
                filter_valid_orders(orders.stream()).select(
                    "row_seq", *self._order.names
                ),
                standardize(customers.stream(), "customers").select(
                    "row_seq", *self._customer.names
                ),
            ]
        )
        deduped_df = deduplicate_stream(
            combined_df,
            [
                "batch_date",
                "order_id",
                F.when(F.isnull("order_id"), F.col("customer_id")),
            ],
        )
        return (
            checkpointed_writer(deduped_df, self.folder)
            .outputMode("update")
            .foreachBatch(self._add)
        )

    def finish(self) -> None:
        """Flush the pending orders. Call this only after both feeds have ended permanently."""
        self.settled.append(self._matched(self.waiting.read()), _END_OF_FEEDS)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        previous_release = self.waiting.latest()
        if previous_release.notes.get("increment") == batch_id:
            return
        new_customers_df = batch_df.filter("order_id IS NULL").select(
            *self._customer.names
        )
        self.customers.append(new_customers_df)
        latest_snapshot = max(
            [
                batch_date(previous_release.notes.get("snapshot", date.min)),
                *collect_batch_dates(new_customers_df),
            ]
        )

        new_orders_df = batch_df.filter("order_id IS NOT NULL").select(
            *self._order.names
        )
        joined_df = materialize(self._matched(self.waiting.read().union(new_orders_df)))
        # The bound is inclusive because the latest customer snapshot may be incomplete.
        is_pending = F.expr(
            f"wait_days IS NULL AND datediff(DATE '{latest_snapshot}', batch_date) <= {self.max_wait_days}"
        )
        self.settled.append(joined_df.filter(~is_pending), batch_id)
        pending_df = (
            joined_df.filter(is_pending)
            .select(*self._order.names)
            .hint("rebalance", "batch_date")
        )
        self.waiting.publish(
            self.waiting.stage(
                pending_df,
                previous_release.slots,
                increment=batch_id,
                snapshot=str(latest_snapshot),
            )
        )

    def _matched(self, orders: DataFrame) -> DataFrame:
        """Left join each order to the earliest matching customer record received so far."""
        offsets = [timedelta(days=days) for days in range(self.max_wait_days + 1)]
        # A customer row is the earliest match for the order dates since that customer's previous row. A duplicate
        # written by a replayed micro-batch covers no dates, so it is filtered out.
        previous_date = F.lag("batch_date").over(
            Window.partitionBy("customer_id").orderBy("batch_date")
        )
        lookup_df = (
            self.customers.read_as(
                self._customer,
                {
                    day + offset
                    for day in collect_batch_dates(orders)
                    for offset in offsets
                },
            )
            .withColumn(
                "longest",
                F.least(
                    F.datediff("batch_date", previous_date) - 1,
                    F.lit(self.max_wait_days),
                ),
            )
            .filter("longest >= 0")
            .withColumn("wait_days", F.explode(F.sequence(F.lit(0), "longest")))
            .withColumn("batch_date", F.date_sub("batch_date", "wait_days"))
        )
        return lookup_join(orders, lookup_df, ["batch_date", "customer_id"])
