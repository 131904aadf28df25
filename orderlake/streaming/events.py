"""Streaming jobs that detect status changes and late arrivals in cleaned orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.dates import order_day
from orderlake.functions.money import cast_amounts_to_double, exact_sum, zero_if_null
from orderlake.plans.star import is_sale
from orderlake.schemas import CLEAN_ORDER_SCHEMA
from orderlake.session import PARQUET_CODEC
from orderlake.sources.files import Folder
from orderlake.streaming.feeds import checkpointed_writer
from orderlake.streaming.logs import IncrementLog

_CHANGE_SCHEMA = (
    "order_id string, batch_date date, previous_batch_date date, old_status string, new_status string, "
    "revenue_change double"
)


class StatusChanges:
    """Emits an event with the revenue adjustment whenever a new version of an order changes its status.

    The state store retains each order's versions indefinitely; there is at most one per batch date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.events = IncrementLog(spark, path, _CHANGE_SCHEMA)

    def writer(self, orders_df: DataFrame) -> DataStreamWriter:
        """Return a writer that logs status changes from a stream of cleaned orders arriving in batch date order."""
        revenue = zero_if_null(F.when(is_sale(), F.col("line_total"))).alias("earned")
        versions = F.sort_array(
            F.collect_list(F.struct("batch_date", "status", revenue, "arrived"))
        )
        timestamped_df = orders_df.withColumn("arrived", F.current_timestamp())
        history_df = timestamped_df.groupBy("order_id").agg(
            versions.alias("deliveries")
        )
        # Update mode re-emits an order's full history, so keep only versions from the same micro-batch as the latest.
        changes_df = (
            history_df.filter("size(deliveries) > 1")
            .select("*", F.posexplode("deliveries").alias("index", "new"))
            .withColumn("old", F.expr("get(deliveries, index - 1)"))
            .filter(
                "old.status <> new.status AND new.arrived = element_at(deliveries, -1).arrived"
            )
            .selectExpr(
                "order_id",
                "new.batch_date",
                "old.batch_date AS previous_batch_date",
                "old.status AS old_status",
                "new.status AS new_status",
                "new.earned - old.earned AS revenue_change",
            )
        )
        return (
            checkpointed_writer(changes_df, self.events.folder)
            .outputMode("update")
            .foreachBatch(self.events.consume)
        )


class LateOrderRouter:
    """Routes sales to an ``on_time`` or ``late`` table based on the lag between order date and batch date.

    Comparing the row's own dates is deterministic, whereas a watermark would depend on micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, path: str, allowed_lateness_days: int = 3
    ) -> None:
        self.spark = spark
        self.on_time = Folder(spark, f"{path}/on_time")
        self.late = Folder(spark, f"{path}/late")
        self.allowed_days = allowed_lateness_days

    def writers(self, orders_df: DataFrame) -> list[DataStreamWriter]:
        """Return one writer per table, both consuming the same stream of cleaned orders."""
        is_late = F.coalesce(_days_late() > self.allowed_days, F.lit(False))
        return [
            checkpointed_writer(orders_df.filter(is_sale() & condition), folder)
            .format("parquet")
            .options(path=folder.path, compression=PARQUET_CODEC)
            for folder, condition in ((self.on_time, ~is_late), (self.late, is_late))
        ]

    def summary(self) -> DataFrame:
        """Return on-time and late row counts and revenue per order date, read from the two stored tables."""
        reader = self.spark.read.schema(CLEAN_ORDER_SCHEMA)
        is_late = F.col("late")
        return cast_amounts_to_double(
            reader.parquet(self.on_time.path)
            .withColumn("late", F.lit(False))
            .union(reader.parquet(self.late.path).withColumn("late", F.lit(True)))
            .groupBy("order_date")
            .agg(
                F.count_if(~is_late).alias("on_time_rows"),
                exact_sum("line_total", ~is_late).alias("on_time_revenue"),
                F.count_if(is_late).alias("late_rows"),
                exact_sum("line_total", is_late).alias("late_revenue"),
                F.max(F.when(is_late, _days_late())).alias("max_days_late"),
            )
        )


def _days_late() -> Column:
    return F.datediff("batch_date", order_day())
