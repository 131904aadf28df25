"""Append-only tables that serve as exactly-once streaming sinks and as sources for downstream streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StructType

from orderlake.session import PARQUET_CODEC
from orderlake.sources.files import Folder


class IncrementLog:
    """An append-only Parquet table partitioned as ``increment=<batch_id>/batch_date=<date>/``.

    Each increment is committed by a single rename and never rewritten, so replaying a micro-batch is idempotent.
    Unlike Spark's file sink, the log can be written from ``foreachBatch``. Appends never read earlier increments.
    Disable ``rebalance`` when the input is already partitioned by date.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, rebalance: bool = True
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.rebalance = rebalance
        table_schema = StructType.fromDDL(schema)
        self.columns = table_schema.names
        file_schema = StructType(
            [field for field in table_schema if field.name != "batch_date"]
        )
        self._stored_schema = file_schema.add("increment", LongType()).add(
            "batch_date", DateType()
        )

    def read(self) -> DataFrame:
        """Read the entire log as a batch DataFrame."""
        self.folder.create()
        return (
            self.spark.read.schema(self._stored_schema)
            .parquet(self.folder.path)
            .select(*self.columns)
        )

    def stream(self) -> DataFrame:
        """Read the log as a streaming DataFrame."""
        self.folder.create()
        return (
            self.spark.readStream.schema(self._stored_schema)
            .parquet(self.folder.path)
            .select(*self.columns)
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch as increment ``batch_id``, unless an earlier attempt has already committed it."""
        target_dir = f"increment={batch_id}"
        if not self.folder.holds(target_dir):
            staging_dir = self.folder.staging_name()
            projected_df = batch_df.select(*self.columns)
            output_df = (
                projected_df.hint("rebalance", "batch_date")
                if self.rebalance
                else projected_df
            )
            output_df.write.partitionBy("batch_date").parquet(
                self.folder / staging_dir, compression=PARQUET_CODEC
            )
            self.folder.move(staging_dir, target_dir)

    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch from a stateful query.

        An already committed batch is still evaluated, using the ``noop`` sink, so that the state store is updated.
        """
        if self.folder.holds(f"increment={batch_id}"):
            batch_df.write.save(format="noop", mode="append")
        else:
            self.append(batch_df, batch_id)
