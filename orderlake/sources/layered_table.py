"""A merge-on-read Parquet table whose upsert cost scales with the incoming data rather than the table size.

Each upsert is appended as a layer, and readers merge the layers into one row per key. Once a tier accumulates
``FAN_IN`` layers, they are compacted into one layer of the next tier. After n upserts the table therefore has few
layers, and each row has been rewritten about log(n) / log(FAN_IN) times.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from orderlake.session import PARQUET_CODEC
from orderlake.sources.files import Folder
from orderlake.sources.releases import Release

FAN_IN = 8
# Column holding the 1-based sequence number of the upsert that wrote each row.
UPSERT_NO_COLUMN = "_upsert_no"


class LayeredTable:
    """A merge-on-read table with tiered compaction.

    ``merge_fn`` reduces rows to one per key, and must give the same result if subsets have already been merged.

    An interrupted write leaves the table unchanged. Only one writer at a time is supported. The directories of
    compacted layers are reused, so a reader must finish within ``FAN_IN`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.resolve = merge_fn
        self.partition_by = list(partition_by)

    def create(self, schema: StructType) -> None:
        """Publish an empty table if it does not already exist."""
        if not (release := Release.latest(self.folder)).number:
            release.followed_by(
                (), schema=schema.jsonValue(), upserts=0, layers=[]
            ).publish(self.folder)

    def read(self) -> DataFrame:
        """Read the published rows, merged to one per key."""
        if not (metadata := Release.latest(self.folder).notes):
            raise FileNotFoundError(f"{self.folder.path} has not been published")
        return self._resolved(metadata["layers"], metadata["schema"]).drop(
            UPSERT_NO_COLUMN
        )

    def upsert(self, df: DataFrame, rebalance: bool = True) -> None:
        """Upsert rows by appending a layer. Existing data is read only when a compaction is due.

        Disable ``rebalance`` when ``df`` is already partitioned to match the desired output files.
        """
        self.create(df.schema)
        release = Release.latest(self.folder)
        upsert_no = release.notes["upserts"] + 1
        versioned_df = df.withColumn(UPSERT_NO_COLUMN, F.lit(upsert_no).cast("long"))
        layers = [
            *release.notes["layers"],
            self._write(versioned_df, 0, upsert_no, rebalance),
        ]
        tier = 0
        layer_no = upsert_no
        while layer_no % FAN_IN == 0:
            tier, layer_no = tier + 1, layer_no // FAN_IN
            layers[-FAN_IN:] = [
                self._write(
                    self._resolved(layers[-FAN_IN:], release.notes["schema"]),
                    tier,
                    layer_no,
                )
            ]
        release.followed_by((), upserts=upsert_no, layers=layers).publish(self.folder)

    def _resolved(self, layers: Sequence[str], stored_schema: dict) -> DataFrame:
        schema = StructType.fromJson(stored_schema).add(UPSERT_NO_COLUMN, LongType())
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return self.resolve(
            reader.parquet(*(self.folder / layer for layer in layers)).select(
                *schema.names
            )
        )

    def _write(
        self, df: DataFrame, tier: int, layer_no: int, rebalance: bool = True
    ) -> str:
        layer = f"_tier={tier}/_slot={layer_no % (2 * FAN_IN)}"
        output_df = df.hint("rebalance", *self.partition_by) if rebalance else df
        writer = output_df.write.partitionBy(self.partition_by).option(
            "compression", PARQUET_CODEC
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.folder / layer
        )
        return layer
