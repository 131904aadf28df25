"""Repartition data through bucketed Parquet files, which are far smaller than the equivalent shuffle data."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import PARQUET_CODEC, temporary_defaults
from orderlake.sources.dated_table import UNSORTED_WRITE_CONF
from orderlake.sources.files import OwnFolder

# Without this setting, Spark shuffles tables that are bucketed by only one of their join keys.
_BUCKET_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_PARQUET_OPTIONS = {"compression": PARQUET_CODEC, "parquet.writer.version": "v2"}
_TRIES_PER_BUCKET = 32


class BucketStore(OwnFolder):
    """A temporary directory for one job's intermediate bucketed tables."""

    def deal(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Write ``df`` as a bucketed table and read it back, partitioned like ``repartition(num_buckets, key)``."""
        spark = df.sparkSession
        table = f"buckets_{uuid.uuid4().hex}"
        # Use positional aliases, since the catalog may reject column names that are valid in a source file.
        aliases = {name: f"c{index}" for index, name in enumerate(df.columns)}
        writer = (
            df.toDF(*aliases.values())
            .write.bucketBy(num_buckets, aliases[key])
            .options(**_PARQUET_OPTIONS)
        )
        try:
            writer.saveAsTable(table, "parquet", path=f"{self.uri}/{table}")
            return spark.table(table).toDF(*aliases)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table}")


@contextmanager
def temporary_bucket_store(spark: SparkSession, prefix: str) -> Iterator[BucketStore]:
    """Yield a new ``BucketStore`` that is deleted on exit. Write out any derived results before leaving the block."""
    with temporary_defaults(
        spark, UNSORTED_WRITE_CONF | _BUCKET_JOIN_CONF
    ), BucketStore(spark, prefix) as store:
        yield store


def find_bucket_labels(spark: SparkSession, num_buckets: int) -> list[int]:
    """Return ``num_buckets`` distinct integers that Spark's hash distributes evenly across that many buckets."""
    candidates = spark.range(
        0, _TRIES_PER_BUCKET * num_buckets, numPartitions=1
    ).selectExpr("int(id) AS label")
    rank = F.row_number().over(
        Window.partitionBy(F.pmod(F.hash("label"), F.lit(num_buckets))).orderBy("label")
    )
    return [
        row.label
        for row in candidates.withColumn("turn", rank)
        .orderBy("turn", "label")
        .take(num_buckets)
    ]
