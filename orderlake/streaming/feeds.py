"""Streaming file sources for raw data, replay of stored tables, and helpers for running streaming queries."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.schemas import raw_schema, string_schema
from orderlake.session import PARQUET_CODEC, set_defaults, temporary_defaults
from orderlake.sources.csv_files import CSV_DIALECT
from orderlake.sources.dated_table import UNSORTED_WRITE_CONF
from orderlake.sources.files import Folder

# A cluster may have few or no executors when a query first starts.
MIN_CLUSTER_STATE_PARTITIONS = 48
# Limit file size because each CSV file is read by a single task.
MAX_ROWS_PER_FILE = 500_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise each partition of each stateful operator preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Feed:
    """A streaming file source for one raw table, stored as ``parquet`` files or ``csv`` files with a header."""

    def __init__(
        self, spark: SparkSession, path: str, table: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = raw_schema(table)
        self.file_format = file_format
        self._options = CSV_DIALECT if file_format == "csv" else {}

    def stream(self) -> DataFrame:
        """Read the feed as a stream. CSV is read as strings, and only ``row_seq`` and ``batch_date`` are cast."""
        self.folder.create()
        read_schema = (
            string_schema(self.schema.names)
            if self.file_format == "csv"
            else self.schema
        )
        reader = self.spark.readStream.options(
            **self._options, enforceSchema=False, recursiveFileLookup=True
        )
        # By default Spark ignores files more than a week older than the newest one, even if they have just arrived.
        df = reader.load(
            self.folder.path, self.file_format, read_schema, maxFileAge="36500d"
        )
        return df.withColumns(
            {
                field.name: F.col(field.name).cast(field.dataType)
                for field in self.schema[:2]
            }
        )

    def deliver(self, df: DataFrame) -> None:
        """Append raw rows to the feed as new files."""
        writer = df.select(*self.schema.names).write.options(**self._options)
        writer.save(self.folder.path, self.file_format, mode="append")

    def replay(
        self, raw_df: DataFrame, increments: int = 3, newest_first: bool = False
    ) -> Iterator[int]:
        """Replay stored raw rows into the feed, adding one increment per iteration.

        Increments follow the original arrival order, with each boundary in the middle of a batch date. Their files
        are written without a shuffle. CSV is left uncompressed, as a source system would deliver it.
        """
        midpoints = sorted(
            raw_df.groupBy("batch_date")
            .agg(F.expr("min(row_seq) div 2 + max(row_seq) div 2"))
            .collect()
        )
        bounds = [
            midpoints[len(midpoints) * i // increments]
            for i in range(1, increments)
            if midpoints
        ]
        after_bound = [
            F.expr(f"int((batch_date, row_seq) > (DATE '{day}', {row_seq}L))")
            for day, row_seq in bounds
        ]
        staging_dir = self.folder.staging_name()
        numbered_df = raw_df.select(
            *self.schema.names, sum(after_bound, F.lit(0)).alias("increment")
        )
        codec = "none" if self.file_format == "csv" else PARQUET_CODEC
        writer = numbered_df.write.options(
            **self._options, compression=codec, maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        with temporary_defaults(self.spark, UNSORTED_WRITE_CONF):
            writer.save(
                self.folder / staging_dir, self.file_format, partitionBy="increment"
            )
        for increment in sorted(range(increments), reverse=newest_first):
            if self.folder.holds(
                increment_dir := f"{staging_dir}/increment={increment}"
            ):
                self.folder.move(increment_dir, uuid.uuid4().hex)
            yield increment


def checkpointed_writer(df: DataFrame, output_folder: Folder) -> DataStreamWriter:
    """Return a writer that checkpoints in its output folder, so data and checkpoint are moved and restored together."""
    return df.writeStream.option("checkpointLocation", output_folder / "_checkpoint")


def start(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query, using RocksDB instead of the on-heap state store unless the session overrides it.

    ``state_partitions`` is fixed permanently by a checkpoint's first run, so choose it for the eventual state size.
    It defaults to ``spark.sql.shuffle.partitions`` if that is set. Otherwise there is one partition per core, with a
    minimum of ``MIN_CLUSTER_STATE_PARTITIONS`` on a cluster.
    """
    sc = spark.sparkContext
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    min_partitions = (
        1 if sc.master.startswith("local") else MIN_CLUSTER_STATE_PARTITIONS
    )
    partition_conf = {
        _SHUFFLE_PARTITIONS_KEY: str(max(min_partitions, sc.defaultParallelism))
    }
    applied_keys = set_defaults(
        spark, _ROCKSDB_CONF | UNSORTED_WRITE_CONF | partition_conf
    )
    try:
        if state_partitions:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, state_partitions)
        return writer.start()
    finally:
        if original_partitions:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
        for key in applied_keys:
            spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, *writers: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Run the queries concurrently from their checkpoints and stop once all available input is processed."""
    queries = []
    try:
        # File sinks read this session's config, not the copy that a query takes when it starts.
        with temporary_defaults(spark, UNSORTED_WRITE_CONF):
            for writer in writers:
                queries.append(
                    start(spark, writer.trigger(availableNow=True), state_partitions)
                )
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
