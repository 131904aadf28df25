"""Streaming jobs that load the Bronze and Silver layers."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlake.config import DEFAULT_RULES, CleaningRules
from orderlake.functions.dates import batch_date_filter
from orderlake.operators.dedupe import deduplicate_for_write
from orderlake.plans.cleaning import (
    ORDER_KEY,
    clean_dimension_for_write,
    slice_valid_orders,
    parse_orders,
    filter_valid_orders,
)
from orderlake.plans.star import select_fact_attributes, build_sliced_facts
from orderlake.quality.audits import with_rejection_reason
from orderlake.schemas import fact_schema, raw_schema
from orderlake.session import PARQUET_CODEC, map_concurrently, run_concurrently
from orderlake.sources.buckets import temporary_bucket_store
from orderlake.sources.dated_table import DatePartitionedTable
from orderlake.sources.files import Folder, OwnFolder
from orderlake.sources.layered_table import LayeredTable
from orderlake.streaming.feeds import Feed, checkpointed_writer
from orderlake.streaming.logs import IncrementLog


def bronze_writer(feed: Feed, path: str) -> DataStreamWriter:
    """Return a writer that appends raw rows to Parquet by batch date, adding the source file and ingestion time."""
    bronze_df = feed.stream().withColumns(
        {
            "source_file": F.col("_metadata.file_name"),
            "ingested_at": F.current_timestamp(),
        }
    )
    writer = checkpointed_writer(bronze_df, Folder(feed.spark, path))
    return (
        writer.format("parquet")
        .partitionBy("batch_date")
        .options(path=path, compression=PARQUET_CODEC)
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Emit the first row per key exactly once. Requires input in ``row_seq`` order and the update output mode.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch. Instead, the state store holds each key's
    first row and the timestamps of the first and last micro-batch containing the key. The row is emitted only when the
    two timestamps are equal.
    """
    grouped = df.withColumn("_arrived", F.current_timestamp()).groupBy(*keys)
    first_row = F.min_by(F.struct(*df.columns), "row_seq").alias("_first")
    return (
        grouped.agg(first_row, F.expr("min(_arrived) = max(_arrived) AS _is_new"))
        .filter("_is_new")
        .select("_first.*")
    )


class CleanSnapshotCache:
    """A cache of customer or product snapshots. Each date is cleaned and persisted when orders first need it.

    A stream-static join would re-read and deduplicate the full history in every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        raw_dfs: Mapping[str, DataFrame],
        rules: CleaningRules,
    ) -> None:
        self.raw, self.rules = raw_dfs, rules
        self.stored = {
            name: DatePartitionedTable(spark, f"{path}/{name}") for name in raw_dfs
        }
        self._scratch = f"{path}/_scratch"

    @contextmanager
    def facts(self, raw_orders_df: DataFrame) -> Iterator[DataFrame]:
        """Yield cleaned orders enriched with the dimension attributes for their batch dates.

        Write the result, partitioned by date, before the context exits.
        """
        spark = raw_orders_df.sparkSession
        with temporary_bucket_store(spark, self._scratch) as bucket_store:
            sliced_orders = slice_valid_orders(raw_orders_df, self.rules, bucket_store)
            snapshot_dfs = map_concurrently(
                spark, partial(self._snapshots, sliced_orders.layout.dates), self.stored
            )
            yield build_sliced_facts(
                sliced_orders, dict(zip(self.stored, snapshot_dfs, strict=True))
            )

    def _snapshots(self, dates: Sequence[date], name: str) -> DataFrame:
        raw_df, cache = self.raw[name], self.stored[name]
        if missing_dates := set(dates) - set(cache.dates(dates)):
            cache.overwrite(
                select_fact_attributes(
                    clean_dimension_for_write(
                        raw_df.filter(batch_date_filter(missing_dates)),
                        name,
                        self.rules,
                    ),
                    name,
                )
            )
        return cache.read_as(select_fact_attributes(raw_df, name).schema, dates)


class FactLog:
    """An append-only Silver fact log that Gold streams can consume. Each date's rows must arrive in file order.

    The first valid record for an order is final, so facts are never updated. ``snapshots`` holds the raw customer or
    product tables used to enrich the facts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        snapshots: Mapping[str, DataFrame] | None = None,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        self.snapshots = CleanSnapshotCache(
            spark, f"{path}/snapshots", snapshots or {}, rules
        )
        self.rules = rules
        self.log = IncrementLog(
            spark,
            f"{path}/facts",
            fact_schema(snapshots or ()),
            rebalance=not snapshots,
        )
        self._scratch = f"{path}/_scratch/orders"

    def writer(self, feed: Feed) -> DataStreamWriter:
        """Return a writer that appends to the log from a feed of raw orders."""
        deduped_df = deduplicate_stream(
            filter_valid_orders(feed.stream(), self.rules), ORDER_KEY
        )
        return (
            checkpointed_writer(deduped_df, self.log.folder)
            .outputMode("update")
            .foreachBatch(self._add)
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.snapshots.stored:
            with self._stored(batch_df) as orders_df, self.snapshots.facts(
                orders_df
            ) as facts_df:
                self.log.append(facts_df, batch_id)
        else:
            self.log.consume(parse_orders(batch_df, self.rules), batch_id)

    @contextmanager
    def _stored(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a compressed temporary copy, deleted on exit. A checkpoint would be uncompressed and left behind."""
        with OwnFolder(df.sparkSession, self._scratch) as temp_folder:
            df.write.parquet(temp_folder.path, compression=PARQUET_CODEC)
            yield df.sparkSession.read.schema(df.schema).parquet(temp_folder.path)


class StreamedFacts:
    """A Silver fact table for out-of-order feeds. An order's earliest record is kept even if it arrives last."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        snapshots: Mapping[str, DataFrame],
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        self.snapshots = CleanSnapshotCache(
            spark, f"{path}/snapshots", snapshots, rules
        )
        self.rules = rules
        self.folder = Folder(spark, path)
        keep_earliest = partial(deduplicate_for_write, keys=ORDER_KEY)
        self.table = LayeredTable(
            spark, f"{path}/fact_orders", keep_earliest, ["batch_date"]
        )
        self.quarantine = IncrementLog(
            spark,
            f"{path}/quarantine",
            f"{raw_schema('orders').toDDL()}, reason string",
        )

    def writer(self, feed: Feed) -> DataStreamWriter:
        """Return a writer that loads the fact and quarantine tables from a feed of raw orders."""
        self.table.create(
            StructType.fromDDL(f"row_seq long, {fact_schema(self.snapshots.stored)}")
        )
        return checkpointed_writer(feed.stream(), self.folder).foreachBatch(self._add)

    def read(self) -> DataFrame:
        """Read the fact table."""
        return self.table.read().drop("row_seq")

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's deduplicated orders and quarantine its rejected rows. Idempotent on retry."""
        rejected_df = with_rejection_reason(batch_df, self.rules).dropna(
            subset=["reason"]
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.quarantine.append(rejected_df, batch_id),
            lambda: self._upsert(batch_df),
        )

    def _upsert(self, batch_df: DataFrame) -> None:
        with self.snapshots.facts(batch_df) as facts_df:
            self.table.upsert(facts_df, rebalance=False)
