"""Parquet tables partitioned by batch date: ``<table>/batch_date=<yyyy-MM-dd>/``."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date
from itertools import chain
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.dates import (
    BatchDates,
    batch_date,
    normalize_batch_dates,
    build_date_glob,
    batch_date_filter,
)
from orderlake.functions.text import quote_identifier
from orderlake.session import PARQUET_CODEC, map_concurrently, create_local_df
from orderlake.sources.files import Folder

# Lets a write task keep one file open per date partition instead of sorting its whole input split first.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class DatePartitionedSource(Protocol):
    """A table that can be read by batch date."""

    def dates(self, candidate_dates: Collection[date] | None = None) -> list[date]:
        """Return the table's sorted batch dates, optionally restricted to ``candidate_dates``."""

    def read(self, dates: BatchDates | None = None) -> DataFrame:
        """Read the given batch dates, or all dates by default."""


class StoredBatchReader(ABC):
    """Base reader for Parquet tables that store each batch date in separate directories."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def dates(self, candidate_dates: Collection[date] | None = None) -> list[date]:
        """Return the stored batch dates in order, optionally restricted to ``candidate_dates``."""
        return sorted(self._locations(candidate_dates))

    def read(self, dates: BatchDates | None = None) -> DataFrame:
        """Read the given dates (default: all), merging schemas by name. Raises if any is missing or none is found."""
        requested_dates = None if dates is None else normalize_batch_dates(dates)
        locations = self._locations(requested_dates)
        if missing_dates := [
            str(day) for day in requested_dates or () if day not in locations
        ]:
            raise FileNotFoundError(
                f"{self.folder.path} has no batch {', '.join(missing_dates)}"
            )
        if not locations:
            raise FileNotFoundError(f"{self.folder.path} has no batch to read")
        return self._load(locations, self._known_schema())

    def read_as(
        self, schema: StructType | str, candidate_dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read the given dates (default: all) with ``schema``. Missing dates are skipped; missing columns are null."""
        return self._load(
            self._locations(candidate_dates),
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        )

    def row_counts(self, dates: BatchDates) -> dict[date, int]:
        """Return the row count for each date, taken from Parquet metadata."""
        counts = dict.fromkeys(normalize_batch_dates(dates), 0)
        if counts:
            counts.update(
                self.read_as("batch_date date", counts)
                .groupBy("batch_date")
                .count()
                .collect()
            )
        return counts

    @abstractmethod
    def _locations(
        self, candidate_dates: Collection[date] | None
    ) -> dict[date, list[str]]:
        """Return the partition directories of each stored date."""

    @abstractmethod
    def _known_schema(self) -> StructType | None:
        """Return the merged schema of all dates, if it is known without reading the files."""

    def _load(
        self, locations: dict[date, list[str]], schema: StructType | None
    ) -> DataFrame:
        paths = list(chain.from_iterable(locations.values()))
        reader = self.spark.read.option("basePath", self.folder.path)
        if schema is None:
            return reader.parquet(*paths, mergeSchema=True).withColumn(
                "batch_date", F.col("batch_date").cast("date")
            )
        if not paths:
            return create_local_df(self.spark, [], schema.toDDL())
        return (
            reader.schema(schema)
            .parquet(*paths)
            .select(*map(quote_identifier, schema.names))
        )


class DatePartitionedTable(StoredBatchReader):
    """A Parquet table in which each batch date partition can be overwritten independently.

    A date written with no rows contains an empty Parquet file. This distinguishes it from a date that was never
    written, and from a partition directory with no data file, which is ignored.
    """

    def append(self, df: DataFrame) -> None:
        """Append rows to their batch date partitions."""
        writer = (
            df.hint("rebalance", "batch_date")
            .write.mode("append")
            .partitionBy("batch_date")
        )
        writer.parquet(self.folder.path, compression=PARQUET_CODEC)

    def overwrite(self, df: DataFrame) -> list[date]:
        """Overwrite the partitions present in ``df`` and return their dates."""
        observation = Observation()
        (
            df.observe(
                observation,
                F.collect_set("batch_date").cast("array<string>").alias("dates"),
            )
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", compression=PARQUET_CODEC)
            .partitionBy("batch_date")
            .parquet(self.folder.path)
        )
        return normalize_batch_dates(observation.get["dates"])

    def replace(self, df: DataFrame, dates: BatchDates, rebalance: bool = True) -> None:
        """Overwrite exactly the partitions in ``dates`` with their rows from ``df``, emptying those that have none.

        Multi-date writes are rebalanced, so a small partition gets one file and a large one is spread over many tasks.
        Disable ``rebalance`` when ``df`` is already partitioned by date.
        """
        target_dates = normalize_batch_dates(dates)
        if not target_dates:
            return
        df = df.filter(batch_date_filter(target_dates))
        written_dates = self.overwrite(
            df.hint("rebalance", "batch_date")
            if rebalance and len(target_dates) > 1
            else df
        )
        empty_df = df.drop("batch_date").limit(0)
        map_concurrently(
            self.spark,
            lambda day: empty_df.write.mode("overwrite").parquet(
                self.folder / f"batch_date={day}"
            ),
            set(target_dates) - set(written_dates),
        )

    def _locations(
        self, candidate_dates: Collection[date] | None
    ) -> dict[date, list[str]]:
        partition_dirs = {
            name.partition("/")[0]
            for name in self.folder.find(
                f"batch_date={build_date_glob(candidate_dates)}/*.parquet"
            )
        }
        return {
            batch_date(name.partition("=")[2]): [self.folder / name]
            for name in sorted(partition_dirs)
        }

    def _known_schema(self) -> None:
        return None
