"""Date-partitioned Parquet tables with atomic multi-table commits.

A load writes each table once, to ``<table>/_load=<id>/batch_date=<date>/``, where it can be validated before readers
see it. A single release manifest then maps each table, feed and date to the load that holds its data. If a job fails at
any point, readers see either the complete old version of a date or the complete new one.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.functions.dates import batch_date
from orderlake.session import PARQUET_CODEC
from orderlake.sources.dated_table import StoredBatchReader
from orderlake.sources.files import Folder, OwnFolder
from orderlake.sources.releases import Release

# Partition columns that identify one stored version of a batch.
BATCH_VERSION = ["_load", "batch_date"]


class CommittedTable(StoredBatchReader):
    """One table of a ``TableSet`` as of the latest release, optionally filtered to a single feed."""

    def __init__(
        self, spark: SparkSession, root: Folder, name: str, feed: str | None = None
    ) -> None:
        super().__init__(spark, root / name)
        self._root = root
        self._name = name
        self._feed = feed

    def of_feed(self, feed: str) -> "CommittedTable":
        """Return a view of the table filtered to one feed."""
        return CommittedTable(self.spark, self._root, self._name, feed)

    def _locations(self, dates: Collection[date] | None) -> dict[date, list[str]]:
        paths_by_date = {}
        for slot_key, load_dir in Release.latest(self._root).slots.items():
            name, feed, day = slot_key.split("/")
            if (
                name == self._name
                and self._feed in (None, feed)
                and (dates is None or batch_date(day) in dates)
            ):
                paths = paths_by_date.setdefault(batch_date(day), [])
                paths += (
                    [self.folder / f"{load_dir}/batch_date={day}"] if load_dir else []
                )
        return paths_by_date

    def _known_schema(self) -> StructType:
        return StructType.fromJson(Release.latest(self._root).notes[self._name])


class Load:
    """The staged, uncommitted tables that one job has written for one feed."""

    def __init__(self, root: Folder, feed: str) -> None:
        self._root, self._feed = root, feed
        self._written: dict[str, OwnFolder] = {}
        self._schemas: dict[str, StructType] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a table's rows, partitioned by batch date, and read them back. The write adds no shuffle."""
        folder = self._written[name] = OwnFolder(
            df.sparkSession, self._root / f"{name}/_load=id"
        )
        self._schemas[name] = df.schema
        df.write.partitionBy("batch_date").parquet(
            folder.path, compression=PARQUET_CODEC
        )
        return df.sparkSession.read.schema(df.schema).parquet(folder.path)

    def commit(self, table_names: Collection[str], dates: Collection[date]) -> None:
        """Atomically replace the feed's rows for ``dates`` in the given tables, discarding other staged dates."""
        current = Release.latest(self._root)
        slots = {}
        schemas = {}
        dates_by_partition = {f"batch_date={day}": day for day in dates}
        for name in table_names:
            folder = self._written[name]
            staged_partitions = set(folder.find("batch_date=*"))
            for rejected_partition in staged_partitions - dates_by_partition.keys():
                folder.discard(rejected_partition)
            for partition, day in dates_by_partition.items():
                slots[f"{name}/{self._feed}/{day}"] = (
                    folder.name if partition in staged_partitions else ""
                )
            existing_fields = (
                StructType.fromJson(current.notes[name]).fields
                if name in current.notes
                else []
            )
            merged_fields = {
                field.name.lower(): field
                for field in [*existing_fields, *self._schemas[name]]
            }
            schemas[name] = StructType(list(merged_fields.values())).jsonValue()
        # Exclude these files from cleanup: they may become visible to readers even if publishing raises an error.
        self._written = {
            name: folder
            for name, folder in self._written.items()
            if name not in table_names
        }
        replace(
            current.followed_by((), **schemas), slots=current.slots | slots
        ).publish(self._root)

    def discard(self) -> None:
        """Delete this load's uncommitted files."""
        for folder in self._written.values():
            folder.discard()


class TableSet(Mapping[str, CommittedTable]):
    """The tables under one root folder, keyed by name. Only one writer may run at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_names: Iterable[str],
        load_type: type[Load] = Load,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._tables = {
            name: CommittedTable(spark, self.folder, name) for name in table_names
        }
        self._load_type = load_type

    def __getitem__(self, name: str) -> CommittedTable:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    @contextmanager
    def load(self, feed: str) -> Iterator[Load]:
        """Yield a new load and delete its uncommitted files on exit."""
        load = self._load_type(self.folder, feed)
        try:
            yield load
        finally:
            load.discard()

    def previous(self, name: str) -> DataFrame | None:
        """Read a table's superseded and uncommitted batches with their ``_load``, or return None if there are none."""
        folder = self[name].folder
        slots = Release.latest(self.folder).slots
        active = {
            f"{load_dir}/batch_date={slot_key.rpartition('/')[2]}"
            for slot_key, load_dir in slots.items()
        }
        stale = [
            folder / batch
            for batch in folder.find("_load=id*/batch_date=*")
            if batch not in active
        ]
        return (
            self.spark.read.option("basePath", folder.path).parquet(
                *stale, mergeSchema=True
            )
            if stale
            else None
        )

    def amend_previous(self, name: str, corrected_df: DataFrame) -> None:
        """Overwrite whole batches from ``previous`` with ``corrected_df``, leaving all other batches unchanged.

        Readers that started before the latest commit must have finished.
        """
        writer = corrected_df.write.partitionBy(BATCH_VERSION).option(
            "compression", PARQUET_CODEC
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self[name].folder.path
        )
