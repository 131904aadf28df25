"""Blue-green publishing on plain files, for data that must stay readable while it is rewritten.

Every partition of a dataset has two slots. A writer writes to the inactive slots, then publishes a small release
manifest that records the active slot of each partition. A write that fails before publishing is invisible to readers,
and storage never exceeds two copies. Only one writer may run at a time, and a reader must finish before the second
write that follows the start of its read.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.session import materialize
from orderlake.sources.files import Folder

# Directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Release:
    """A version manifest: each partition's active slot, plus metadata (``notes``) committed atomically with it."""

    number: int = 0
    slots: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, folder: Folder) -> Self:
        """Return the dataset's current release, or release 0 if nothing has been published.

        Release numbers are contiguous, so an exponential search finds the latest without listing every manifest.
        """
        upper_bound = 1
        while folder.holds(_release_path(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        number = upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not folder.holds(_release_path(n))
        )
        return (
            cls(**json.loads(folder.first_line(_release_path(number))))
            if number
            else cls()
        )

    def spare_slot(self, partition: str) -> str:
        """Return the partition's inactive slot, which is safe to overwrite."""
        return "green" if self.slots.get(partition) == "blue" else "blue"

    def followed_by(
        self, written: Collection[str], dropped: Collection[str] = (), **notes: Any
    ) -> Self:
        """Return the next release, switching the ``written`` partitions to their newly filled inactive slots."""
        retained_slots = {
            partition: slot
            for partition, slot in self.slots.items()
            if partition not in dropped
        }
        swapped_slots = {partition: self.spare_slot(partition) for partition in written}
        return type(self)(
            self.number + 1, retained_slots | swapped_slots, self.notes | notes
        )

    def publish(self, folder: Folder) -> None:
        """Make this the current release. Fails if another writer has already published the same number."""
        folder.write_line(_release_path(self.number), json.dumps(asdict(self)))


def _release_path(number: int) -> str:
    return f"_releases/{number:012d}.json"


class ReleasedTable:
    """A partitioned Parquet table in which any set of partitions can be replaced atomically.

    The partition column must hold dates or integers.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by

    def latest(self) -> Release:
        """Return the current release."""
        return Release.latest(self.folder)

    def create(self, schema: StructType) -> None:
        """Publish an empty table if it does not already exist."""
        if not (current := self.latest()).number:
            self.publish(current.followed_by((), schema=schema.jsonValue()))

    def read(
        self, partitions: Collection[str] | None = None, release: Release | None = None
    ) -> DataFrame:
        """Read the current release or a staged ``release``, optionally limited to the given partitions."""
        release = release or self.latest()
        if not release.number:
            raise FileNotFoundError(f"{self.folder.path} has not been published")
        schema = StructType.fromJson(release.notes["schema"])
        partition_paths = [
            self.folder / f"slot={slot}/{self.partition_by}={partition}"
            for partition, slot in release.slots.items()
            if partitions is None or partition in partitions
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*partition_paths).select(*schema.names)

    def stage(
        self, rows: DataFrame, replacing: Collection[str], **notes: Any
    ) -> Release:
        """Stage ``rows`` to replace the ``replacing`` partitions. Readers see no change until ``publish``."""
        current = self.latest()
        blue_partitions = [
            partition for partition, slot in current.slots.items() if slot == "blue"
        ]
        observation = Observation()
        (
            rows.withColumn(
                "slot",
                F.when(self._part().isin(blue_partitions), "green").otherwise("blue"),
            )
            .observe(observation, F.collect_set(self._part()).alias("parts"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot", self.partition_by)
            .parquet(self.folder.path)
        )
        return current.followed_by(
            observation.get["parts"], replacing, schema=rows.schema.jsonValue(), **notes
        )

    def publish(self, release: Release) -> None:
        """Make a staged release visible to readers."""
        release.publish(self.folder)

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Replace the partitions present in ``source_df`` with ``merge_fn(their existing rows, source_df)``."""
        source_df = materialize(source_df)
        partitions = {
            row[0] for row in source_df.select(self._part()).distinct().collect()
        }
        merged_df = merge_fn(
            self.read(partitions) if self.latest().number else source_df.limit(0),
            source_df,
        )
        self.publish(
            self.stage(
                merged_df.hint("rebalance", self.partition_by), partitions, **notes
            )
        )

    def _part(self) -> Column:
        return F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
