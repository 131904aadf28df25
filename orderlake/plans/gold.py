"""The Gold layer: marts rebuilt from the full Silver history and published atomically."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.config import MART_NAMES
from orderlake.operators.slices import split_duplicate_candidates
from orderlake.plans.marts import MARTS
from orderlake.plans.star import is_sale
from orderlake.session import map_concurrently
from orderlake.sources.csv_files import export_csv, export_parquet
from orderlake.sources.files import Folder
from orderlake.sources.releases import Release

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MartRefresh:
    """The row count and timestamp of a mart refresh."""

    mart: str
    rows: int
    refreshed_at: datetime


class Gold:
    """The published marts. Readers see all marts from the last completed refresh, never a partial one.

    For tools that need a fixed path, each refresh also replaces ``<export_path>/<mart>/parquet`` and ``csv``. Those
    directories are overwritten in place, so they are complete only when they contain a ``_SUCCESS`` file.
    """

    def __init__(
        self, spark: SparkSession, path: str, export_path: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.export_path = export_path

    def refresh(
        self, facts_df: DataFrame, mart_names: Sequence[str] = MART_NAMES
    ) -> list[MartRefresh]:
        """Fully rebuild the given marts from all fact rows, writing each as Parquet and as sorted CSV."""
        return self._release(_build_marts(facts_df, mart_names))

    def republish(self, mart_names: Sequence[str]) -> list[MartRefresh]:
        """Republish the given marts unchanged, overwriting the version that precedes the current one."""
        return self._release(
            {name: MARTS[name].present(self.read(name)) for name in mart_names}
        )

    def _release(self, mart_dfs: Mapping[str, DataFrame]) -> list[MartRefresh]:
        current_release = Release.latest(self.folder)
        mart_names = list(mart_dfs)

        def write_mart(name: str) -> MartRefresh:
            slot_path = self.folder / f"{name}/{current_release.spare_slot(name)}"
            df, observation = mart_dfs[name], Observation()
            df.observe(observation, F.count("*").alias("rows")).write.mode(
                "overwrite"
            ).parquet(f"{slot_path}/parquet")
            stored_df = self.spark.read.schema(df.schema).parquet(
                f"{slot_path}/parquet"
            )
            export_csv(MARTS[name].present(stored_df), f"{slot_path}/csv")
            return MartRefresh(name, observation.get["rows"], datetime.now(UTC))

        refreshes = map_concurrently(self.spark, write_mart, mart_names)
        current_release.followed_by(mart_names).publish(self.folder)
        self.register_views()
        if self.export_path:
            map_concurrently(self.spark, self._export, mart_names)
        for refresh in refreshes:
            log.info(
                "gold %s: %d rows at %s",
                refresh.mart,
                refresh.rows,
                refresh.refreshed_at.isoformat(),
            )
        return refreshes

    def marts(self) -> list[str]:
        """Return the names of the published marts."""
        return list(Release.latest(self.folder).slots)

    def location(self, mart: str, file_format: str = "parquet") -> str:
        """Return the directory containing a mart's current ``parquet`` or ``csv`` files."""
        slot = Release.latest(self.folder).slots.get(mart)
        if slot is None:
            raise FileNotFoundError(
                f"{mart} has not been published in {self.folder.path}"
            )
        return self.folder / f"{mart}/{slot}/{file_format}"

    def read(self, mart: str) -> DataFrame:
        """Read a published mart."""
        return self.spark.read.parquet(self.location(mart))

    def register_views(self) -> None:
        """Register each published mart as a temporary view with the same name."""
        map_concurrently(
            self.spark,
            lambda mart: self.read(mart).createOrReplaceTempView(mart),
            self.marts(),
        )

    def _export(self, mart: str) -> None:
        df = MARTS[mart].present(self.read(mart))
        export_parquet(df, f"{self.export_path}/{mart}/parquet")
        export_csv(df, f"{self.export_path}/{mart}/csv")


def _build_marts(
    facts_df: DataFrame, mart_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the given marts.

    Marts that count distinct orders share one duplicate detection pass and shuffle only the duplicate candidates.
    """
    sales_df = facts_df.filter(is_sale())
    distinct_count_marts = {name for name in mart_names if MARTS[name].order_counts()}
    split_dfs = (
        split_duplicate_candidates(sales_df, "order_id", facts_df.count())
        if distinct_count_marts
        else ()
    )
    return {
        name: (
            MARTS[name].build_from_split(*split_dfs)
            if name in distinct_count_marts
            else MARTS[name].build(sales_df)
        )
        for name in mart_names
    }
