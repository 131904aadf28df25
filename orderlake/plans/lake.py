"""Storage layout of the data lake's layers."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from orderlake.config import DEFAULT_SETTINGS, Settings
from orderlake.plans.gold import Gold
from orderlake.schemas import FACT_TABLE, ORDER_FEEDS, SILVER_TABLES, SOURCE_COLUMNS
from orderlake.sources.dated_table import DatePartitionedSource, DatePartitionedTable
from orderlake.sources.drops import DropZone
from orderlake.sources.table_set import CommittedTable, TableSet


class Lake:
    """A lake's settings and its ``raw``, ``bronze``, ``silver``, ``gold`` and ``quarantine`` directories under one root.

    Silver is built from ``silver_inputs``, which default to the lake's own Bronze tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULT_SETTINGS,
        silver_inputs: Mapping[str, DatePartitionedSource] | None = None,
    ) -> None:
        extra_table_columns = {
            table.name: tuple(table.columns) for table in settings.extra_tables
        }
        self.spark = spark
        self.root = str(root)
        self.settings = settings
        self.drops = DropZone(
            spark, f"{root}/raw", SOURCE_COLUMNS | extra_table_columns
        )
        self.bronze = {
            name: DatePartitionedTable(spark, f"{root}/bronze/{name}")
            for name in dict.fromkeys(
                [*SOURCE_COLUMNS, *ORDER_FEEDS.values(), *settings.landed_tables]
            )
        }
        self.silver_inputs = self.bronze | dict(silver_inputs or {})
        self.silver = TableSet(
            spark, f"{root}/silver", [*SILVER_TABLES, *extra_table_columns]
        )
        self.gold = Gold(spark, f"{root}/gold", settings.export_path)
        self.quarantine = DatePartitionedTable(spark, f"{root}/quarantine/orders")

    @property
    def facts(self) -> CommittedTable:
        """The Silver order fact table, containing rows from all feeds."""
        return self.silver[FACT_TABLE]
