"""A directory of landing tables: raw records from many daily drops, stored unmodified in Parquet.

It contains ``landing_orders``, ``landing_customers`` and ``landing_products``, the trade desk's unparsed
``order_file_lines``, and candidate cleaning rules in ``rule_sets``, each as ``<name>.parquet``.
"""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.config import CleaningRules
from orderlake.functions.dates import (
    WEEK,
    BatchDates,
    normalize_batch_dates,
    date_range,
    batch_date_filter,
)
from orderlake.schemas import SOURCE_COLUMNS, SOURCE_TABLES, raw_schema
from orderlake.session import map_concurrently
from orderlake.sources.drops import with_lineage

# Arbitrary placeholder: results for an empty table do not depend on its first or last batch date.
_EMPTY_TABLE_BATCH_DATE = date(2000, 1, 1)


def collect_batch_dates(df: DataFrame) -> list[date]:
    """Return the distinct batch dates in ``df``, sorted."""
    return normalize_batch_dates(
        row.batch_date for row in df.select("batch_date").distinct().collect()
    )


class LandingTable:
    """A single landing table, usable in place of the Bronze table of the same name."""

    def __init__(self, spark: SparkSession, base_path: str, name: str) -> None:
        self.spark = spark
        self.path = f"{base_path}/landing_{name}.parquet"
        self.name = name

    @cached_property
    def rows(self) -> DataFrame:
        """The raw rows: ``row_seq``, ``batch_date`` and the source columns as delivered."""
        return self.spark.read.schema(raw_schema(self.name)).parquet(self.path)

    def dates(self, candidate_dates: Collection[date] | None = None) -> list[date]:
        """Return the batch dates that have rows, optionally restricted to ``candidate_dates``."""
        return [
            day
            for day in self._dates
            if candidate_dates is None or day in candidate_dates
        ]

    def read(self, dates: BatchDates | None = None) -> DataFrame:
        """Read the given dates (default: all), with the same lineage columns as Bronze."""
        df = (
            self.rows
            if dates is None
            else self.rows.filter(batch_date_filter(normalize_batch_dates(dates)))
        )
        return with_lineage(df, self.name)

    @cached_property
    def _dates(self) -> list[date]:
        return collect_batch_dates(self.rows)


class Landing:
    """All landing tables in one directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = str(path).rstrip("/")
        self.tables = {
            name: LandingTable(spark, self.folder, name) for name in SOURCE_TABLES
        }

    def raw(self, table: str) -> DataFrame:
        """Return the raw rows of ``orders``, ``customers`` or ``products``."""
        return self.tables[table].rows

    def raw_tables(self, *tables: str) -> dict[str, DataFrame]:
        """Return the raw rows of the given tables (default: all), keyed by table name."""
        return {table: self.raw(table) for table in tables or SOURCE_TABLES}

    def dates(self, *tables: str) -> list[date]:
        """Return the batch dates on which any of the given tables (default: all) has rows."""
        dates_per_table = map_concurrently(
            self.spark,
            lambda table: self.tables[table].dates(),
            tables or SOURCE_TABLES,
        )
        return sorted(set().union(*dates_per_table))

    def calendar(self, *tables: str) -> list[date]:
        """Return every date from the first to the last batch of the given tables (default: all)."""
        batch_dates = self.dates(*tables)
        return date_range(batch_dates[0], batch_dates[-1]) if batch_dates else []

    def first_day(self, table: str = "orders") -> date:
        """Return the table's earliest batch date."""
        return min(self.tables[table].dates(), default=_EMPTY_TABLE_BATCH_DATE)

    def last_day(self, table: str = "orders") -> date:
        """Return the table's latest batch date."""
        return max(self.tables[table].dates(), default=_EMPTY_TABLE_BATCH_DATE)

    def cut_day(self) -> date:
        """Return the cutoff date between historical orders and the latest week."""
        return self.last_day() - WEEK

    def order_file_lines(self) -> DataFrame:
        """Read the raw lines of the trade desk's order files."""
        schema = "line_seq long, batch_date date, file_name string, line_text string"
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/order_file_lines.parquet"
        )

    def rule_sets(self) -> dict[str, CleaningRules]:
        """Return the candidate cleaning rules by name. Column names that are not in the source schema are ignored."""
        rows = self.spark.read.parquet(f"{self.folder}/rule_sets.parquet").collect()
        return {
            row.rule_set: CleaningRules(
                drop_null_columns=_source_columns("orders", row.drop_null_columns),
                valid_status_values=tuple(
                    status for status in row.valid_status_values if status is not None
                ),
                min_quantity=row.min_quantity,
                customer_dedupe_on=_source_columns("customers", row.customer_dedupe_on),
                product_dedupe_on=_source_columns("products", row.product_dedupe_on),
            )
            for row in rows
        }


def _source_columns(table: str, column_names: list[str]) -> tuple[str, ...]:
    return tuple(name for name in SOURCE_COLUMNS[table] if name in column_names)
