"""Builders for raw test rows, valid unless a test overrides them. All names and addresses are fictional."""

import csv
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import SOURCE_COLUMNS, raw_schema
from orderlake.session import create_local_df

DAY_1 = date(2026, 3, 2)
DAY_2 = date(2026, 3, 3)
DAY_3 = date(2026, 3, 4)

_DEFAULT_ROWS = {
    "orders": ("O1", "C1", "P1", "2", "10.0", "2026-03-02 09:30:00", "COMPLETED"),
    "customers": ("C1", "Ana Lind", "ana@shop.example", "Oslo", "2025-01-01"),
    "products": ("P1", "Kettle", "Kitchen", "12.0"),
}


def make_raw_records(table: str, *changes: dict) -> list[tuple]:
    """Build one raw record per dict of overrides to the default row, in file order."""
    columns = raw_schema(table).names
    return [
        tuple(
            (
                dict(zip(columns, (row_seq, DAY_1, *_DEFAULT_ROWS[table]), strict=True))
                | overrides
            ).values()
        )
        for row_seq, overrides in enumerate(changes)
    ]


def make_raw_df(spark: SparkSession, table: str, *changes: dict) -> DataFrame:
    """Return the output of ``make_raw_records`` as a DataFrame."""
    return create_local_df(
        spark, make_raw_records(table, *changes), raw_schema(table).toDDL()
    )


def order_with_total(total: float, **changes: object) -> dict:
    """Return the overrides for an order with the given line total."""
    return {"quantity": "1", "unit_price": str(total)} | changes


def write_drop(root: Path, day: date, table: str, *changes: dict) -> Path:
    """Write one table's daily CSV file to the lake's drop zone."""
    path = root / "raw" / str(day) / f"{table}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [
        dict(zip(SOURCE_COLUMNS[table], _DEFAULT_ROWS[table], strict=True)) | overrides
        for overrides in changes
    ]
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, rows[0] if rows else SOURCE_COLUMNS[table], lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)
    return path


def write_daily_drops(root: Path, day: date, *orders: dict) -> None:
    """Write all three files for one day: the given orders, plus the default customer and product."""
    write_drop(root, day, "orders", *orders)
    write_drop(root, day, "customers", {})
    write_drop(root, day, "products", {})


def values(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect one column as a list, sorted by ``order_by`` (default: the column itself)."""
    return df.orderBy(order_by or column).toArrow()[column].to_pylist()
