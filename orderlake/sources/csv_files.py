"""Exports for other tools: Parquet, and spreadsheet-compatible UTF-8 CSV with a header that round-trips losslessly."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.session import materialize
from orderlake.sources.file_order import with_file_order, with_record_numbers
from orderlake.sources.files import Folder

# Embedded quotes are doubled, backslashes and NUL are literal, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV, overwriting any previous export. If it is sorted, file name order preserves the sort.

    Raises ``FileExistsError`` if the directory contains anything else. ``single_file`` sends every row through one
    task, so use it only for results that will be opened by hand.
    """
    _check_safe_to_overwrite(Folder(df.sparkSession, path), "csv")
    (df.coalesce(1) if single_file else df).write.mode("overwrite").options(
        **CSV_DIALECT
    ).csv(path)


def export_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, overwriting any previous export. Raises if the directory contains anything else."""
    _check_safe_to_overwrite(Folder(df.sparkSession, path), "parquet")
    df.write.mode("overwrite").parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, preserving the distinction between empty strings and nulls."""
    # Spark reads a quoted empty field as null unless nullValue is set to something else.
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, nullValue=uuid.uuid4().hex, mode="FAILFAST")
        .csv(path)
    )


def read_csv_with_positions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a CSV export and add each record's 1-based ``position`` in it."""
    numbered_df = with_record_numbers(
        materialize(with_file_order(read_csv(spark, path, schema))), [], "position"
    )
    return numbered_df.select("position", *schema.names)


def _check_safe_to_overwrite(folder: Folder, extension: str) -> None:
    for name in folder.entries():
        if not re.fullmatch(rf"_SUCCESS|_temporary|part-.*\.{extension}", name):
            raise FileExistsError(
                f"{folder.path} is not an earlier export: it holds {name}"
            )
