"""Read and write the trade desk's order files, whose schema drifts from file to file.

Files are located at ``<folder>/<yyyy-MM-dd>/<file name>``, or as part files under
``<folder>/batch_date=<yyyy-MM-dd>/file_name=<URL-encoded name>/``. Records never span lines, so the files are
scanned as splittable text in one job regardless of schema, and each line is joined to its own file's header.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import cached_property
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.csv_fields import parse_csv_fields
from orderlake.functions.dates import batch_date_filter
from orderlake.functions.text import strip
from orderlake.operators.joins import broadcast_if_small
from orderlake.schemas import ORDER_COLUMNS
from orderlake.session import map_concurrently, materialize, stage
from orderlake.sources.dated_table import DatePartitionedTable
from orderlake.sources.file_order import with_file_order, with_record_numbers
from orderlake.sources.landing import collect_batch_dates
from orderlake.sources.releases import NULL_PARTITION

FILE_KEY = ["batch_date", "file_name"]
RECORD_KEY = [*FILE_KEY, "record_no"]
_READABLE_PREDICATE = "shape IN ('ok', 'short')"


class MalformedFileError(ValueError):
    """Raised when order files contain records that cannot be parsed against their header."""

    def __init__(self, dates: Sequence[date]) -> None:
        super().__init__(
            f"long or broken records in the files of {', '.join(map(str, dates))}"
        )
        self.dates = list(dates)


class OrderFiles:
    """The order files in one landing directory. By default, lines may end in LF, CR or CRLF."""

    def __init__(
        self, spark: SparkSession, path: str, line_end: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(path)
        self.line_end = line_end

    def read(
        self,
        strict: bool = False,
        columns: Sequence[str] = ORDER_COLUMNS,
        absent_as: str | None = None,
    ) -> DataFrame:
        """Return one row per record, with its parse status in ``shape``: ok, short, long or broken.

        Short records are padded with nulls. Long and broken records are kept raw in ``corrupt_record``; a
        ``strict`` read raises ``MalformedFileError`` with their dates instead. If ``absent_as`` is set, a column of
        that name lists the order columns missing from the record's file.
        """
        is_readable = F.expr(_READABLE_PREDICATE)
        if strict and (
            malformed_dates := collect_batch_dates(self._records.filter(~is_readable))
        ):
            raise MalformedFileError(malformed_dates)
        missing_columns = F.array_join(
            F.array_except(F.lit(list(ORDER_COLUMNS)), "header"), ","
        )
        return self._records.select(
            *RECORD_KEY,
            "shape",
            *[F.when(is_readable, _get_field(name)).alias(name) for name in columns],
            F.when(~is_readable, F.col("line_text")).alias("corrupt_record"),
            *([missing_columns.alias(absent_as)] if absent_as else []),
        )

    def store(self, history_table: DatePartitionedTable) -> None:
        """Write each date's readable records with only the columns found in that date's headers."""
        header_names_df = self._headers.select(
            "batch_date", F.explode("header").alias("name")
        ).filter("name <> ''")
        dates_by_schema = defaultdict(list)
        for day, column_names in (
            header_names_df.groupBy("batch_date")
            .agg(F.sort_array(F.collect_set("name")))
            .collect()
        ):
            dates_by_schema[tuple(column_names)].append(day)

        # Stage the records partitioned by date, so that each schema's job reads only its own partitions.
        records_df = self._records.filter(_READABLE_PREDICATE).select(
            *RECORD_KEY, "header", "fields"
        )
        staged_df = stage(records_df, "order-records", "batch_date")

        def write_schema_group(column_names: tuple[str, ...]) -> None:
            columns = [
                _get_field(name).alias(encode_column_name(name))
                for name in column_names
            ]
            df = staged_df.filter(
                batch_date_filter(dates_by_schema[column_names])
            ).select(*RECORD_KEY, *columns)
            history_table.replace(df, dates_by_schema[column_names], rebalance=False)

        map_concurrently(self.spark, write_schema_group, dates_by_schema)

    @cached_property
    def _lines(self) -> DataFrame:
        scan_df = self.spark.read.text(
            self.folder, lineSep=self.line_end, recursiveFileLookup=True
        )
        non_blank_df = scan_df.withColumnRenamed("value", "line_text").filter(
            strip("line_text") != ""
        )
        lines_df = materialize(
            with_file_order(
                non_blank_df, batch_date=_date_from_path, file_name=_file_name_from_path
            )
        )
        return with_record_numbers(
            lines_df.withColumn("batch_date", F.to_date("batch_date")),
            FILE_KEY,
            "line_no",
        )

    @cached_property
    def _headers(self) -> DataFrame:
        first_lines_df = self._lines.filter("line_no = 1")
        return broadcast_if_small(
            first_lines_df.select(*FILE_KEY, _parse_header(F.col("line_text")))
        )

    @cached_property
    def _records(self) -> DataFrame:
        field_count_diff = F.array_size("fields") - F.array_size("header")
        shape = (
            F.when(field_count_diff == 0, "ok")
            .when(field_count_diff < 0, "short")
            .when(field_count_diff > 0, "long")
        )
        return (
            self._lines.filter("line_no > 1")
            .withColumns(
                {
                    "record_no": F.col("line_no") - 1,
                    "fields": parse_csv_fields(F.col("line_text")),
                }
            )
            .join(self._headers, FILE_KEY)
            .withColumn("shape", shape.otherwise("broken"))
        )


def write_order_files(lines_df: DataFrame, path: str) -> OrderFiles:
    """Write stored lines back to files in a new landing directory. Large files are written as ordered part files."""
    sorted_df = lines_df.withColumn("file_name", F.url_encode("file_name")).orderBy(
        *FILE_KEY, "line_seq"
    )
    sorted_df.select(*FILE_KEY, "line_text").write.partitionBy(*FILE_KEY).text(path)
    return OrderFiles(lines_df.sparkSession, path, line_end="\n")


def parse_stored_headers(lines_df: DataFrame) -> DataFrame:
    """Return the parsed ``header`` of each file in a table of stored lines, or null if the header is malformed."""
    non_blank_df = lines_df.filter(strip("line_text") != "")
    return non_blank_df.groupBy(*FILE_KEY).agg(
        _parse_header(F.min_by("line_text", "line_seq"))
    )


def encode_column_name(header_name: str) -> str:
    """Return the stored column name for a header name.

    Spark column names are case-insensitive, so a name that is not lowercase snake case, or that collides with a record
    key column, gets its hex-encoded bytes appended. This keeps ``Channel`` distinct from ``channel``.
    """
    if (
        re.fullmatch(r"[a-z0-9]+(_[a-z0-9]+)*", header_name)
        and header_name not in RECORD_KEY
    ):
        return header_name
    return f"{re.sub('[^a-z0-9]+', '_', header_name.lower())}__{header_name.encode().hex()}"


def _parse_header(line: Column) -> Column:
    """Parse a header line into column names, stripping any leading byte order mark."""
    return parse_csv_fields(F.ltrim(line, F.lit("\N{BYTE ORDER MARK}"))).alias("header")


def _date_from_path(path: list[str]) -> str:
    return (
        path[-3].removeprefix("batch_date=")
        if path[-2].startswith("file_name=")
        else path[-2]
    )


def _file_name_from_path(path: list[str]) -> str:
    if not path[-2].startswith("file_name="):
        return path[-1]
    # Spark escapes the URL-encoded name a second time when it creates the partition directory.
    encoded_name = unquote(path[-2].removeprefix("file_name="))
    return "" if encoded_name == NULL_PARTITION else unquote_plus(encoded_name)


def _get_field(name: str) -> Column:
    """Return the field for the first header column called ``name``, or null if it is empty or missing."""
    value = F.get("fields", (F.array_position("header", name) - 1).cast("int"))
    return F.nullif(value, F.lit(""))
