"""Daily CSV drops: ``<raw folder>/<yyyy-MM-dd>/<table>.csv``.

A drop is either a single file of any size with a header row, or a directory of that name containing part files, each
with a header row and ordered by name. Part files may be compressed.
"""

import csv
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.csv_fields import parse_csv_fields
from orderlake.functions.dates import normalize_batch_dates, build_date_glob
from orderlake.functions.text import quote_identifier
from orderlake.operators.joins import union_by_name
from orderlake.schemas import SOURCE_COLUMNS
from orderlake.session import new_workspace
from orderlake.sources.csv_files import CSV_DIALECT
from orderlake.sources.csv_records import read_records
from orderlake.sources.files import Folder, OwnFolder
from orderlake.sources.runs import RUN_COLUMN, UNASSIGNED_RUN, assign_sorted_runs

CORRUPT_RECORD = "_corrupt_record"
ABSENT_COLUMNS = "_absent_columns"
# Small files are faster to read uncompressed.
MAX_UNCOMPRESSED_ROWS = 400_000


class DropZone:
    """The directory where the source system delivers daily files. ``columns`` lists each table's expected columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, Sequence[str]] = SOURCE_COLUMNS,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.columns = columns

    def dates(
        self, table: str, candidate_dates: Iterable[date] | None = None
    ) -> list[date]:
        """Return the dates that have a drop for the table, optionally restricted to ``candidate_dates``."""
        return normalize_batch_dates(
            name.split("/")[0]
            for name in self.folder.find(
                f"{build_date_glob(candidate_dates)}/{table}.csv"
            )
        )

    def read(
        self, table: str, dates: Sequence[date], scratch_dir: str | None = None
    ) -> DataFrame:
        """Read the drops as string columns, with ``batch_date`` and file order. Raises if a drop is missing.

        Each drop is parsed with its own header, so column order may vary and extra columns are kept. Missing columns
        are null and listed in ``_absent_columns``. Short records are padded with nulls. Records with too many fields or
        invalid quoting, and part file headers that differ from the drop's, are also kept raw in ``_corrupt_record``.
        Large files are staged in ``scratch_dir``.
        """
        if missing_dates := set(dates) - set(self.dates(table, dates)):
            raise FileNotFoundError(
                f"no drop at {self.folder / str(min(missing_dates))}/{table}.csv"
            )
        files_by_date = {str(day): {} for day in dates}
        pattern = f"{build_date_glob(dates)}/{table}.csv"
        for name, size in (
            self.folder.file_sizes(pattern)
            | self.folder.file_sizes(f"{pattern}/[^_.]*")
        ).items():
            files_by_date[name.split("/")[0]][name] = size
        files_by_header = defaultdict(dict)
        for sizes in files_by_date.values():
            files_by_header[self._header(table, sizes)] |= {
                self.folder / name: size for name, size in sizes.items()
            }
        scratch_dir = scratch_dir or new_workspace(self.spark, "drop-lines")
        return union_by_name(
            self._scan(table, header, sizes, f"{scratch_dir}/{index}")
            for index, (header, sizes) in enumerate(files_by_header.items())
        )

    def write(
        self, table: str, df: DataFrame, order_by: Sequence[Column | str] | None = None
    ) -> None:
        """Write one new drop per ``batch_date``, sorted by ``order_by`` (default: ``row_seq``).

        Large outputs are compressed. They skip the shuffle if the input files already range-partition each date by
        ``row_seq``.
        """
        staging_dir = self.folder.staging_name()
        is_large = df.count() > MAX_UNCOMPRESSED_ROWS
        if not (is_large and order_by is None and self._stage_runs(df, staging_dir)):
            sorted_df = df.orderBy(
                "batch_date", *(["row_seq"] if order_by is None else order_by)
            ).drop("row_seq")
            writer = sorted_df.write.options(
                **CSV_DIALECT, compression="gzip" if is_large else "none"
            )
            writer.partitionBy("batch_date").csv(self.folder / staging_dir)
        for partition_dir in self.folder.find(f"{staging_dir}/batch_date=*"):
            self.folder.move(
                partition_dir, f"{partition_dir.rpartition('=')[2]}/{table}.csv"
            )

    def _stage_runs(self, df: DataFrame, staging_dir: str) -> bool:
        """Stage each sorted run as one compressed part file. Return False, staging nothing, if any row has no run."""
        if (runs_df := assign_sorted_runs(df)) is None:
            return False
        with OwnFolder(self.spark, self.folder / "_runs") as temp_dir:
            writer = runs_df.drop("row_seq").write.options(
                **CSV_DIALECT, compression="gzip", maxRecordsPerFile=0
            )
            writer.partitionBy("batch_date", RUN_COLUMN).csv(temp_dir.path)
            if temp_dir.holds(f"batch_date=*/{RUN_COLUMN}={UNASSIGNED_RUN}"):
                return False
            for part_file in temp_dir.find(f"batch_date=*/{RUN_COLUMN}=*/part-*"):
                date_dir, run_dir, _ = part_file.split("/")
                self.folder.move(
                    f"{temp_dir.name}/{part_file}",
                    f"{staging_dir}/{date_dir}/part-{run_dir.partition('=')[2]:0>5}.csv.gz",
                )
        return True

    def _header(self, table: str, part_files: Iterable[str]) -> tuple[str, ...]:
        line = next(filter(None, map(self.folder.first_line, part_files)), None)
        return tuple(next(csv.reader([line])) if line else self.columns.get(table, ()))

    def _scan(
        self,
        table: str,
        header: tuple[str, ...],
        sizes: Mapping[str, int],
        scratch_dir: str,
    ) -> DataFrame:
        def is_header(record: Column) -> Column:
            return parse_csv_fields(record).eqNullSafe(F.lit(list(header)))

        records_df = read_records(
            self.spark, sizes, is_header, scratch_dir, batch_date=_date_from_path
        )
        columns = _sanitize_header(header)
        missing_columns = [
            name for name in self.columns.get(table, ()) if name not in columns
        ]
        return (
            records_df.filter(~(F.col("is_first") & is_header(F.col("record"))))
            .withColumn("fields", parse_csv_fields(F.col("record")))
            .withColumn("cells", F.expr("coalesce(fields, split(record, ','))"))
            .selectExpr(
                *[
                    f"nullif(get(cells, {index}), '') AS {quote_identifier(name)}"
                    for index, name in enumerate(columns)
                ],
                *[
                    f"string(NULL) AS {quote_identifier(name)}"
                    for name in missing_columns
                ],
                f"if(array_size(fields) <= {len(columns)} AND NOT is_first, NULL, record) AS {CORRUPT_RECORD}",
                "date(batch_date) AS batch_date",
                "row_seq",
                "_split",
            )
            .withColumn(ABSENT_COLUMNS, F.lit(",".join(missing_columns)))
        )


def _sanitize_header(header: tuple[str, ...]) -> tuple[str, ...]:
    """Return the header's column names, appending the position to any that is empty, duplicated or reserved."""
    used_names = {"", "batch_date", "row_seq", "feed"}
    names = []
    for position, name in enumerate(header, start=1):
        names.append(
            f"{name}_column_{position}"
            if name.lower() in used_names or name.startswith("_")
            else name
        )
        used_names.add(name.lower())
    return tuple(names)


def _date_from_path(path: list[str]) -> str:
    return path[-3] if path[-2].endswith(".csv") else path[-2]


def with_lineage(df: DataFrame, table: str) -> DataFrame:
    """Add lineage columns: the source file, the batch date and a single ingestion timestamp for the whole load."""
    return df.withColumns(
        {
            "_source_file": F.lit(f"{table}.csv"),
            "_batch_date": F.col("batch_date").cast("string"),
            "_ingested_at": F.current_timestamp(),
        }
    )
