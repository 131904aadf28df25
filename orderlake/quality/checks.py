"""Configurable data quality checks, evaluated with one aggregation per table."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from orderlake.config import Check
from orderlake.functions.money import zero_if_null
from orderlake.functions.parsing import number
from orderlake.functions.text import quote_identifier
from orderlake.operators.day_layout import SLICE_COLUMN, DatePartitionLayout
from orderlake.operators.joins import union_by_name
from orderlake.operators.slices import ROWS_PER_SLICE
from orderlake.schemas import ID_COLUMN, SOURCE_COLUMNS
from orderlake.session import create_local_df
from orderlake.sources.buckets import BucketStore

SOURCE_CHECKS = (
    *(Check(table, "not_null", columns) for table, columns in SOURCE_COLUMNS.items()),
    *(Check(table, "unique", (key,)) for table, key in ID_COLUMN.items()),
    Check("orders", "positive", ("quantity", "unit_price")),
    Check("products", "positive", ("unit_price",)),
)


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    dates: Iterable[date] | None = None,
    buckets: BucketStore | None = None,
) -> DataFrame:
    """Run ``checks`` and return the number of ``violations`` per table, batch date, check and column.

    ``check_no`` is the check's index in ``checks``. By default, each table is reported only for its own batch dates.
    If ``dates`` is provided (even if empty), every table is reported for those dates and for all dates found in any
    checked table; a table with no rows passes. With ``buckets``, each uniqueness check repartitions its column
    separately and counts duplicates per slice.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    column_checks = [
        (check_no, check, column)
        for check_no, check in enumerate(checks)
        for column in check.columns
    ]
    checks_by_scan = defaultdict(list)
    for index, (_, check, column) in enumerate(column_checks):
        checks_by_scan[
            check.table, column if buckets and check.kind == "unique" else None
        ].append((index, check, column))

    def aggregate_counts(table: str, partition_column: str | None) -> DataFrame:
        df, scan_checks, group_keys = (
            tables[table],
            checks_by_scan[table, partition_column],
            ["batch_date"],
        )
        if partition_column:
            layout = DatePartitionLayout(df, ROWS_PER_SLICE, buckets)
            values_df = df.select(
                *map(quote_identifier, dict.fromkeys([*group_keys, partition_column]))
            )
            df, group_keys = layout.deal(
                layout.place(values_df, [quote_identifier(partition_column)])
            ), [*group_keys, SLICE_COLUMN]
        return df.groupBy(*group_keys).agg(
            *[F.count("*").alias(f"rows_{index}") for index, _, _ in scan_checks],
            *[
                _count_violations(df, check, column).alias(f"bad_{index}")
                for index, check, column in scan_checks
            ],
        )

    def lookup_by_position(values: Iterable) -> Column:
        return F.lit(list(values))[F.col("pos")]

    count_dfs = [
        aggregate_counts(table, partition_column)
        for table, partition_column in checks_by_scan
    ]
    if expected_dates := [(day,) for day in dates or ()]:
        count_dfs.append(
            create_local_df(
                count_dfs[0].sparkSession, expected_dates, "batch_date date"
            )
        )
    results_sql = ", ".join(
        f"struct(sum(rows_{index}) AS seen, sum(bad_{index}) AS bad)"
        for index in range(len(column_checks))
    )
    report_df = (
        union_by_name(count_dfs)
        .groupBy("batch_date")
        .agg(F.expr(f"array({results_sql}) AS results"))
        .select("batch_date", F.posexplode("results"))
        .select(
            lookup_by_position(check.table for _, check, _ in column_checks).alias(
                "table_name"
            ),
            "batch_date",
            lookup_by_position(check_no for check_no, _, _ in column_checks).alias(
                "check_no"
            ),
            lookup_by_position(check.kind for _, check, _ in column_checks).alias(
                "check_name"
            ),
            lookup_by_position(column for _, _, column in column_checks).alias(
                "column_name"
            ),
            lookup_by_position(
                float(check.tolerance) for _, check, _ in column_checks
            ).alias("tolerance"),
            zero_if_null("col.seen").alias("checked_rows"),
            zero_if_null("col.bad").alias("violations"),
        )
        .withColumn("passed", F.expr("violations <= tolerance * checked_rows"))
        .drop("tolerance")
    )
    return report_df.filter("checked_rows > 0") if dates is None else report_df


def _count_violations(df: DataFrame, check: Check, column_name: str) -> Column:
    value = F.col(quote_identifier(column_name))
    data_type = df.schema[column_name].dataType
    if isinstance(data_type, DoubleType | FloatType):
        value = F.nanvl(value, F.lit(None))
    match check.kind:
        case "not_null":
            return F.count_if(F.isnull(value))
        case "unique":
            # Treat null as a regular value, so repeated nulls count as duplicates.
            return (
                F.count("*")
                - F.count_distinct(value)
                - F.max(F.isnull(value).cast("int"))
            )
        case "one_of":
            return F.count_if(~value.isin(list(check.values)))
    numeric_value = number(value) if isinstance(data_type, StringType) else value
    return F.count_if(
        numeric_value <= 0 if check.kind == "positive" else numeric_value > check.limit
    )
