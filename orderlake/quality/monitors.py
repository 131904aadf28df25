"""Column profiling and daily monitoring for schema drift, volume anomalies and distribution drift."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import zero_if_null
from orderlake.functions.text import strip
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.plans.cleaning import nullify_missing_values
from orderlake.schemas import SOURCE_COLUMNS
from orderlake.session import materialize, create_local_df
from orderlake.sources.landing import collect_batch_dates

BASELINE_DAYS = 7
VOLUME_FACTOR = 2


def profile_columns(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute completeness, exact cardinality, lengths, padding and the most frequent value per source column.

    Values are aggregated first, so the string functions run once per distinct value.
    """
    group_keys = ["table_name", "column_name"]
    value_counts_df = (
        union_by_name(
            nullify_missing_values(raw_df, table).unpivot(
                F.lit(table).alias("table_name"),
                SOURCE_COLUMNS[table],
                "column_name",
                "value",
            )
            for table, raw_df in raw_tables.items()
        )
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("rows"))
    )
    all_columns_df = create_local_df(
        value_counts_df.sparkSession,
        [
            (table, name, None, 0)
            for table in raw_tables
            for name in SOURCE_COLUMNS[table]
        ],
        "table_name string, column_name string, value string, rows long",
    )
    value, frequency = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return (
        value_counts_df.union(all_columns_df)
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("missing_count"),
            F.count(value).alias("distinct_count"),
            zero_if_null(F.sum(F.when(strip(value) != value, frequency))).alias(
                "padded_count"
            ),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def detect_schema_drift(headers_df: DataFrame) -> DataFrame:
    """Return columns added, removed or moved since the previous batch, based on each file's ``header`` array."""
    positions_df = materialize(
        headers_df.select(
            "batch_date", F.posexplode("header").alias("index", "column_name")
        )
        .groupBy("batch_date", "column_name")
        .agg((F.min("index") + 1).alias("position"))
    )
    date_pairs_df = create_local_df(
        headers_df.sparkSession,
        pairwise(collect_batch_dates(positions_df)),
        "previous_batch_date date, batch_date date",
    )
    named_columns_df = positions_df.filter("column_name <> ''")
    current_df = named_columns_df.withColumnRenamed("position", "new_position").join(
        date_pairs_df, "batch_date"
    )
    previous_df = named_columns_df.toDF(
        "previous_batch_date", "column_name", "old_position"
    ).join(date_pairs_df, "previous_batch_date")
    change_type = (
        F.when(F.isnull("old_position"), "added")
        .when(F.isnull("new_position"), "removed")
        .otherwise("moved")
    )
    join_keys = ["batch_date", "column_name", "previous_batch_date"]
    return (
        current_df.join(previous_df, join_keys, "full")
        .filter("old_position IS DISTINCT FROM new_position")
        .select(*join_keys, change_type.alias("change"), "old_position", "new_position")
    )


def detect_volume_anomalies(
    raw_tables: Mapping[str, DataFrame], calendar: Sequence[date]
) -> DataFrame:
    """Compare each table's row count on every calendar date with the median of the preceding week."""
    counts_df = union_by_name(
        raw_df.groupBy(F.lit(table).alias("table_name"), "batch_date").agg(
            F.count("*").alias("row_count")
        )
        for table, raw_df in raw_tables.items()
    )
    expected_batches_df = create_local_df(
        counts_df.sparkSession,
        [(table, day) for table in raw_tables for day in calendar],
        "table_name string, batch_date date",
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("batch_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    volume_status = (
        F.when(row_count.isNull(), "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(row_count < baseline / VOLUME_FACTOR, "low")
        .when(row_count > baseline * VOLUME_FACTOR, "high")
        .otherwise("ok")
    )
    return (
        expected_batches_df.join(counts_df, ["table_name", "batch_date"], "left")
        .withColumn("baseline", F.percentile(row_count, 0.5).over(baseline_window))
        .withColumn("verdict", volume_status)
        .fillna({"row_count": 0})
    )


def compute_distribution_drift(
    facts_df: DataFrame, attributes: Sequence[str] = ("status", "category", "city")
) -> DataFrame:
    """Compute the total variation distance between each day's value distribution and that of all earlier days.

    Increases and decreases in relative frequency balance out, so the distance is the sum of the increases. Only
    values present on a given day can increase, which avoids a cross join of all values and dates.
    """
    counts_df = materialize(
        facts_df.unpivot("batch_date", list(attributes), "attribute", "value")
        .groupBy("attribute", "value", "batch_date")
        .agg(F.count("*").alias("rows"))
    )
    baseline_window = Window.orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = (
        counts_df.groupBy("attribute", "batch_date")
        .agg(F.sum("rows").alias("batch_rows"))
        .withColumn(
            "baseline_rows",
            F.sum("batch_rows").over(baseline_window.partitionBy("attribute")),
        )
        .dropna(subset=["baseline_rows"])
    )
    values_df = counts_df.withColumn(
        "earlier",
        zero_if_null(
            F.sum("rows").over(baseline_window.partitionBy("attribute", "value"))
        ),
    )
    return (
        lookup_join(values_df, totals_df, ["attribute", "batch_date"], "inner")
        .groupBy("attribute", "batch_date", "batch_rows", "baseline_rows")
        .agg(
            F.expr("count_if(earlier = 0)").alias("new_values"),
            F.expr(
                "sum(greatest(rows / batch_rows - earlier / baseline_rows, 0))"
            ).alias("distance"),
        )
    )
