"""Suggest additional data quality checks and thresholds by profiling published batches."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.config import GATE_CHECKS, Check
from orderlake.functions.dates import batch_date_filter
from orderlake.quality.checks import run_checks
from orderlake.schemas import ID_COLUMN
from orderlake.session import (
    map_concurrently,
    materialize,
    new_workspace,
    create_local_df,
)
from orderlake.sources.buckets import temporary_bucket_store

# A string column is treated as categorical if its frequent values cover this share of its non-null rows.
MIN_ALLOWED_VALUES_COVERAGE = 0.99
# Rarer values are treated as noise and excluded from the allowed values. This also bounds the number of frequent values.
MIN_VALUE_SHARE = 0.005
_MAX_FREQUENT_VALUES = math.ceil(1 / MIN_VALUE_SHARE)
# A numeric column's upper bound is this multiple of its 99.9th percentile.
UPPER_BOUND_FACTOR = 2
# Checks that need a higher tolerance are rejected, as they do not reflect a real constraint.
MAX_TOLERANCE = 0.15

_UNBOUNDED_COLUMNS = {*ID_COLUMN.values(), "order_date", "signup_date"}


def suggest_checks(
    tables: Mapping[str, DataFrame],
    batch_dates: Sequence[date],
    enforced_checks: Sequence[Check] = GATE_CHECKS,
) -> DataFrame:
    """Evaluate candidate checks not in ``enforced_checks`` on the published ``batch_dates`` of Silver tables.

    A check's tolerance is its worst violation rate in a training batch plus three standard errors, or zero if it
    had no violations. The latest 20% of dates are held out, and ``held_out_failures`` counts how many of those
    batches the check would have blocked. A check is ``recommended`` unless ``rejected_because`` gives a reason:
    its tolerance is too high, it has no holdout or training batches, or it blocks a holdout batch.
    """
    is_training = batch_date_filter(
        batch_dates[: len(batch_dates) - len(batch_dates) // 5]
    )
    spark = next(iter(tables.values())).sparkSession
    enforced_keys = {
        (check.table, check.kind, column)
        for check in enforced_checks
        for column in check.columns
    }
    candidates = [
        check
        for checks in map_concurrently(
            spark,
            lambda name: _generate_candidate_checks(
                name, tables[name].filter(is_training)
            ),
            tables,
        )
        for check in checks
        if (check.table, check.kind, check.columns[0]) not in enforced_keys
    ]
    check_params_df = create_local_df(
        spark,
        [
            (check_no, check.limit, list(check.values) or None)
            for check_no, check in enumerate(candidates)
        ],
        "check_no int, max_value double, allowed_values array<string>",
    )
    with temporary_bucket_store(spark, new_workspace(spark, "trial-checks")) as buckets:
        results_df = materialize(run_checks(tables, candidates, buckets=buckets))

    violation_rate = F.expr("violations / checked_rows")
    margin = 3 * F.sqrt(violation_rate * (1 - violation_rate) / F.col("checked_rows"))
    rejection_reason = (
        F.when(F.col("tolerance") > MAX_TOLERANCE, "too_often_broken")
        .when(F.expr("held_out_batches = 0 OR training_batches = 0"), "untested")
        .when(F.col("held_out_failures") > 0, "stops_a_good_batch")
    )
    return (
        results_df.groupBy("check_no", "table_name", "column_name", "check_name")
        .agg(
            F.ceil(F.max(F.when(is_training, violation_rate + margin)), 4)
            .cast("double")
            .alias("tolerance"),
            F.count_if(is_training).alias("training_batches"),
            F.collect_list(F.when(~is_training, violation_rate)).alias("held_out"),
        )
        .join(check_params_df, "check_no")
        .selectExpr(
            "table_name",
            "column_name",
            "check_name",
            "max_value",
            "allowed_values",
            "tolerance",
            "training_batches",
            "bigint(size(held_out)) AS held_out_batches",
            "bigint(size(filter(held_out, share -> share > tolerance))) AS held_out_failures",
        )
        .withColumns(
            {
                "recommended": rejection_reason.isNull(),
                "rejected_because": rejection_reason,
            }
        )
    )


def suggestions_to_checks(suggestions_df: DataFrame) -> tuple[Check, ...]:
    """Convert the recommended suggestions to ``Check`` objects for ``Settings.gate_checks``."""
    return tuple(
        Check(
            table=row.table_name,
            kind=row.check_name,
            columns=(row.column_name,),
            tolerance=row.tolerance,
            limit=row.max_value,
            values=tuple(row.allowed_values or ()),
        )
        for row in suggestions_df.filter("recommended").collect()
    )


def _generate_candidate_checks(table: str, df: DataFrame) -> list[Check]:
    """Generate candidate checks, deriving upper bounds and allowed values from one pass of approximate aggregates."""
    column_types = {
        name: dtype
        for name, dtype in df.dtypes
        if name != "batch_date" and not name.startswith("_")
    }
    numeric_cols = [name for name, dtype in column_types.items() if dtype == "double"]
    string_cols = [name for name, dtype in column_types.items() if dtype == "string"]
    profile = df.agg(
        F.count("*").alias("_rows"),
        *[F.percentile_approx(name, 0.999).alias(name) for name in numeric_cols],
        *[
            F.struct(
                F.count(name).alias("filled"),
                F.approx_count_distinct(F.xxhash64("batch_date", name)).alias(
                    "different"
                ),
                F.expr(
                    f"approx_top_k({name}, {_MAX_FREQUENT_VALUES}) FILTER (WHERE {name} IS NOT NULL) AS top"
                ),
            ).alias(name)
            for name in string_cols
        ],
    ).first()

    checks = [Check(table, "not_null", (name,)) for name in column_types]
    for name in numeric_cols:
        checks.append(Check(table, "positive", (name,)))
        if (profile[name] or 0) > 0:
            checks.append(
                Check(
                    table, "at_most", (name,), limit=UPPER_BOUND_FACTOR * profile[name]
                )
            )
    for name in string_cols:
        non_null_count, distinct_count, top_values = profile[name]
        frequent_values = {
            value: count
            for value, count in top_values
            if count >= MIN_VALUE_SHARE * non_null_count
        }
        if distinct_count > profile["_rows"] * 0.75:
            checks.append(Check(table, "unique", (name,)))
        elif (
            frequent_values
            and sum(frequent_values.values())
            >= MIN_ALLOWED_VALUES_COVERAGE * non_null_count
            and name not in _UNBOUNDED_COLUMNS
        ):
            checks.append(
                Check(table, "one_of", (name,), values=tuple(sorted(frequent_values)))
            )
    return checks
