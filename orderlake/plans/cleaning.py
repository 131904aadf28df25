"""The Silver cleaning rules.

Raw rows contain ``batch_date``, ``row_seq`` (their position in the daily file) and the source columns. Any number
of batch dates can be cleaned in one query plan, and other columns pass through unchanged.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.config import DEFAULT_RULES, CleaningRules
from orderlake.functions.dates import order_day
from orderlake.functions.parsing import number, parse_timestamp
from orderlake.functions.text import quote_identifier, strip, null_if_missing
from orderlake.operators.dedupe import keep_first, deduplicate_for_write
from orderlake.operators.slices import DateSlices
from orderlake.schemas import SOURCE_COLUMNS, UNKNOWN
from orderlake.sources.buckets import BucketStore

ORDER_KEY = ["batch_date", "order_id"]
_PARSERS = {"quantity": number, "unit_price": number, "order_ts": parse_timestamp}


def nullify_missing_values(raw_df: DataFrame, table: str) -> DataFrame:
    """Replace missing-value tokens in the table's source columns with null."""
    return raw_df.withColumns(
        {name: null_if_missing(name) for name in SOURCE_COLUMNS[table]}
    )


def parse_column(name: str) -> Column:
    """Parse ``quantity``, ``unit_price`` or ``order_ts`` from a string; null if missing or unparseable."""
    return _PARSERS[name](F.col(name))


def unreadable(name: str) -> Column:
    """Flag non-null values that ``parse_column`` cannot parse. Apply ``nullify_missing_values`` first."""
    return F.isnotnull(name) & F.isnull(parse_column(name))


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all of the columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )


def meets_min_quantity(rules: CleaningRules) -> Column:
    """Check that ``quantity`` parses to a number at or above the minimum. The result is never null."""
    return F.coalesce(parse_column("quantity") >= rules.min_quantity, F.lit(False))


def is_valid_order(rules: CleaningRules) -> Column:
    """Check that an unparsed order passes the key and quantity rules. The result is never null."""
    return all_not_null(rules.drop_null_columns) & meets_min_quantity(rules)


def is_blocking_order(rules: CleaningRules) -> Column:
    """Flag raw orders that are valid but have an unparseable timestamp or price."""
    return (
        _is_unparseable_raw("order_ts") | _is_unparseable_raw("unit_price")
    ) & _is_valid_raw_order(rules)


def blocking_reasons(rules: CleaningRules) -> Column:
    """Return an array, usually empty, of the reasons a raw order blocks its batch under the default quality gate."""
    failure_conditions = {
        "missing_product_id": null_if_missing("product_id").isNull(),
        "unreadable_order_ts": _is_unparseable_raw("order_ts"),
        "unreadable_unit_price": _is_unparseable_raw("unit_price"),
    }
    is_valid = _is_valid_raw_order(rules)
    return F.array_compact(
        F.array(
            *[
                F.when(failed & is_valid, reason)
                for reason, failed in failure_conditions.items()
            ]
        )
    )


def _is_unparseable_raw(name: str) -> Column:
    return F.isnull(parse_column(name)) & null_if_missing(name).isNotNull()


def _is_valid_raw_order(rules: CleaningRules) -> Column:
    not_null_checks = (
        null_if_missing(name).isNotNull() for name in rules.drop_null_columns
    )
    return reduce(operator.and_, not_null_checks, meets_min_quantity(rules))


def normalize_status(rules: CleaningRules) -> Column:
    """Map any status that does not exactly match a valid value to ``UNKNOWN``, so the order is not dropped."""
    status = F.col("status")
    return F.when(status.isin(list(rules.valid_status_values)), status).otherwise(
        UNKNOWN
    )


def parse_orders(
    orders_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse numeric and timestamp columns, normalize the status, and derive ``order_date`` and ``line_total``."""
    return with_derived_columns(_parse_values(orders_df, rules))


def _parse_values(orders_df: DataFrame, rules: CleaningRules) -> DataFrame:
    return orders_df.withColumns(
        {name: parse_column(name) for name in _PARSERS}
        | {"status": normalize_status(rules)}
    )


def with_derived_columns(parsed_df: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``line_total`` to orders whose numeric and timestamp columns are already parsed."""
    return parsed_df.withColumns(
        {
            "order_date": order_day().cast("string"),
            "line_total": F.expr("quantity * unit_price"),
        }
    )


def filter_valid_orders(
    raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the orders that pass the key and quantity rules, still unparsed and including duplicates."""
    return nullify_missing_values(raw_df, "orders").filter(is_valid_order(rules))


def clean_orders(raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the first valid record for each order and batch date.

    Filtering runs before deduplication, so an invalid duplicate cannot displace a valid record.
    """
    return parse_orders(
        keep_first(filter_valid_orders(raw_df, rules), ORDER_KEY), rules
    )


def slice_valid_orders(
    raw_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    buckets: BucketStore | None = None,
) -> DateSlices:
    """Partition valid orders into slices whose ``first_rows`` match ``clean_orders`` before ``with_derived_columns``."""
    return DateSlices(
        _parse_values(filter_valid_orders(raw_df, rules), rules),
        ["order_id"],
        raw_df,
        buckets,
    )


def deduplicate_by_id(df: DataFrame, key: str, newest: bool) -> DataFrame:
    """Keep the first row from the latest or earliest batch of each non-null ID, using a single shuffle."""
    batch_order = F.desc("batch_date") if newest else F.asc("batch_date")
    return keep_first(
        df.filter(all_not_null([key])), [key], [batch_order, "row_seq"]
    ).drop("row_seq")


def standardize(raw_df: DataFrame, dimension: str) -> DataFrame:
    """Standardize the values of raw ``customers`` or ``products`` without deduplicating."""
    if dimension == "customers":
        standardized_columns = {
            "email": strip(F.lower("email")),
            "city": strip(F.coalesce("city", F.lit(UNKNOWN))),
        }
    else:
        standardized_columns = {
            "product_name": strip("product_name"),
            "unit_price": parse_column("unit_price"),
        }
    return nullify_missing_values(raw_df, dimension).withColumns(standardized_columns)


def clean_dimension(
    raw_df: DataFrame, dimension: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Standardize a dimension and keep the first row for each customer or product per batch date."""
    df = standardize(raw_df, dimension)
    keys = rules.dedupe_on(dimension)
    return keep_first(df, ["batch_date", *keys]) if keys else df


def clean_dimension_for_write(
    raw_df: DataFrame, dimension: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of ``clean_dimension`` for a write partitioned by batch date, shuffling only duplicate keys."""
    df = standardize(raw_df, dimension)
    keys = rules.dedupe_on(dimension)
    return deduplicate_for_write(df, ["batch_date", *keys]) if keys else df
