"""Audits of the rows removed by cleaning, and of the impact of alternative rule sets."""

from collections import defaultdict
from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.config import DEFAULT_RULES, CleaningRules
from orderlake.functions.money import cast_amounts_to_double
from orderlake.functions.text import null_if_missing
from orderlake.operators.dedupe import find_dropped_duplicates
from orderlake.operators.joins import broadcast_if_small, lookup_join, union_by_name
from orderlake.plans import cleaning
from orderlake.plans.marts import revenue, units
from orderlake.schemas import ID_COLUMN, ORDER_COLUMNS, SOURCE_COLUMNS, UNKNOWN
from orderlake.session import map_concurrently, create_local_df


def audit_row_counts(
    raw_df: DataFrame, table: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count kept and dropped rows per batch date, attributing each dropped row to the first rule it fails."""
    if table == "orders":
        dedupe_keys = ("order_id",)
        has_keys = cleaning.all_not_null(rules.drop_null_columns)
        has_quantity = cleaning.meets_min_quantity(rules)
    else:
        dedupe_keys = rules.dedupe_on(table) or ("row_seq",)
        has_keys = has_quantity = F.lit(True)
    counts_df = (
        cleaning.nullify_missing_values(raw_df, table)
        .withColumns({"keyed": has_keys, "valid": has_keys & has_quantity})
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("rows_in"),
            F.count_if("keyed").alias("keyed"),
            F.count_if("valid").alias("valid"),
            F.count_distinct(F.when(F.col("valid"), F.struct(*dedupe_keys))).alias(
                "rows_out"
            ),
        )
    )
    return counts_df.withColumn("table_name", F.lit(table)).selectExpr(
        "table_name",
        "batch_date",
        "rows_in",
        "rows_in - keyed AS dropped_null_key",
        "keyed - valid AS dropped_quantity",
        "valid - rows_out AS dropped_duplicate",
        "rows_out",
    )


def with_rejection_reason(
    raw_orders_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return raw orders with a ``reason`` column naming the first failed key or quantity rule (null if valid)."""
    null_checks = [
        F.when(F.isnull(name), f"missing_{name}")
        for name in (*rules.drop_null_columns, "quantity")
    ]
    reason = F.coalesce(
        *null_checks,
        F.when(cleaning.unreadable("quantity"), "unreadable_quantity"),
        F.when(~cleaning.meets_min_quantity(rules), "below_min_quantity"),
    )
    orders_df = cleaning.nullify_missing_values(
        raw_orders_df.withColumn("delivered", F.struct(*ORDER_COLUMNS)), "orders"
    )
    return orders_df.select(
        "row_seq", "batch_date", "delivered.*", reason.alias("reason")
    )


def quarantine_orders(
    raw_orders_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw orders rejected by cleaning, with the reason and the ``row_seq`` of any retained duplicate."""
    join_keys = ["batch_date", "order_key"]
    flagged_df = with_rejection_reason(raw_orders_df, rules).withColumn(
        "order_key", null_if_missing("order_id")
    )
    # Only duplicated IDs can have both a rejected and a retained row, which keeps this lookup small.
    duplicates_df = (
        flagged_df.groupBy(*join_keys)
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(row_seq) FILTER (WHERE reason IS NULL) AS kept_row_seq"),
        )
        .filter("copies > 1")
    )
    rejected_df = lookup_join(
        flagged_df, broadcast_if_small(duplicates_df), join_keys
    ).filter("reason IS NOT NULL OR row_seq <> kept_row_seq")
    return rejected_df.fillna({"reason": "duplicate"}).drop("order_key", "copies")


def find_conflicting_duplicates(raw_df: DataFrame, table: str) -> DataFrame:
    """Return IDs whose duplicate rows conflict within a batch, along with the columns that differ."""
    id_column = ID_COLUMN[table]
    value_columns = sorted(set(SOURCE_COLUMNS[table]) - {id_column})
    df = cleaning.nullify_missing_values(raw_df, table).dropna(subset=[id_column])
    duplicates_df = df.groupBy("batch_date", id_column).count().filter("count > 1")
    variants_df = (
        lookup_join(
            df,
            broadcast_if_small(duplicates_df),
            ["batch_date", id_column],
            "left_semi",
        )
        .groupBy("batch_date", F.col(id_column).alias("record_id"), *value_columns)
        .agg(F.count("*").alias("copies"), F.min("row_seq").alias("first_row_seq"))
    )

    def has_conflict(name: str) -> Column:
        return F.expr(
            f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        )

    return (
        variants_df.groupBy(F.lit(table).alias("table_name"), "batch_date", "record_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min("first_row_seq").alias("first_row_seq"),
            F.concat_ws(
                ",", *[F.when(has_conflict(name), name) for name in value_columns]
            ).alias("differing_columns"),
        )
        .filter("variants > 1")
    )


def audit_dropped_duplicates(
    raw_dimensions: Mapping[str, DataFrame], rule_sets: Mapping[str, CleaningRules]
) -> DataFrame:
    """Return the duplicate customer and product rows each rule set drops, with a reference to the retained row.

    Deduplication runs once for rule sets that use the same keys.
    """
    rule_sets_by_spec = defaultdict(list)
    for dimension, (name, rules) in product(raw_dimensions, rule_sets.items()):
        if dedupe_keys := rules.dedupe_on(dimension):
            rule_sets_by_spec[dimension, dedupe_keys].append(name)

    def get_dropped_rows(dedupe_spec: tuple[str, tuple[str, ...]]) -> DataFrame:
        dimension, dedupe_keys = dedupe_spec
        df = cleaning.standardize(raw_dimensions[dimension], dimension)
        return find_dropped_duplicates(df, ["batch_date", *dedupe_keys]).select(
            F.explode(F.lit(rule_sets_by_spec[dedupe_spec])).alias("rule_set"),
            F.lit(dimension).alias("table_name"),
            "row_seq",
            "batch_date",
            "kept_row_seq",
        )

    spark = next(iter(raw_dimensions.values())).sparkSession
    schema = "rule_set string, table_name string, row_seq long, batch_date date, kept_row_seq long"
    return union_by_name(
        [
            create_local_df(spark, [], schema),
            *map_concurrently(spark, get_dropped_rows, rule_sets_by_spec),
        ]
    )


def compare_rule_sets(
    raw_orders_df: DataFrame, rule_sets: Mapping[str, CleaningRules]
) -> DataFrame:
    """Return the order count, units and amount each rule set would retain, per batch date and status.

    All rule sets share one scan and one shuffle: a single aggregation picks each order's first valid row under
    every rule set. Statuses are encoded as integers because fixed-width values let Spark aggregate without sorting.
    """
    if not rule_sets:
        schema = "rule_set string, batch_date date, status string, order_rows long, units double, amount double"
        return create_local_df(raw_orders_df.sparkSession, [], schema)
    orders_df = cleaning.nullify_missing_values(raw_orders_df, "orders").withColumns(
        {
            "units": cleaning.parse_column("quantity"),
            "price": cleaning.parse_column("unit_price"),
        }
    )

    def select_first_valid(name: str, rules: CleaningRules) -> Column:
        is_valid = cleaning.all_not_null(rules.drop_null_columns) & (
            F.col("units") >= rules.min_quantity
        )
        valid_row_seq = F.when(is_valid, F.col("row_seq"))
        statuses = F.lit([UNKNOWN, *rules.valid_status_values])
        status_index = F.array_position(
            statuses, cleaning.normalize_status(rules)
        ).cast("int")
        return F.struct(
            F.lit(name).alias("rule_set"),
            F.element_at(statuses, F.min_by(status_index, valid_row_seq)).alias(
                "status"
            ),
            F.min_by("units", valid_row_seq).alias("quantity"),
            F.min_by(F.expr("units * price"), valid_row_seq).alias("line_total"),
        )

    first_valid_rows = F.array(
        *[select_first_valid(name, rules) for name, rules in rule_sets.items()]
    )
    return cast_amounts_to_double(
        orders_df.groupBy(*cleaning.ORDER_KEY)
        .agg(first_valid_rows.alias("winners"))
        .select("batch_date", F.inline("winners"))
        .dropna(subset=["quantity"])
        .groupBy("rule_set", "batch_date", "status")
        .agg(
            F.count("*").alias("order_rows"),
            units().alias("units"),
            revenue().alias("amount"),
        )
    )
