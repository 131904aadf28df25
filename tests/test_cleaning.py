"""Unit tests for the cleaning rules. All addresses and invalid values are synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.config import DEFAULT_RULES
from orderlake.functions.csv_fields import parse_csv_fields
from orderlake.functions.dates import batch_date, seconds_between
from orderlake.functions.parsing import number, parse_timestamp
from orderlake.plans.cleaning import clean_dimension, clean_orders
from orderlake.session import create_local_df
from tests.builders import DAY_2, make_raw_df, values


def parse_values(spark, parser, texts):
    df = create_local_df(spark, enumerate(texts), "place int, text string")
    return dict(
        zip(
            texts,
            values(df.withColumn("read", parser(F.col("text"))), "read", "place"),
            strict=True,
        )
    )


def test_numbers_are_parsed_strictly(spark):
    valid = {
        "2": 2.0,
        "+3": 3.0,
        ".5": 0.5,
        "4.": 4.0,
        "1e1": 10.0,
        "\u00a0-2.5\n": -2.5,
        "1" + "0" * 30: 1e30,
    }
    invalid = dict.fromkeys(
        ["two", "1d", "NaN", "inf", "1e999", "0x10", "1,5", "٣", ".", "-", "1e", ""]
    )
    assert parse_values(spark, number, [*valid, *invalid]) == valid | invalid


def test_timestamps_are_parsed_strictly(spark):
    valid = {
        "2026-03-08": datetime(2026, 3, 8),
        " 2026-03-08T02:30\t": datetime(2026, 3, 8, 2, 30),
        "2024-02-29 23:59:59.000001": datetime(2024, 2, 29, 23, 59, 59, 1),
    }
    invalid = dict.fromkeys(
        [
            "2026-02-30",
            "2026",
            "2026-3-8",
            "2026-03-08 24:00",
            "2026-03-08 10:00Z",
            "0000-01-01",
        ]
    )
    assert parse_values(spark, parse_timestamp, [*valid, *invalid]) == valid | invalid


def test_seconds_between_ignores_dst_transition(spark):
    start, end = (
        parse_timestamp(F.lit(text))
        for text in ("2026-03-08 01:59:30", "2026-03-08 03:00:00.25")
    )
    assert spark.range(1).select(seconds_between(start, end)).first()[0] == 3630.25


def test_csv_parsing_follows_quoting_rules(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,""b""",""': ['a,"b"', ""],
        'a"b,"c\\"': ['a"b', "c\\"],
        '"a"b,c': None,
        'a,"b': None,
        '"",' * 20_000 + "z": [""] * 20_000 + ["z"],
    }
    assert parse_values(spark, parse_csv_fields, list(expected)) == expected


@pytest.mark.parametrize(
    "text",
    ["2026-3-1", "20260301", "2026-02-30", "../2026-03-01", datetime(2026, 3, 1)],
)
def test_batch_dates_are_validated(text):
    with pytest.raises(ValueError):
        batch_date(text)


def test_drops_orders_with_missing_keys_or_invalid_quantity(spark):
    raw_df = make_raw_df(
        spark,
        "orders",
        {"order_id": "whole"},
        {"order_id": "fraction", "quantity": "1.5"},
        {"order_id": "no product", "product_id": "NA"},
        {"order_id": "return", "quantity": "-1"},
        {"order_id": "nearly", "quantity": "0.9999"},
        {"order_id": "not a number", "quantity": "NaN"},
        {"order_id": "no customer", "customer_id": ""},
        {"order_id": "null"},
    )
    assert values(clean_orders(raw_df), "order_id") == [
        "fraction",
        "no product",
        "whole",
    ]


def test_line_total_and_order_date_are_derived(spark):
    raw_df = make_raw_df(
        spark,
        "orders",
        {"quantity": "3", "order_ts": "2026-02-14 23:59:59"},
        {"order_id": "O2", "unit_price": None, "order_ts": "N/A"},
    )
    assert values(clean_orders(raw_df), "line_total", "order_id") == [30.0, None]
    assert values(clean_orders(raw_df), "order_date", "order_id") == [
        "2026-02-14",
        None,
    ]


def test_invalid_statuses_map_to_unknown(spark):
    statuses = ["COMPLETED", "CANCELLED", None, "completed", "COMPLETED "]
    raw_df = make_raw_df(
        spark,
        "orders",
        *[{"order_id": f"O{n}", "status": status} for n, status in enumerate(statuses)],
    )
    assert (
        values(clean_orders(raw_df), "status", "order_id")
        == ["COMPLETED", "CANCELLED"] + ["UNKNOWN"] * 3
    )


def test_deduplication_keeps_first_valid_row_per_batch_date(spark):
    duplicates = [
        {"quantity": "-1"},
        {"quantity": "2"},
        {"quantity": "3"},
        {"quantity": "4", "batch_date": DAY_2},
    ]
    shuffled_df = (
        make_raw_df(spark, "orders", *duplicates)
        .repartition(3)
        .sortWithinPartitions(F.desc("row_seq"))
    )
    assert values(clean_orders(shuffled_df), "quantity") == [2.0, 4.0]


def test_cleaning_rules_are_configurable(spark):
    rules = replace(
        DEFAULT_RULES,
        drop_null_columns=(),
        valid_status_values=("REFUNDED",),
        min_quantity=-1,
    )
    raw_df = make_raw_df(
        spark,
        "orders",
        {"customer_id": None, "quantity": "-1", "status": "REFUNDED"},
        {"order_id": "O2"},
    )
    assert values(clean_orders(raw_df, rules), "status") == ["REFUNDED", "UNKNOWN"]


def test_typed_and_extra_columns_are_accepted(spark):
    columns = {"quantity": F.lit(3), "unit_price": F.lit(2.5), "note": F.lit("x")}
    raw_df = make_raw_df(spark, "orders", {}).withColumns(columns)
    assert clean_orders(raw_df).select("line_total", "note").first() == (7.5, "x")


def test_customers_are_standardised_and_deduplicated(spark):
    raw_df = make_raw_df(
        spark,
        "customers",
        {"customer_id": "007", "email": " ÅSA@SHOP.EXAMPLE\u3000", "city": "NA"},
        {"customer_id": "007", "city": "Bergen"},
        {"customer_id": "8", "email": None, "city": " \t"},
        {"customer_id": None, "city": "\u00a0Oslo\x1f"},
        {"customer_id": "NULL", "city": "Bergen"},
    )
    assert clean_dimension(raw_df, "customers").orderBy("row_seq").select(
        "customer_id", "email", "city"
    ).collect() == [
        ("007", "åsa@shop.example", "UNKNOWN"),
        ("8", None, ""),
        (None, "ana@shop.example", "Oslo"),
    ]


def test_product_cleaning_preserves_name_case_and_category(spark):
    raw_df = make_raw_df(
        spark,
        "products",
        {"product_name": "\u2003Big  Pan ", "category": " x", "unit_price": "free"},
        {},
    )
    cleaned_df = clean_dimension(raw_df, "products").select(
        "product_name", "category", "unit_price"
    )
    assert cleaned_df.collect() == [("Big  Pan", " x", None)]
