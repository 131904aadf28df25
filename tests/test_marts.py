"""Test the data marts' aggregations and sort order."""

from orderlake.plans import steps
from orderlake.plans.cleaning import clean_dimension, clean_orders
from orderlake.plans.marts import CUSTOMER_VALUE, DAILY_SALES, TOP_PRODUCTS
from orderlake.plans.queries import (
    customer_lifetime_value,
    daily_sales_summary,
    top_products,
)
from orderlake.plans.star import enrich, is_sale
from tests.builders import DAY_2, make_raw_df, values
from tests.comparison import records

TWO_DAY_OVERRIDES = ({}, {"batch_date": DAY_2})


def sales(spark, orders, customers=TWO_DAY_OVERRIDES, products=TWO_DAY_OVERRIDES):
    snapshots = {"customers": customers, "products": products}
    dimensions = {
        name: clean_dimension(make_raw_df(spark, name, *rows), name)
        for name, rows in snapshots.items()
    }
    return enrich(
        clean_orders(make_raw_df(spark, "orders", *orders)), dimensions
    ).filter(is_sale())


def test_each_mart_excludes_rows_unmatched_in_its_dimension(spark):
    sales_df = sales(
        spark,
        [
            {"product_id": "unlisted"},
            {"order_id": "O2", "customer_id": "unlisted", "quantity": "5"},
        ],
    )
    assert values(sales_df, "city", "order_id") == ["Oslo", None]
    assert values(CUSTOMER_VALUE.build(sales_df), "lifetime_revenue") == [20.0]
    assert values(DAILY_SALES.build(sales_df), "total_revenue") == [50.0]
    assert values(TOP_PRODUCTS.build(sales_df), "total_revenue") == [50.0]


def test_product_join_is_null_safe(spark):
    sales_df = sales(
        spark, [{"product_id": None}], products=[{"product_id": "", "category": "Misc"}]
    )
    assert values(sales_df, "category") == ["Misc"]


def test_order_with_null_price_and_timestamp_is_counted(spark):
    sales_df = sales(spark, [{"unit_price": None, "order_ts": None}])
    assert DAILY_SALES.build(sales_df).collect() == [(None, "Kitchen", 0.0, 1, 2.0)]
    assert CUSTOMER_VALUE.build(sales_df).first()[3:] == (0.0, 1, None, None)


def test_resent_order_counts_twice_in_revenue_and_once_in_order_count(spark):
    assert DAILY_SALES.build(sales(spark, TWO_DAY_OVERRIDES)).collect() == [
        ("2026-03-02", "Kitchen", 40.0, 1, 4.0)
    ]


def test_customer_with_city_change_has_one_row_per_city(spark):
    sales_df = sales(
        spark,
        TWO_DAY_OVERRIDES,
        customers=[{}, {"batch_date": DAY_2, "city": "Bergen"}],
    )
    assert values(CUSTOMER_VALUE.build(sales_df), "city") == ["Bergen", "Oslo"]


def test_sums_are_exact(spark):
    sales_df = sales(
        spark,
        [
            {"order_id": f"O{n}", "quantity": "1", "unit_price": "0.1"}
            for n in range(30)
        ],
    )
    assert values(TOP_PRODUCTS.build(sales_df), "total_revenue") == [3.0]


def test_results_are_sorted(spark, odd_tables):
    for query in (daily_sales_summary, steps.sort_by_keys):
        sort_keys = [
            (row[0] is None, row[0] or "", row[1])
            for row in records(query(spark, odd_tables))
        ]
        assert sort_keys == sorted(sort_keys)
    for query, revenue_index in (
        (customer_lifetime_value, 3),
        (top_products, 3),
        (steps.sort_by_revenue, 2),
    ):
        revenues = [row[revenue_index] for row in records(query(spark, odd_tables))]
        assert revenues == sorted(revenues, reverse=True)
