"""Tests for analytics and data quality queries using small synthetic datasets and hand-calculated results."""

from datetime import timedelta

from orderlake.analytics import queries as analytics
from orderlake.quality import queries as quality
from tests.builders import DAY_1, DAY_2, DAY_3, values, order_with_total
from tests.comparison import assert_same_rows


def day(offset):
    """Return the date `offset` days from the first batch date (Monday, 2 March)."""
    return DAY_1 + timedelta(days=offset)


def make_same_day_order(offset, **changes):
    """Return field overrides for an order that is placed and ingested on the same day."""
    return {"batch_date": day(offset), "order_ts": str(day(offset))} | changes


def test_category_leaders_report_previous_week_rank_outside_top_ten(spark, shop):
    product_ids = [f"P{i:02}" for i in range(11)]
    orders = [
        *({"product_id": product_id} for product_id in product_ids),
        {"product_id": "P10", "order_ts": str(day(7))},
    ]
    leaders_df = analytics.weekly_category_leaders(
        spark,
        shop(
            orders, products=[{"product_id": product_id} for product_id in product_ids]
        ),
    )
    tied_rows = [
        (DAY_1, "Kitchen", rank, product_id, 20.0, 1 / 11, None)
        for rank, product_id in enumerate(product_ids[:10], start=1)
    ]
    assert_same_rows(
        leaders_df, [*tied_rows, (day(7), "Kitchen", 1, "P10", 20.0, 1.0, 11)]
    )


def test_revenue_trend_zero_fills_missing_days_and_resets_running_total_monthly(
    spark, shop
):
    tables = shop(
        [make_same_day_order(-2), make_same_day_order(0, quantity="1")],
        products=[{"batch_date": day(-2)}, {}],
    )
    assert_same_rows(
        analytics.revenue_trend(spark, tables),
        [
            (day(-2), "Kitchen", 20.0, 20.0, 20.0, None),
            (day(-1), "Kitchen", 0.0, 10.0, 0.0, None),
            (day(0), "Kitchen", 10.0, 10.0, 10.0, None),
        ],
    )


def test_resent_order_restates_revenue_but_not_order_count(spark, shop):
    tables = shop(
        [{}, {"order_id": "O0", "batch_date": DAY_3}],
        products=[{}, {"batch_date": DAY_3}],
    )
    assert_same_rows(
        analytics.daily_sales_restatements(spark, tables),
        [
            ("2026-03-02", "Kitchen", DAY_1, 0, 20.0, 20.0, 1),
            ("2026-03-02", "Kitchen", DAY_3, 2, 20.0, 40.0, 1),
        ],
    )


def test_order_status_rates_use_status_and_attributes_from_latest_record(spark, shop):
    orders = [
        {},
        {},
        {"status": "CANCELLED"},
        {"order_id": "O0", "batch_date": DAY_2, "status": "lost"},
    ]
    assert_same_rows(
        analytics.order_status_rates(spark, shop(orders)),
        [
            ("Kitchen", "Oslo", 1, 1, 0, 0.5, 20.0, 0.0),
            (None, None, 0, 0, 1, None, 0.0, 20.0),
        ],
    )


def test_price_gaps_use_latest_non_null_list_price_as_of_order_date(spark, shop):
    products = [
        {},
        {"batch_date": DAY_2, "unit_price": None},
        {"batch_date": DAY_3, "unit_price": "9"},
    ]
    price_gaps_df = analytics.catalogue_price_gaps(
        spark, shop(map(make_same_day_order, [-1, 0, 1, 2]), products=products)
    )
    assert_same_rows(price_gaps_df, [("P1", 3, 2, 1, 8.0, 2.0)])


def test_repeat_purchase_gaps_deduplicate_same_day_purchases(spark, shop):
    orders = [
        *map(make_same_day_order, [0, 0, 1, 3, 6, 16]),
        make_same_day_order(2, customer_id="C2"),
    ]
    assert_same_rows(
        analytics.repeat_purchase_gaps(spark, shop(orders)), [("P1", 2, 1, 4, 4.0, 2.5)]
    )


def test_rolling_active_customers_transition_weekly_from_new_to_lapsed_to_returning(
    spark, shop
):
    new_counts = (1, 1, 0, 0, 0)
    lapsed_counts = (0, 0, 0, 0, 1)
    returning_counts = (1, 0, 0, 1, 0)
    expected = [
        (day(offset), *counts)
        for offset, counts in enumerate(
            [new_counts] * 7 + [lapsed_counts] * 7 + [returning_counts]
        )
    ]
    assert_same_rows(
        analytics.rolling_active_customers(
            spark, shop([make_same_day_order(0), make_same_day_order(14)])
        ),
        expected,
    )


def test_customer_is_lapsed_after_exactly_fourteen_inactive_days(spark, shop):
    orders = [
        make_same_day_order(-14),
        make_same_day_order(-13, customer_id="C2"),
        {"customer_id": "C3", "order_ts": None},
    ]
    dormant_df = analytics.dormant_customers(
        spark, shop(orders, [{"customer_id": f"C{i}"} for i in (1, 2, 3, 4)])
    )
    assert_same_rows(
        dormant_df.drop("email", "city"),
        [
            ("C1", "lapsed", "2026-02-16", 20.0),
            ("C3", "lapsed", None, 20.0),
            ("C4", "never_bought", None, 0.0),
        ],
    )


def test_signup_conversion_ignores_orders_before_signup(spark, shop):
    customers = [
        {"customer_id": f"C{i}", "signup_date": str(DAY_2)} for i in (1, 2, 3, 4)
    ]
    orders = [
        make_same_day_order(8),
        make_same_day_order(9, customer_id="C2"),
        make_same_day_order(0, customer_id="C3"),
    ]
    assert_same_rows(
        analytics.signup_conversion(spark, shop(orders, customers)),
        [(DAY_1, "Oslo", 4, 2, 1, 0.5, 7.5)],
    )


def test_net_revenue_subtracts_later_cancellations_and_returns(spark, shop):
    orders = [
        {},
        {"quantity": "4"},
        make_same_day_order(1, order_id="O0", status="CANCELLED"),
        make_same_day_order(1, quantity="-1"),
    ]
    assert_same_rows(
        analytics.product_net_revenue(spark, shop(orders)),
        [("P1", 4.0, 40.0, 1.0, 10.0, 30.0, 0.25)],
    )


def test_price_elasticity_is_minus_two_when_price_doubles_and_units_drop_to_a_quarter(
    spark, shop
):
    tables = shop(
        [make_same_day_order(0, quantity="8"), make_same_day_order(1)],
        products=[{}, {"batch_date": DAY_2, "unit_price": "24"}],
    )
    assert_same_rows(
        analytics.price_elasticity(spark, tables), [("Kitchen", 2, 1, 1, -2.0)]
    )


def test_identity_clusters_link_accounts_by_normalized_email_across_batches(
    spark, shop
):
    customers = [
        {},
        {"customer_id": "C2", "email": " ANA@shop.example"},
        {"customer_id": "C2", "email": "bo@shop.example", "batch_date": DAY_2},
        {"customer_id": "C3", "email": "bo@shop.example"},
        *({"customer_id": customer_id, "email": " "} for customer_id in ("C4", "C5")),
    ]
    clusters_df = analytics.customer_identity_clusters(
        spark, shop([{}, order_with_total(1, customer_id="C3")], customers)
    )
    linked_rows = [(customer_id, "C1", 3, 21.0) for customer_id in ("C1", "C2", "C3")]
    assert_same_rows(
        clusters_df, [*linked_rows, ("C4", "C4", 1, 0.0), ("C5", "C5", 1, 0.0)]
    )


def test_duplicate_conflicts_compare_raw_strings_and_treat_missing_values_as_equal(
    spark, shop
):
    duplicate_order = {"order_id": "O0"}
    orders = [
        duplicate_order,
        duplicate_order,
        duplicate_order | {"quantity": "2.0", "status": None},
    ]
    conflicts_df = quality.duplicate_conflicts(
        spark, shop(orders, [{"city": "NA"}, {"city": None}])
    )
    assert_same_rows(
        conflicts_df, [("orders", DAY_1, "O0", 3, 2, 0, "quantity,status")]
    )


def test_orphan_keys_are_checked_against_same_batch_dimensions(spark, shop):
    orders = [
        make_same_day_order(1, product_id=None),
        make_same_day_order(2, product_id=None, status="CANCELLED"),
        {"product_id": "p1"},
    ]
    assert_same_rows(
        quality.orphan_keys(spark, shop(orders)),
        [
            ("customer", "C1", 2, 20.0, DAY_2, DAY_3, True),
            ("product", "p1", 1, 20.0, DAY_1, DAY_1, False),
        ],
    )


def test_reconciliation_distinguishes_unmatched_product_from_null_category(spark, shop):
    orders = [
        order_with_total(1),
        order_with_total(2, product_id="unlisted"),
        order_with_total(4, product_id="P2"),
    ]
    reconciliation_df = quality.mart_reconciliation(
        spark, shop(orders, products=[{}, {"product_id": "P2", "category": None}])
    )
    assert_same_rows(
        reconciliation_df,
        [
            ("daily_sales_summary", DAY_1, 7.0, 1.0, 2.0, 4.0, 2),
            ("top_products", DAY_1, 7.0, 1.0, 2.0, 4.0, 2),
            ("customer_lifetime_value", DAY_1, 7.0, 7.0, 0.0, 0.0, 0),
        ],
    )


def test_volume_monitor_does_not_alert_at_exactly_half_or_double_baseline(spark, shop):
    orders = [
        make_same_day_order(offset)
        for offset, row_count in enumerate([4, 2, 6, 0, 1, 7])
        for _ in range(row_count)
    ]
    volumes_df = quality.batch_volume_monitor(spark, shop(orders)).filter(
        "table_name = 'orders'"
    )
    assert values(volumes_df, "verdict", "batch_date") == [
        "no_baseline",
        "ok",
        "ok",
        "missing",
        "low",
        "high",
    ]


def test_row_count_audit_counts_dropped_rows_under_first_failed_check_only(spark, shop):
    orders = [
        {"quantity": "0"},
        {"order_id": "O0"},
        {"order_id": "O0"},
        {"customer_id": "NA", "quantity": "0"},
    ]
    audit_df = quality.row_count_audit(
        spark, shop(orders, [{"customer_id": None}, {"customer_id": ""}])
    )
    assert_same_rows(
        audit_df,
        [
            ("orders", DAY_1, 4, 1, 1, 1, 1),
            ("customers", DAY_1, 2, 0, 0, 1, 1),
            ("products", DAY_1, 1, 0, 0, 0, 1),
        ],
    )


def test_column_profile_counts_code_points_and_breaks_mode_ties_by_smallest_value(
    spark, shop
):
    customers = [
        {"city": city} for city in ("Ås", "Ås", "Oslo", "Oslo", " Oslo", "NA", None)
    ]
    profile_df = quality.column_profile(spark, shop([], customers)).filter(
        "column_name = 'city'"
    )
    assert_same_rows(profile_df, [("customers", "city", 7, 2, 3, 1, 2, 5, "Oslo", 2)])


def test_order_mix_drift_uses_all_prior_batches_as_baseline(spark, shop):
    orders = [
        make_same_day_order(0),
        make_same_day_order(0),
        make_same_day_order(1),
        make_same_day_order(1, status="CANCELLED"),
        make_same_day_order(2, status="CANCELLED"),
    ]
    drift_df = quality.order_mix_drift(spark, shop(orders)).filter(
        "attribute = 'status'"
    )
    assert_same_rows(
        drift_df, [("status", DAY_2, 2, 2, 1, 0.5), ("status", DAY_3, 1, 4, 0, 0.75)]
    )
