"""Test reports on small synthetic datasets against hand-computed results. Most rows are boundary cases."""

from datetime import date, datetime, timedelta

import pytest

from orderlake.analytics import queries as analytics
from orderlake.maintenance.queries import product_change_feed
from orderlake.plans.queries import daily_sales_summary, top_products
from orderlake.quality import queries as quality
from orderlake.quality.audits import quarantine_orders
from orderlake.sources.dated_table import DatePartitionedTable
from orderlake.streaming import queries as streaming
from tests.builders import DAY_1, DAY_2, DAY_3, make_raw_df, values, order_with_total
from tests.comparison import assert_same_rows

NEXT_WEEK = DAY_1 + timedelta(days=7)


def at(*times_of_day):
    return [{"order_ts": f"2026-03-02 {time_of_day}"} for time_of_day in times_of_day]


def test_gap_of_exactly_thirty_minutes_continues_session(spark, shop):
    sessions_df = analytics.order_sessions(
        spark, shop(at("09:00", "09:30", "10:00:00.000001"))
    )
    assert_same_rows(
        sessions_df.select("session_no", "total_orders", "completed_revenue"),
        [(1, 2, 40.0), (2, 1, 20.0)],
    )


def test_repeat_order_after_exactly_sixty_seconds_is_double_submission(spark, shop):
    orders = [
        *at("09:00", "09:01", "09:02:00.5"),
        {"order_ts": "2026-03-02 09:00:10", "quantity": "3"},
    ]
    duplicates_df = analytics.double_submitted_orders(spark, shop(orders))
    assert_same_rows(
        duplicates_df.select("order_id", "previous_order_id", "gap_seconds"),
        [("O1", "O0", 60.0)],
    )


def test_return_matches_strictly_earlier_purchase_within_thirty_days(spark, shop):
    timestamps = ["2026-03-02 09:30", "2026-04-01 09:30", "2026-04-01 09:30:01"]
    matched_df = analytics.return_matching(
        spark, shop([{}, *({"quantity": "-1", "order_ts": ts} for ts in timestamps)])
    )
    assert values(matched_df, "purchase_id", "return_id") == [None, "O0", None]


def test_sale_is_late_when_delayed_more_than_three_days(spark, shop):
    orders = [
        {"batch_date": DAY_1 + timedelta(days=delay_days)} for delay_days in (0, 3, 4)
    ]
    assert_same_rows(
        streaming.stream_late_order_routing(spark, shop(orders)),
        [("2026-03-02", 2, 40.0, 1, 20.0, 4)],
    )


def test_sliding_window_includes_start_and_excludes_end(spark, shop):
    windows_df = streaming.stream_sliding_revenue(
        spark, shop(at("09:00", "09:59:59", "10:00"))
    )
    window_starts = [
        datetime(2026, 3, 2, 8, 15) + timedelta(minutes=15 * step) for step in range(8)
    ]
    assert_same_rows(
        windows_df.select("window_start", "sale_rows"),
        zip(window_starts, [1, 1, 1, 2, 2, 2, 2, 1], strict=True),
    )


def test_alert_fires_only_when_faulty_row_rate_exceeds_25_percent(spark, shop):
    faulty_order = {"quantity": "0", "status": "done"}
    orders = [
        {},
        {},
        {},
        faulty_order,
        *({"batch_date": DAY_2} | order for order in ({}, {}, faulty_order)),
    ]
    counts_df = streaming.stream_quality_monitor(spark, shop(orders))
    assert_same_rows(
        counts_df.select("rows_seen", "faulty_rows", "alert"),
        [(4, 1, False), (3, 1, True)],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark, shop):
    # The quartiles are 10.1 and 10.2, so the IQR fences are 9.6 and 10.7.
    totals = [9.599999, 9.6, *[10.1] * 8, *[10.2] * 9, 10.7, 10.700001]
    outliers_df = analytics.order_value_outliers(
        spark, shop(map(order_with_total, totals))
    )
    assert_same_rows(
        outliers_df.select("line_total", "side"),
        [(9.599999, "low"), (10.700001, "high")],
    )


def test_abc_class_ends_when_preceding_cumulative_share_reaches_threshold(spark, shop):
    orders = [
        order_with_total(total, product_id=f"P{total}")
        for total in (0.7, 0.1, 0.09, 0.06, 0.05, 0)
    ]
    assert values(
        analytics.product_abc_classes(spark, shop(orders)), "abc_class", "sales_rank"
    ) == list("AABBC")


def test_tied_customers_get_equal_rfm_scores(spark, shop):
    orders = [
        order_with_total(total, customer_id=f"C{i}")
        for i, total in enumerate([1, 2, 2, 2, 9])
    ]
    scores_df = analytics.customer_rfm_scores(spark, shop(orders))
    assert values(scores_df, "m_score", "customer_id") == [1, 2, 2, 2, 5]
    assert values(scores_df, "r_score") == values(scores_df, "f_score") == [1] * 5


def test_cube_distinguishes_null_values_from_subtotals(spark, shop):
    cube_df = analytics.sales_cube(
        spark, shop([order_with_total(1), order_with_total(2, customer_id="unlisted")])
    )
    assert_same_rows(
        cube_df.filter("level <= 1").select("level", "city", "revenue", "buyers"),
        [
            (0, "Oslo", 1.0, 1),
            (0, None, 2.0, 1),
            (1, None, 3.0, 2),
        ],
    )


def test_revenue_bridge_rounds_volume_effect_once_and_reconciles(spark, shop):
    next_week_fields = {"order_ts": str(NEXT_WEEK)}
    orders = [
        order_with_total(0.000001),
        order_with_total(0),
        order_with_total(5, **next_week_fields),
        order_with_total(7, product_id="P2"),
        order_with_total(3, product_id="P3", **next_week_fields),
    ]
    bridge_df = analytics.weekly_revenue_bridge(
        spark, shop(orders, products=[{"product_id": f"P{n}"} for n in (1, 2, 3)])
    )
    # Selling one unit fewer at an average price of 0.0000005 gives a volume effect that rounds away from zero.
    assert_same_rows(
        bridge_df,
        [
            (DAY_1, "Kitchen", 0.0, 7.000001, 0.0, 0.0, 7.000001, 0.0),
            (NEXT_WEEK, "Kitchen", 7.000001, 8.0, -0.000001, 5.0, 3.0, -7.0),
        ],
    )


def test_cohort_is_week_of_first_purchase(spark, shop):
    orders = [
        {},
        {"customer_id": "C2", "order_ts": "2026-03-08 23:59"},
        {"order_ts": "2026-03-09 00:00"},
    ]
    assert_same_rows(
        analytics.cohort_retention(spark, shop(orders)),
        [
            (DAY_1, 0, 2, 2, 1.0, 40.0),
            (DAY_1, 1, 2, 1, 0.5, 20.0),
        ],
    )


def test_cancelled_resend_reports_overstated_mart_revenue(spark, shop):
    orders = [{}, {"order_id": "O0", "batch_date": DAY_2, "status": "CANCELLED"}, {}]
    resends_df = quality.cross_batch_resends(spark, shop(orders))
    assert_same_rows(
        resends_df, [("O0", 2, DAY_1, DAY_2, "COMPLETED", "CANCELLED", 20.0, 0.0, 20.0)]
    )


def test_missing_product_snapshot_emits_no_deletes(spark, shop):
    products = [{}, {"product_id": "P2"}, {"batch_date": DAY_3, "unit_price": "13"}]
    changes_df = product_change_feed(spark, shop([], products=products)).filter(
        "batch_date > DATE '2026-03-02'"
    )
    assert_same_rows(
        [row[:3] for row in changes_df.collect()],
        [(DAY_3, "P1", "update"), (DAY_3, "P2", "delete")],
    )


def test_quarantine_rerun_overwrites_its_date_partition(spark, tmp_path):
    quarantine_table = DatePartitionedTable(spark, tmp_path)
    initial_df = make_raw_df(
        spark,
        "orders",
        {"quantity": "0"},
        {},
        {},
        {"batch_date": DAY_2, "customer_id": "NA"},
    )
    for _ in range(2):
        quarantine_table.replace(quarantine_orders(initial_df), [DAY_1, DAY_2])
    assert values(quarantine_table.read(), "row_seq") == [0, 2, 3]
    quarantine_table.replace(quarantine_orders(make_raw_df(spark, "orders", {})), DAY_1)
    assert values(quarantine_table.read(), "reason") == ["missing_customer_id"]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (daily_sales_summary, "total_revenue"),
        (top_products, "total_revenue"),
        (analytics.sales_cube, "revenue"),
        (analytics.revenue_trend, "month_to_date"),
        (analytics.product_abc_classes, "revenue"),
        (analytics.order_value_outliers, "line_total"),
        (analytics.customer_rfm_scores, "monetary"),
        (analytics.weekly_revenue_bridge, "revenue"),
        (quality.cross_batch_resends, "counted_revenue"),
        (quality.mart_reconciliation, "fact_revenue"),
    ],
)
def test_extreme_quantity_is_included_without_overflow(spark, shop, query, column):
    orders = [
        {"quantity": "1e40"},
        {"order_id": "O0", "batch_date": date(2026, 3, 1)},
        *[{}] * 20,
    ]
    assert max(values(query(spark, shop(orders)), column)) == pytest.approx(1e41)
