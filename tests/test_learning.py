"""Test model accuracy on the holdout week and check for data leakage from that week."""

import shutil
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from orderlake.learning import queries
from orderlake.learning.cancellation import CancellationModel
from orderlake.learning.categories import predict_categories
from orderlake.learning.forecasts import (
    HALF_LIVES,
    forecast_customer_value,
    forecast_demand,
)
from orderlake.learning.models import LogisticModel
from orderlake.learning.recommendations import recommend_products
from orderlake.learning.rule_suggestions import suggest_checks
from orderlake.learning.segments import SegmentModel
from orderlake.plans.cleaning import clean_orders
from orderlake.plans.star import LandingStar
from orderlake.schemas import DIMENSIONS
from orderlake.session import materialize, create_local_df
from orderlake.specs import load_sql_spec
from tests.builders import DAY_1, make_raw_df, values
from tests.comparison import assert_same_rows, records, run_sql
from tests.odd_tables import DAYS


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(labels, scores):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def split_sales(spark, tables_dir):
    sales_pdf = run_sql(load_sql_spec("sales"), tables_dir).to_pandas()
    cutoff_date = LandingStar(spark, tables_dir).cut_day()
    sales_pdf["days_ahead"] = (
        pd.to_datetime(sales_pdf.order_day) - pd.Timestamp(cutoff_date)
    ).dt.days
    return sales_pdf, sales_pdf[sales_pdf.batch_date <= cutoff_date], cutoff_date


@pytest.fixture(scope="module")
def other_future(odd_tables, tmp_path_factory):
    """Return a copy of the edge-case tables with the order statuses permuted within the holdout week."""
    tables_dir = shutil.copytree(
        odd_tables, tmp_path_factory.mktemp("other-future"), dirs_exist_ok=True
    )
    table = pq.read_table(tables_dir / "landing_orders.parquet")
    rows = table.to_pylist()
    holdout_rows = [
        row for row in rows if row["batch_date"] > DAYS[-1] - timedelta(days=7)
    ]
    for row, status in zip(
        holdout_rows, [row["status"] for row in reversed(holdout_rows)], strict=True
    ):
        row["status"] = status
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), tables_dir / "landing_orders.parquet"
    )
    return str(tables_dir)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.churn_prediction, "churned"),
        (queries.cancellation_risk, "status"),
        (queries.product_demand_forecast, "actual_units"),
        (queries.customer_value_forecast, "actual_revenue"),
        (queries.product_recommendations, ""),
    ],
)
def test_predictions_have_no_nulls_or_holdout_leakage(
    spark, odd_tables, other_future, query, outcome
):
    predictions = records(query(spark, odd_tables).drop(outcome))
    assert predictions and not pd.DataFrame(predictions).isna().any(axis=None)
    assert_same_rows(query(spark, other_future).drop(outcome), predictions)


def test_identical_customers_share_one_segment(spark, tmp_path):
    customers_df = create_local_df(
        spark, [(1, 2, -3.0)] * 3, "recency_days int, frequency long, monetary double"
    )
    SegmentModel(spark, tmp_path).fit(customers_df)
    assert values(SegmentModel(spark, tmp_path).assign(customers_df), "segment") == [
        0,
        0,
        0,
    ]


def test_logistic_model_handles_single_class_training_data(spark):
    train_df = create_local_df(spark, [(1.0, True)] * 8, "x double, left boolean")
    assert train_df.select(
        LogisticModel.fit(train_df, ["x"], "left").probability()
    ).first()[0] == pytest.approx(0.9)


def test_cancellation_model_stays_calibrated_without_last_training_week(
    spark, medium_tables, tmp_path
):
    star = LandingStar(spark, medium_tables)
    model = CancellationModel(spark, tmp_path)
    facts_df = materialize(star.enrich(star.unique_orders(newest=False), *DIMENSIONS))
    cutoff_date = star.cut_day()
    model.fit(
        facts_df.where(facts_df.batch_date <= cutoff_date - timedelta(days=7)),
        cutoff_date,
    )
    scored_pdf = to_pandas(
        model.score(
            facts_df.where(
                (facts_df.batch_date > cutoff_date) & (facts_df.status != "UNKNOWN")
            )
        )
    )
    assert scored_pdf.cancel_probability.mean() == pytest.approx(
        (scored_pdf.status == "CANCELLED").mean(), abs=0.05
    )


@pytest.mark.parametrize("forecast", [forecast_demand, forecast_customer_value])
def test_ninety_day_old_sale_affects_forecast(spark, forecast):
    def make_sale(key, days_ago, quantity):
        day = DAY_1 - timedelta(days=days_ago)
        ids = dict.fromkeys(["order_id", "customer_id", "product_id"], key)
        return ids | {"batch_date": day, "order_ts": str(day), "quantity": quantity}

    sales = [
        make_sale("less", 90, "1"),
        make_sale("less", 0, "1"),
        make_sale("more", 90, "5000"),
        make_sale("more", 0, "1"),
    ]
    forecast_pdf = to_pandas(
        forecast(clean_orders(make_raw_df(spark, "orders", *sales)), DAY_1)
    )
    low_total, high_total = (
        forecast_pdf.iloc[:, -1].groupby(forecast_pdf.iloc[:, 0]).sum()
    )
    weights = [0.5 ** (90 / half_life) for half_life in HALF_LIVES]
    assert high_total / low_total in [
        pytest.approx((1 + 5000 * weight) / (1 + weight), rel=1e-5)
        for weight in weights
    ]


def test_heavy_buyer_is_recommended_remaining_unpurchased_products(spark):
    purchases = (
        [("all", number) for number in range(15)]
        + [("most", number) for number in range(13)]
        + [("one", 0)]
    )
    sales_df = create_local_df(spark, purchases, "customer_id string, product_id int")
    sales_df = sales_df.selectExpr(
        "*", "TIMESTAMP_NTZ '2026-03-02 09:30:00' AS order_ts"
    )
    recs_by_customer = (
        to_pandas(recommend_products(sales_df))
        .sort_values("position")
        .groupby("customer_id")
    )
    assert recs_by_customer.product_id.agg(list).to_dict() == {
        "most": [13, 14],
        "one": list(range(1, 11)),
    }
    assert recs_by_customer.position.agg(list)["one"] == list(range(1, 11))


def test_categories_are_predicted_from_names(spark, large_tables):
    labelled_pdf = to_pandas(
        queries.product_category_imputation(spark, large_tables)
    ).dropna()
    assert (labelled_pdf.category == labelled_pdf.predicted_category).mean() >= 0.7


def test_category_prediction_excludes_own_label(spark):
    schema = "product_id int, product_name string, category string"
    products = [
        (1, "Red Rake", "Garden"),
        (2, "BIG RAKE", "Garden"),
        (3, "rake", None),
        (4, "Unique Whisk", "Kitchen"),
        (5, "whisk", None),
        (6, None, "Toys"),
        (7, "", None),
    ]
    predicted = values(
        predict_categories(create_local_df(spark, products, schema)),
        "predicted_category",
        "product_id",
    )
    assert predicted == [
        "Garden",
        "Garden",
        "Garden",
        "Garden",
        "Kitchen",
        None,
        "Garden",
    ]
    assert values(
        predict_categories(create_local_df(spark, products[:1], schema)),
        "predicted_category",
    ) == [None]


def test_price_errors_and_bulk_orders_are_flagged(spark, large_tables):
    orders_pdf = to_pandas(queries.order_anomaly_scores(spark, large_tables))
    mispriced_pdf = orders_pdf[orders_pdf.unit_price > 50 * orders_pdf.list_price]
    bulk_pdf = orders_pdf[orders_pdf.quantity >= 100]
    assert (
        len(mispriced_pdf)
        and mispriced_pdf.flagged.all()
        and set(mispriced_pdf.reason) == {"markup_for_product"}
    )
    assert len(bulk_pdf) and bulk_pdf.flagged.all()
    assert orders_pdf.flagged.mean() < 0.02 and orders_pdf.anomaly_score.notna().all()


@pytest.mark.parametrize(("days", "objection"), [(5, None), (4, "untested")])
def test_suggests_one_of_check_for_twenty_values_and_reports_rejected_checks(
    spark, days, objection
):
    rows = [
        (day, f"size {number % 20}", None)
        for day in DAYS[:days]
        for number in range(100)
    ]
    df = create_local_df(spark, rows, "batch_date date, size string, note string")
    suggestions = {
        (row.column_name, row.check_name): row
        for row in suggest_checks({"t": df}, DAYS[:days]).collect()
    }
    one_of_check = suggestions["size", "one_of"]
    not_null_check = suggestions["note", "not_null"]
    assert (
        len(one_of_check.allowed_values),
        one_of_check.recommended,
        one_of_check.rejected_because,
    ) == (20, not objection, objection)
    assert (not_null_check.recommended, not_null_check.rejected_because) == (
        False,
        "too_often_broken",
    )
