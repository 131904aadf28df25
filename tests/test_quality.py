"""Test the data quality checks and the quality gate."""

import math

import pytest

from orderlake.config import Check
from orderlake.quality.checks import run_checks
from orderlake.session import create_local_df
from tests.builders import DAY_1, values


def silver(spark, facts, customers=()):
    fact_schema = "batch_date date, order_id string, customer_id string, product_id string, quantity double"
    return {
        "fact_orders": create_local_df(spark, facts, fact_schema),
        "dim_customers": create_local_df(
            spark, customers, "batch_date date, customer_id string"
        ),
    }


def test_each_check_type_counts_violations(spark):
    rows = zip(
        [DAY_1] * 5,
        ["a", "a", "a", None, None],
        [0.0, -1.0, 7.0, None, math.nan],
        strict=True,
    )
    checks = [
        Check("t", "not_null", ("amount",)),
        Check("t", "unique", ("label",)),
        Check("t", "positive", ("amount",), tolerance=0.4),
        Check("t", "at_most", ("amount",), limit=6),
        Check("t", "one_of", ("label",), values=("a",)),
    ]
    report_df = run_checks(
        {
            "t": create_local_df(
                spark, rows, "batch_date date, label string, amount double"
            )
        },
        checks,
    )
    assert values(report_df, "violations", "check_no") == [2, 3, 2, 1, 0]
    assert values(report_df, "passed", "check_no") == [False, False, True, False, True]
