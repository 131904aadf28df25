"""Test that large loads are partitioned through compressed buckets and produce the same tables as small loads."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlake.config import Check
from orderlake.learning.rule_suggestions import suggest_checks
from orderlake.operators.day_layout import DatePartitionLayout
from orderlake.quality.checks import run_checks
from orderlake.sources.buckets import find_bucket_labels, temporary_bucket_store
from tests.builders import DAY_1, DAY_2, make_raw_df, values
from tests.comparison import assert_same_rows
from tests.test_data_movement import QUERIES, count_shuffles_with_column


@pytest.fixture
def fact_shuffles(monkeypatch):
    """Treat every load as large and collect the shuffle counts of the order tables written."""
    shuffle_counts = set()
    original_parquet = DataFrameWriter.parquet

    def spy(writer, path, **options):
        if {"order_ts", "line_total"} <= set(
            writer._df.columns
        ) and "order_week" not in writer._df.columns:
            shuffle_counts.add(count_shuffles_with_column("order_ts", writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr("orderlake.operators.day_layout.MIN_ROWS_PER_FILE", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return shuffle_counts


@pytest.fixture
def buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("orderlake.operators.day_layout.MIN_ROWS_PER_FILE", 0)
    with temporary_bucket_store(spark, tmp_path / "buckets") as bucket_store:
        yield bucket_store


def test_bucket_store_accepts_special_column_names_and_cleans_up(spark, tmp_path):
    with temporary_bucket_store(spark, tmp_path / "some buckets") as bucket_store:
        bucketed_df = bucket_store.deal(
            spark.range(3).selectExpr("id", "-id AS `a, b.c`"), "id", 2
        )
        assert bucketed_df.columns == ["id", "a, b.c"]
        assert sorted(bucketed_df.collect()) == [(0, 0), (1, -1), (2, -2)]
    assert list(tmp_path.iterdir()) == []
    assert spark.catalog.listTables(pattern="buckets_*") == []


def test_bucket_labels_hash_to_distinct_buckets(spark):
    labels_df = spark.range(1).select(F.explode(F.lit(find_bucket_labels(spark, 50))))
    assert labels_df.selectExpr("pmod(hash(col), 50)").distinct().count() == 50


def test_layout_falls_back_to_shuffle_when_dates_span_all_partitions(
    spark, buckets, monkeypatch
):
    monkeypatch.setattr("orderlake.operators.day_layout.MIN_ROWS_PER_FILE", 50)
    clustered_df, scattered_df = (
        spark.range(0, 400, numPartitions=4).selectExpr(
            f"date_from_unix_date(int({day_expr})) AS batch_date"
        )
        for day_expr in ("id div 100", "id % 4")
    )
    assert [
        DatePartitionLayout(df, 100, buckets).buckets
        for df in (clustered_df, scattered_df)
    ] == [buckets, None]


def test_duplicates_are_counted_per_bucket_without_shuffling_ids(
    spark, buckets, monkeypatch
):
    monkeypatch.setattr("orderlake.quality.checks.ROWS_PER_SLICE", 2)
    orders = [
        {"order_id": order_id} for order_id in ("A", "B", "A", None, None, "C", "A")
    ]
    tables = {
        "orders": make_raw_df(
            spark, "orders", *orders, {"order_id": "A", "batch_date": DAY_2}
        )
    }
    checks = [Check("orders", kind, ("order_id",)) for kind in ("unique", "not_null")]
    report_df = run_checks(tables, checks, buckets=buckets)
    expected = [
        (DAY_1, "unique", 7, 3),
        (DAY_1, "not_null", 7, 2),
        (DAY_2, "unique", 1, 0),
        (DAY_2, "not_null", 1, 0),
    ]
    assert_same_rows(
        report_df.select("batch_date", "check_name", "checked_rows", "violations"),
        expected,
    )
    assert count_shuffles_with_column("order_id", report_df) == 0


@pytest.mark.parametrize(
    "name",
    [
        "order_history_compaction",
    ],
)
def test_large_load_does_not_shuffle_orders(spark, small_tables, fact_shuffles, name):
    assert not QUERIES[name](spark, small_tables).isEmpty()
    assert fact_shuffles == {0}


def test_suggested_unique_checks_are_evaluated_without_shuffling_values(
    spark, monkeypatch, checkpoints
):
    monkeypatch.setattr("orderlake.operators.day_layout.MIN_ROWS_PER_FILE", 0)
    coupons_df = spark.range(500).selectExpr(
        f"DATE '{DAY_1}' + int(id % 5) AS batch_date", "string(least(id, 494)) AS code"
    )
    suggestions_df = suggest_checks(
        {"coupons": coupons_df},
        values(coupons_df.select("batch_date").distinct(), "batch_date"),
    )
    assert {
        count_shuffles_with_column("code", df) for df in (*checkpoints, suggestions_df)
    } == {0}
    unique_checks_df = suggestions_df.filter("check_name = 'unique'")
    assert unique_checks_df.select(
        "column_name", "tolerance", "held_out_failures"
    ).collect() == [("code", 0.0, 1)]
