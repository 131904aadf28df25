"""Test the invariants of the maintenance jobs. All personal data is synthetic."""

import pyarrow.parquet as pq
import pytest
from orderlake.maintenance.compaction import (
    CompactionError,
    compact_by_week,
    describe_weeks,
)
from orderlake.maintenance.current_orders import CurrentOrders
from orderlake.maintenance.dimensions import CustomerHistory, repair_facts
from orderlake.plans.star import LandingStar
from orderlake.schemas import DIMENSIONS
from orderlake.sources.dated_table import DatePartitionedTable
from orderlake.sources.releases import ReleasedTable
from orderlake.specs import load_sql_spec
from tests.builders import values
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import DAYS


@pytest.fixture
def star(spark, odd_tables):
    return LandingStar(spark, odd_tables)


def test_upsert_write_volume_is_independent_of_table_size(spark, tmp_path):
    current_orders = CurrentOrders(spark, tmp_path)
    seen_files = set()
    rows_written = []
    for batch in range(20):
        date_expr = f"date_add(DATE '2026-03-01', {batch}) AS batch_date"
        current_orders.merge(
            spark.range(8 * batch, 8 * batch + 10).selectExpr(
                "id AS order_id", date_expr
            )
        )
        new_files = set(tmp_path.rglob("*.parquet")) - seen_files
        rows_written.append(sum(pq.read_metadata(file).num_rows for file in new_files))
        seen_files |= new_files
    # Every eighth batch also compacts the last eight batches, which contain 66 distinct orders.
    assert rows_written == [10] * 7 + [76] + [10] * 7 + [76] + [10] * 4
    order_counts = (
        current_orders.read()
        .selectExpr("count(*)", "count_if(batch_date > first_batch_date)")
        .first()
    )
    assert order_counts == (162, 38) and len(current_orders.read().inputFiles()) == 6


def test_customer_history_is_independent_of_snapshot_batching(spark, star, tmp_path):
    history = CustomerHistory(spark, tmp_path)
    customers_df = star.dimension("customers")
    dates = star.dates("customers")
    for batch_dates in (
        dates[:1],
        dates[1:2],
        dates[:6],
        dates[6:7],
        dates,
        dates[-1:],
    ):
        history.merge(customers_df, batch_dates)
    assert_matches_sql(history.read(), load_sql_spec("customer_history"), star.folder)
    with pytest.raises(ValueError, match="older"):
        history.merge(customers_df, "2020-01-01")


def test_repair_leaves_matched_rows_unchanged(star):
    facts_df = star.facts(*DIMENSIONS)
    repaired_df = repair_facts(
        star.orders(), {name: star.dimension(name) for name in DIMENSIONS}
    )
    assert repaired_df.count() == facts_df.count()
    assert (
        repaired_df.filter("NOT repaired")
        .select(*facts_df.columns)
        .exceptAll(facts_df)
        .isEmpty()
    )


def test_compaction_respects_target_file_size_and_rejects_incomplete_output(
    spark, star, tmp_path, monkeypatch
):
    daily_table = DatePartitionedTable(spark, tmp_path / "daily")
    daily_table.replace(star.orders(), DAYS)
    daily_files = daily_table.read().inputFiles()
    weekly_table = compact_by_week(
        daily_table, tmp_path / "weekly", target_file_bytes=8000
    )
    assert max(values(describe_weeks(weekly_table), "file_count")) > 1

    original_stage = ReleasedTable.stage
    monkeypatch.setattr(
        ReleasedTable,
        "stage",
        lambda table, df, replacing: original_stage(table, df.limit(5), replacing),
    )
    with pytest.raises(CompactionError):
        compact_by_week(daily_table, tmp_path / "weekly")
    assert_same_rows(weekly_table.read().drop("order_week"), daily_table.read())
    assert sorted(daily_table.read().inputFiles()) == sorted(daily_files)
