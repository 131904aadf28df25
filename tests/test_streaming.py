"""Test streams under adversarial micro-batch splits and crashes. ``test_queries`` checks final results against SQL."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderlake.plans.marts import CUSTOMER_VALUE
from orderlake.session import get_shared_folder
from orderlake.sources.releases import Release
from orderlake.streaming import queries
from orderlake.streaming.aggregates import StreamingAggregateTable, build_streaming_mart
from orderlake.streaming.events import StatusChanges
from orderlake.streaming.feeds import Feed, run_available_now
from orderlake.streaming.layers import FactLog, StreamedFacts, bronze_writer
from orderlake.streaming.logs import IncrementLog
from orderlake.streaming.waiting import BufferedOrderJoin
from tests.builders import DAY_1, DAY_2, DAY_3, make_raw_df, values
from tests.comparison import assert_same_rows


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "feed", "orders")


@pytest.fixture
def crash_and_resume(spark, monkeypatch):
    """Return a helper that fails a job after a write but before the checkpoint commit, then restarts it."""

    def run(job, target_class, method_name):
        original_write = getattr(target_class, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise OSError("lost")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(target_class, method_name, write_then_fail)
            run_available_now(spark, job)
        run_available_now(spark, job)

    return run


def process_batch(feed, batch_df, *jobs):
    feed.deliver(batch_df)
    for job in jobs:
        run_available_now(feed.spark, job)


def test_file_with_old_modification_time_is_ingested(spark, feed, tmp_path):
    job = bronze_writer(feed, str(tmp_path / "bronze"))
    process_batch(feed, make_raw_df(spark, "orders", {}), job)
    feed.deliver(make_raw_df(spark, "orders", {"order_id": "O2"}))
    for file in (tmp_path / "feed").glob("*.parquet"):
        os.utime(file, (1e9, 1e9))
    run_available_now(spark, job)
    assert values(spark.read.parquet(str(tmp_path / "bronze")), "order_id") == [
        "O1",
        "O2",
    ]


def test_mart_is_up_to_date_after_each_batch_and_crash_recovery(
    spark, feed, tmp_path, crash_and_resume
):
    fact_log = FactLog(
        spark,
        tmp_path / "facts",
        {"customers": make_raw_df(spark, "customers", {}, {"batch_date": DAY_2})},
    )
    mart = StreamingAggregateTable(spark, tmp_path / "mart", CUSTOMER_VALUE.keys)
    silver_job = fact_log.writer(feed)
    gold_job = mart.writer(build_streaming_mart(fact_log.log.stream(), CUSTOMER_VALUE))
    late_order = {"batch_date": DAY_2, "order_id": "O2", "order_ts": "2025-01-01"}
    orders_df = make_raw_df(
        spark, "orders", {}, {"quantity": "50"}, {"batch_date": DAY_2}, late_order
    )

    process_batch(feed, orders_df.filter("row_seq = 0"), silver_job, gold_job)
    assert mart.read().first()[3:] == (20.0, 1, "2026-03-02", "2026-03-02")

    feed.deliver(orders_df.filter("row_seq > 0"))
    crash_and_resume(silver_job, IncrementLog, "append")
    crash_and_resume(gold_job, Release, "publish")
    assert [row[3:] for row in mart.read().collect()] == [
        (60.0, 2, "2025-01-01", "2026-03-02")
    ]


def test_batch_writes_only_changed_rows_and_uses_configured_state_partitions(
    spark, feed, tmp_path
):
    totals_table = StreamingAggregateTable(spark, tmp_path / "totals", ["customer_id"])
    job = totals_table.writer(feed.stream().groupBy("customer_id").count())
    for customer_ids in (range(50), [7], [7, 50]):
        feed.deliver(
            make_raw_df(
                spark,
                "orders",
                *[{"customer_id": str(customer_id)} for customer_id in customer_ids]
            )
        )
        run_available_now(spark, job, state_partitions=2)
    assert [
        pq.read_table(layer).num_rows
        for layer in sorted(tmp_path.glob("totals/_tier=0/*"))
    ] == [50, 1, 2]
    assert values(totals_table.read(), "count") == [1] * 50 + [3]
    assert len(list(tmp_path.glob("totals/_checkpoint/state/0/[0-9]"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_deduplication_keeps_earliest_valid_record_when_it_arrives_late(
    spark, feed, tmp_path, crash_and_resume
):
    silver_table = StreamedFacts(spark, tmp_path / "silver", {})
    orders_df = make_raw_df(
        spark, "orders", {"quantity": "none"}, {"quantity": "3"}, {"quantity": "7"}
    )
    process_batch(feed, orders_df.filter("row_seq = 2"), silver_table.writer(feed))
    assert values(silver_table.read(), "quantity") == [7.0]

    feed.deliver(orders_df.filter("row_seq < 2"))
    crash_and_resume(silver_table.writer(feed), Release, "publish")
    assert values(silver_table.read(), "quantity") == [3.0]
    assert values(silver_table.quarantine.read(), "reason") == ["unreadable_quantity"]


def test_status_changes_are_appended_exactly_once(
    spark, feed, tmp_path, crash_and_resume
):
    fact_log = FactLog(spark, tmp_path / "orders")
    changes = StatusChanges(spark, tmp_path / "changes")
    changes_job = changes.writer(fact_log.log.stream())
    resends = [
        {"batch_date": DAY_2, "status": "CANCELLED"},
        {"batch_date": DAY_3, "quantity": "3"},
    ]
    raw_df = make_raw_df(spark, "orders", {}, *resends)
    process_batch(
        feed, raw_df.filter("row_seq < 2"), fact_log.writer(feed), changes_job
    )
    process_batch(feed, raw_df.filter("row_seq = 2"), fact_log.writer(feed))
    crash_and_resume(changes_job, IncrementLog, "append")
    assert values(changes.events.read(), "revenue_change", "batch_date") == [
        -20.0,
        30.0,
    ]


def test_orders_are_buffered_until_customer_arrives_or_join_window_expires(
    spark, feed, tmp_path, crash_and_resume
):
    customer_feed = Feed(spark, tmp_path / "customers", "customers")
    join = BufferedOrderJoin(spark, tmp_path / "join")
    job = join.writer(feed, customer_feed)
    days = [DAY_1 + timedelta(days=offset) for offset in range(5)]

    def read_settled_orders():
        return join.settled.read().select("order_id", "wait_days")

    orders = [
        {"order_id": name, "customer_id": name}
        for name in ("prompt", "slow", "too late")
    ]
    process_batch(
        feed,
        make_raw_df(
            spark, "orders", *orders, {"order_id": "last", "batch_date": days[4]}
        ),
        job,
    )
    assert read_settled_orders().isEmpty()

    customers = [
        {"customer_id": "prompt"},
        {"customer_id": "prompt", "batch_date": days[3]},
    ]
    process_batch(customer_feed, make_raw_df(spark, "customers", *customers), job)
    assert_same_rows(read_settled_orders(), [("prompt", 0)])

    customers = [
        {"customer_id": "slow", "batch_date": days[3]},
        {"customer_id": "too late", "batch_date": days[4]},
    ]
    customer_feed.deliver(make_raw_df(spark, "customers", *customers))
    crash_and_resume(job, IncrementLog, "append")
    assert_same_rows(
        read_settled_orders(), [("prompt", 0), ("slow", 3), ("too late", None)]
    )

    join.finish()
    join.finish()
    assert_same_rows(
        read_settled_orders(),
        [("prompt", 0), ("slow", 3), ("too late", None), ("last", None)],
    )


@pytest.fixture
def unconfigured_cluster(spark, set_conf, monkeypatch):
    """Simulate a cluster session with a fake master URL and no shuffle partition setting."""
    get_shared_folder(spark)
    set_conf("spark.sql.shuffle.partitions", "3")
    spark.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.example:7077")


def test_default_state_partitions_leave_headroom_on_small_cluster(
    spark, feed, tmp_path, unconfigured_cluster
):
    totals_table = StreamingAggregateTable(spark, tmp_path / "totals", ["customer_id"])
    process_batch(
        feed,
        make_raw_df(spark, "orders", {}, {}),
        totals_table.writer(feed.stream().groupBy("customer_id").count()),
    )
    assert values(totals_table.read(), "count") == [2]
    assert len(list(tmp_path.glob("totals/_checkpoint/state/0/[0-9]*"))) == 48
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_bronze_ingest_runs_on_unconfigured_cluster(spark, shop, unconfigured_cluster):
    assert values(queries.stream_bronze_ingest(spark, shop([{}, {}])), "order_id") == [
        "O0",
        "O1",
    ]
