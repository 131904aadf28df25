"""Test the I/O and storage footprint of the streaming jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from orderlake.streaming import queries
from orderlake.streaming.feeds import Feed
from tests.builders import DAY_2, make_raw_df, values
from tests.test_data_movement import count_shuffles_with_column


def test_replay_writes_compressed_files_of_bounded_size_without_shuffle(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = []
    original_save = DataFrameWriter.save

    def spy(writer, *args, **kwargs):
        shuffle_counts.append(count_shuffles_with_column("order_ts", writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy)
    monkeypatch.setattr("orderlake.streaming.feeds.MAX_ROWS_PER_FILE", 2)
    orders_df = make_raw_df(spark, "orders", *[{}] * 6).coalesce(1)
    list(Feed(spark, tmp_path, "orders").replay(orders_df, increments=1))
    assert shuffle_counts == [0]
    assert [part.suffixes[-2] for part in tmp_path.rglob("part-*")] == [".zstd"] * 3


@pytest.mark.parametrize(
    ("name", "folders"),
    [
        ("stream_bronze_ingest", ["bronze-orders"]),
        ("stream_late_order_routing", ["routed-sales"]),
        (
            "stream_orders_await_customers",
            ["customers-feed", "waiting-orders/customers", "waiting-orders/settled"],
        ),
        ("stream_quality_monitor", ["orders-feed", "fault-counts"]),
        ("stream_status_changes", ["fact-log", "status-changes"]),
    ],
)
def test_streaming_tables_use_zstd_compression(
    spark, shop, tmp_path, monkeypatch, name, folders
):
    monkeypatch.setattr(
        queries, "new_workspace", lambda _, label: str(tmp_path / label)
    )
    getattr(queries, name)(
        spark,
        shop([{}, {"batch_date": DAY_2, "order_id": "O0", "status": "CANCELLED"}]),
    )
    for folder in folders:
        footers = [
            pq.read_metadata(part)
            for part in (tmp_path / folder).rglob("part-*.parquet")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_streamed_fact_read_deduplicates_only_orders_in_multiple_layers(
    spark, shop, capsys
):
    facts_df = queries.stream_silver_orders(
        spark, shop([{"quantity": "3"}, {}, {}, {"order_id": "O0", "quantity": "7"}])
    )
    assert values(facts_df, "quantity", "order_id") == [3.0, 2.0, 2.0]
    facts_df.explain()
    assert "LeftAnti" in capsys.readouterr().out
