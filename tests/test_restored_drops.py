"""Test that writing large drops preserves row order and shuffles only when the input layout requires it."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from orderlake.sources.drops import DropZone
from tests.builders import DAY_1, DAY_2
from tests.test_data_movement import get_query_plan

PARTITION_POSITIONS = [[3 * i + 2, 3 * i, 3 * i + 1] for i in reversed(range(12))]


@pytest.fixture
def shuffled(monkeypatch):
    """Treat every drop as large and record whether each CSV write involved a shuffle."""
    shuffle_flags = []
    original_csv = DataFrameWriter.csv

    def spy(writer, path):
        shuffle_flags.append(") Exchange" in get_query_plan(writer._df))
        original_csv(writer, path)

    monkeypatch.setattr("orderlake.sources.drops.MAX_UNCOMPRESSED_ROWS", 0)
    monkeypatch.setattr(DataFrameWriter, "csv", spy)
    return shuffle_flags


def archive(spark, directory, positions_by_file):
    directory.mkdir()
    for file_index, positions in enumerate(positions_by_file):
        rows = [
            {"row_seq": pos, "batch_date": day, "id": f"O{pos}"}
            for pos in positions
            for day in (DAY_2, DAY_1)
        ]
        pq.write_table(pa.Table.from_pylist(rows), directory / f"{file_index}.parquet")
    return spark.read.parquet(str(directory))


def assert_restored(df, directory, expected_positions):
    DropZone(df.sparkSession, str(directory)).write("orders", df)
    for day in (DAY_1, DAY_2):
        parts = [
            gzip.decompress(part.read_bytes()).split()
            for part in sorted(directory.glob(f"{day}/orders.csv/part-*"))
        ]
        assert {part[0] for part in parts} == {b"id"}
        assert [line.decode() for part in parts for line in part[1:]] == [
            f"O{pos}" for pos in expected_positions
        ]
    assert not list(directory.glob("_*/**/part-*"))


@pytest.mark.parametrize(
    ("files", "places", "sorts"),
    [
        (PARTITION_POSITIONS, range(36), False),
        ([[5, 5, 1], [10**15]], [1, 5, 5, 10**15], False),
        ([[0, 2], [1, 3]], range(4), True),
        ([[0, 1], [2, None]], [None, 0, 1, 2], True),
    ],
)
def test_drop_write_shuffles_only_interleaved_files(
    spark, tmp_path, shuffled, files, places, sorts
):
    assert_restored(
        archive(spark, tmp_path / "archive", files), tmp_path / "raw", places
    )
    assert shuffled[-1] == sorts


def test_drop_write_preserves_order_when_second_scan_is_partitioned_differently(
    spark, tmp_path, shuffled, set_conf, monkeypatch
):
    original_csv = DataFrameWriter.csv

    def write_in_single_task(writer, path):
        set_conf("spark.sql.files.minPartitionNum", "1")
        original_csv(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", write_in_single_task)
    assert_restored(
        archive(spark, tmp_path / "archive", PARTITION_POSITIONS),
        tmp_path / "raw",
        range(36),
    )
    assert shuffled == [False, True]


def test_drop_write_sorts_joined_rows(spark, tmp_path, shuffled):
    all_df = archive(spark, tmp_path / "all", PARTITION_POSITIONS)
    subset_df = archive(spark, tmp_path / "wanted", [[7, 30, 2]])
    assert_restored(
        all_df.join(subset_df, all_df.columns), tmp_path / "raw", [2, 7, 30]
    )
    assert shuffled == [True]
