"""Test file sources and stored tables. The edge-case and malformed file contents are synthetic."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.session import create_local_df
from orderlake.sources import csv_records
from orderlake.sources.csv_files import export_csv, read_csv_with_positions
from orderlake.sources.dated_table import DatePartitionedTable
from orderlake.sources.drops import DropZone
from orderlake.sources.file_order import with_record_numbers
from orderlake.sources.order_files import (
    MalformedFileError,
    OrderFiles,
    parse_stored_headers,
    write_order_files,
)
from orderlake.sources.releases import ReleasedTable
from tests.builders import DAY_1, DAY_2, DAY_3, make_raw_df, values, write_drop
from tests.comparison import assert_same_rows, records


def generate_csv_edge_cases(count):
    """Generate random strings from characters that CSV parsers often mishandle."""
    rng = random.Random(3)
    return [
        "".join(
            rng.choices("a ,\"\\\n\r\t#'é😀\u2028\x00\ufeff", k=rng.randrange(1, 7))
        )
        for _ in range(count)
    ]


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@pytest.fixture
def large_files(monkeypatch, set_conf):
    """Treat every file as large and read it in small input splits."""
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 0)
    set_conf("spark.sql.files.maxPartitionBytes", "3000")


@pytest.fixture(params=["small", "large"])
def any_file_size(request):
    if request.param == "large":
        request.getfixturevalue("large_files")


def test_drop_round_trip_preserves_special_characters_and_order(
    spark, tmp_path, any_file_size
):
    texts = generate_csv_edge_cases(600)
    drop_zone = DropZone(spark, tmp_path)
    first_and_last_column_values = [
        {"customer_id": text, "signup_date": text} for text in texts
    ]
    drop_zone.write(
        "customers", make_raw_df(spark, "customers", *first_and_last_column_values)
    )
    df = drop_zone.read("customers", [DAY_1])
    assert (
        values(df, "customer_id", "row_seq")
        == values(df, "signup_date", "row_seq")
        == texts
    )


def test_file_order_is_preserved_across_splits(spark, tmp_path, set_conf, large_files):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    write_drop(
        tmp_path, DAY_1, "orders", *[{"order_id": str(i)} for i in range(1, 401)]
    )
    df = DropZone(spark, tmp_path / "raw").read("orders", [DAY_1])
    assert df.select("_split").distinct().count() > 5
    assert (
        with_record_numbers(df, ["batch_date"], "line")
        .filter("line = order_id")
        .count()
        == 400
    )


def test_reads_drop_with_compressed_part_files(spark, tmp_path):
    drop_dir = tmp_path / f"{DAY_1}/products.csv"
    drop_dir.mkdir(parents=True)
    for name, product_ids in (("b", ["P3", "P4", "P5"]), ("a", ["P1", "P2"])):
        lines = [
            "category,product_id,product_name,unit_price",
            *(f"Tools,{product_id},Saw,1" for product_id in product_ids),
        ]
        (drop_dir / f"{name}.csv.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
    df = DropZone(spark, tmp_path).read("products", [DAY_1])
    assert values(df, "product_id", "row_seq") == ["P1", "P2", "P3", "P4", "P5"]


def test_each_drop_is_parsed_with_its_own_header(spark, tmp_path, any_file_size):
    root = tmp_path / "a folder"
    # Synthetic files: one with reordered and extra columns, one with an extra field in a record, and one without prices.
    drops = {
        DAY_1: "\ufeffcategory,product_id,colour,,colour,product_name,unit_price\r\nTools,007,red\r\n\r\nGarden\r\n",
        DAY_2: "product_id,product_name,category,unit_price\nP2,Top,Toys,1\nP3,Kite,Toys,2,surplus\n",
        DAY_3: "product_id,product_name,category\nP4,Saw,Tools\n",
    }
    for day, text in drops.items():
        write_file(root / f"{day}/products.csv", text)
    df = DropZone(spark, root).read("products", list(drops))
    assert_same_rows(
        df.select(
            "batch_date",
            "product_id",
            "category",
            "colour",
            "unit_price",
            "_corrupt_record",
        ),
        [
            (DAY_1, "007", "Tools", "red", None, None),
            (DAY_1, None, "Garden", None, None, None),
            (DAY_2, "P2", "Toys", None, "1", None),
            (DAY_2, "P3", "Toys", None, "2", "P3,Kite,Toys,2,surplus"),
            (DAY_3, "P4", "Tools", None, None, None),
        ],
    )
    assert values(df, "_absent_columns", "batch_date") == ["", "", "", "", "unit_price"]


def test_unclosed_quote_does_not_consume_subsequent_records(
    spark, tmp_path, any_file_size
):
    header = "product_id,product_name,category,unit_price"
    parts = {
        "a": f'{header}\nP1,"Saw,Tools,1\nP2,a,b,2\n',
        "b": f'{header}\nP3,Saw,Tools,"1\nP4,a,b,2',
        "c": f'\n{header}\nP5,Saw,Tools,"1\nP6,a,b,2\nP7,a,b,"3"\n',
        "d": f'{header}\r\nP8,5" disk,b,"note\na,b,c,d\n"\r\nP9,"a\n\n","\nb",2\r\n{header}\r\n',
        "e": "category,product_id\n",
    }
    for name, text in parts.items():
        write_file(tmp_path / f"{DAY_1}/products.csv/{name}.csv", text)
    df = DropZone(spark, tmp_path).read("products", [DAY_1]).orderBy("row_seq")
    assert records(
        df.select("product_id", "product_name", "unit_price", "_corrupt_record")
    ) == [
        ("P1", '"Saw', "1", 'P1,"Saw,Tools,1'),
        ("P2", "a", "2", None),
        ("P3", "Saw", '"1', 'P3,Saw,Tools,"1'),
        ("P4", "a", "2", None),
        ("P5", "Saw", '"1', 'P5,Saw,Tools,"1'),
        ("P6", "a", "2", None),
        ("P7", "a", "3", None),
        ("P8", '5" disk', "note\na,b,c,d\n", None),
        ("P9", "a\n\n", "2", None),
        ("product_id", "product_name", "unit_price", None),
        ("category", "product_id", None, "category,product_id"),
    ]


def test_large_multiline_file_is_read_in_parallel(spark, tmp_path, large_files):
    names = [f'line\n"{i}",\n' * (i % 9) + "end" for i in range(400)]
    write_drop(
        tmp_path, DAY_1, "customers", *[{"customer_name": name} for name in names]
    )
    rows = (
        DropZone(spark, tmp_path / "raw")
        .read("customers", [DAY_1])
        .orderBy("row_seq")
        .collect()
    )
    assert [(row.customer_name, row["_corrupt_record"]) for row in rows] == [
        (name, None) for name in names
    ]
    assert len({row["_split"] for row in rows}) > 10


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    lines = [
        (1, DAY_1, "a.csv", "\N{BYTE ORDER MARK}order_id,status"),
        (2, DAY_1, "a.csv", "O1,DONE"),
    ]
    lines_df = create_local_df(
        spark,
        lines,
        "line_seq long, batch_date date, file_name string, line_text string",
    )
    assert values(parse_stored_headers(lines_df), "header") == [["order_id", "status"]]
    assert values(
        write_order_files(lines_df, str(tmp_path / "files")).read(), "order_id"
    ) == ["O1"]


def test_replace_overwrites_only_requested_date_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, tmp_path)
    table.replace(
        make_raw_df(spark, "orders", {}, {"batch_date": DAY_2}, {"batch_date": DAY_3}),
        [DAY_1, DAY_2, DAY_3],
    )
    untouched_files = list(tmp_path.glob(f"batch_date={DAY_3}/*"))

    replacement_df = make_raw_df(
        spark,
        "orders",
        {"order_id": "new"},
        {"order_id": "not asked for", "batch_date": DAY_3},
    )
    table.replace(replacement_df, [DAY_1, DAY_2])
    assert values(table.read(), "order_id", "batch_date") == ["new", "O1"]
    assert table.row_counts(table.dates()) == {DAY_1: 1, DAY_2: 0, DAY_3: 1}
    assert table.read(DAY_2).isEmpty()
    assert list(tmp_path.glob(f"batch_date={DAY_3}/*")) == untouched_files


def test_reading_unwritten_table_or_partition_raises(spark, tmp_path):
    table = DatePartitionedTable(spark, tmp_path)
    (tmp_path / f"batch_date={DAY_2}").mkdir()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_raw_df(spark, "orders", {}), DAY_1)
    assert table.read().count() == 1
    with pytest.raises(FileNotFoundError, match=str(DAY_2)):
        table.read([DAY_1, DAY_2])


def test_order_files_are_stored_with_their_own_schemas(spark, tmp_path):
    write_file(
        tmp_path / f"in/{DAY_1}/a b.csv", "\norder_id,status\r\nO1,DONE\r\nO2\r\n"
    )
    write_file(
        tmp_path / f"in/{DAY_2}/b.csv", 'channel,order_id\nphone,O3\n"broken,O4\n'
    )
    order_files = OrderFiles(spark, tmp_path / "in")
    history_table = DatePartitionedTable(spark, tmp_path / "history")
    assert values(order_files.read(), "shape") == ["broken", "ok", "ok", "short"]
    with pytest.raises(MalformedFileError) as exc_info:
        order_files.read(strict=True)
    assert exc_info.value.dates == [DAY_2]

    order_files.store(history_table)
    assert set(history_table.read(DAY_1).columns) == {
        "batch_date",
        "file_name",
        "record_no",
        "order_id",
        "status",
    }
    assert_same_rows(
        history_table.read().select("file_name", "order_id", "status", "channel"),
        [
            ("a b.csv", "O1", "DONE", None),
            ("a b.csv", "O2", None, None),
            ("b.csv", "O3", None, "phone"),
        ],
    )


def test_record_numbers_are_stable_when_cluster_is_resized(spark, tmp_path, set_conf):
    write_file(
        tmp_path / f"{DAY_1}/orders.csv",
        "\n".join(["order_id", *map(str, range(1, 2001))]),
    )
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    df = OrderFiles(spark, tmp_path).read()
    # Spark derives the split size from the number of cores, so losing executors changes it.
    set_conf("spark.sql.files.maxPartitionBytes", "1700")
    assert df.filter("record_no = order_id").count() == 2000


@pytest.mark.parametrize("single_file", [False, True])
def test_export_round_trip_preserves_values_and_order(
    spark, tmp_path, set_conf, single_file
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = create_local_df(
        spark,
        enumerate(["", None, *generate_csv_edge_cases(300)], start=1),
        "place long, text string",
    )
    export_csv(df.limit(1), str(tmp_path))
    export_csv(df.orderBy("place"), str(tmp_path), single_file)
    assert (len(list(tmp_path.glob("*.csv"))) == 1) == single_file
    assert_same_rows(
        read_csv_with_positions(spark, str(tmp_path), df.schema),
        [(row[0], *row) for row in records(df)],
    )


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    write_file(tmp_path / "notes.txt", "keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def reference_upsert(stored, load):
    return lookup_join(stored, load.select("key"), ["key"], "anti").union(load)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = ReleasedTable(spark, tmp_path, "part")
    schema = "key string, value int, part int"
    table.merge(
        create_local_df(spark, [("a", 1, 1), (None, 1, 1), ("b", 1, None)], schema),
        reference_upsert,
    )
    untouched_file = (
        table.read().filter("part IS NULL").select(F.input_file_name()).first()
    )
    for value in (2, 3, 4):
        table.merge(
            create_local_df(spark, [(None, value, 1)], schema), reference_upsert
        )
    assert_same_rows(table.read(), [("a", 1, 1), (None, 4, 1), ("b", 1, None)])
    assert (
        table.read().filter("part IS NULL").select(F.input_file_name()).first()
        == untouched_file
    )
    assert len(list(Path(tmp_path).glob("*/part=1"))) == 2


def test_failed_write_leaves_previous_release_readable(spark, tmp_path):
    table = ReleasedTable(spark, tmp_path, "part")
    df = create_local_df(spark, [(1, 1)], "value int, part int")
    table.merge(df, lambda _, load: load)
    with pytest.raises(PySparkException):
        table.merge(
            df,
            lambda stored, _: stored.withColumn(
                "value", F.raise_error(F.lit("stop")).cast("int")
            ),
        )
    staged_release = table.stage(df.withColumn("value", F.lit(2)), ["1"])
    assert values(table.read(), "value") == [1]
    table.publish(staged_release)
    assert values(table.read(), "value") == [2]
    with pytest.raises(FileExistsError):
        table.publish(staged_release)
