"""Test sketch estimates against exact results."""

import pytest
from pyspark.sql import functions as F

from orderlake.plans.star import LandingStar
from orderlake.sketches.bloom import BloomTable
from orderlake.sketches.summaries import draw_audit_sample, find_heavy_hitters
from orderlake.specs import load_sql_spec
from tests.comparison import records, run_sql


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def exact(spec_name, tables):
    return run_sql(load_sql_spec(spec_name), tables).to_pylist()


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    customer_id_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 1000 IN (1, 2, 3) THEN 'out' ELSE string(id) END"
    other_columns = dict.fromkeys(
        ["order_id", "product_id", "quantity", "unit_price", "order_ts", "status"],
        F.lit(""),
    )
    (row,) = find_heavy_hitters(
        spark.range(400_000).withColumns(
            {"customer_id": F.expr(customer_id_expr)} | other_columns
        )
    ).collect()
    assert row == ("customer_id", "in", pytest.approx(2000, abs=400), 400_000)


def test_bloom_table_uses_about_two_bytes_per_key(spark, tmp_path):
    keys_df = spark.range(200_000).selectExpr("id", "md5(string(id)) AS key")
    bloom_table = BloomTable(spark, str(tmp_path / "seen"))
    bloom_table.build(keys_df.filter("id < 100000"), "key", 100_000)
    assert (
        100_000
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 220_000
    )
    assert (
        100_000
        <= bloom_table.screen(keys_df, "key").filter("maybe_seen").count()
        < 100_600
    )
