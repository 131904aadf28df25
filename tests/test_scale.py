"""Test the physical plan properties that scalability depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderlake.analytics.identity import find_similar_accounts
from orderlake.functions.dates import batch_date_filter
from orderlake.learning.anomalies import enrich_with_dimensions
from orderlake.operators import basket_rank, itemsets
from orderlake.operators.basket_rank import rank_basket_items
from orderlake.operators.itemsets import frequent_itemsets
from orderlake.operators.joins import broadcast_if_small, salted_join
from orderlake.plans.cleaning import clean_dimension, clean_orders
from orderlake.plans.queries import top_products
from orderlake.plans.star import LandingStar, enrich
from orderlake.schemas import DIMENSIONS
from orderlake.session import new_workspace, get_shared_folder
from tests.builders import DAY_1, DAY_2, make_raw_df


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def generate_large_table(spark, table, num_rows, **column_exprs):
    defaults = make_raw_df(spark, table, {}).first().asDict()
    base_columns = {name: F.lit(value) for name, value in defaults.items()} | {
        "row_seq": F.col("id")
    }
    return spark.range(0, num_rows, 1, 8).withColumns(
        base_columns | {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


def test_hot_customer_key_triggers_skew_join(spark, set_conf, capsys):
    set_conf("spark.sql.shuffle.partitions", "24")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    orders_df = generate_large_table(
        spark,
        "orders",
        30_000,
        order_id="md5(string(id))",
        customer_id="string(if(id % 3 = 0, 0, id))",
    )
    customers_df = generate_large_table(
        spark, "customers", 30_000, customer_id="string(id)"
    )
    facts_df = enrich(
        clean_orders(orders_df),
        {"customers": clean_dimension(customers_df, "customers")},
    )
    assert len(facts_df.toArrow()) == 30_000
    assert "skew=true" in get_query_plan(facts_df, capsys)


def test_orders_are_partially_deduplicated_before_shuffle(spark, capsys):
    plan = get_query_plan(
        clean_orders(
            generate_large_table(spark, "orders", 10, order_id="string(id % 2)")
        ),
        capsys,
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_mart_prunes_unused_columns(spark, small_tables, capsys):
    plan = get_query_plan(top_products(spark, small_tables), capsys, "formatted")
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert len(read_schemas) == 2
    assert not any(
        "order_ts" in schema or ("category" in schema and "unit_price" in schema)
        for schema in read_schemas
    )


def test_full_catalogue_basket_is_not_expanded_into_pairs(spark):
    basket_size = 60_000
    large_basket_df = spark.range(basket_size).selectExpr("-1L AS basket", "id AS item")
    items_df = large_basket_df.union(spark.range(4).selectExpr("id div 2", "id % 2"))
    assert frequent_itemsets(items_df, min_baskets=3, max_size=3).collect() == [
        ([0, 1], 3)
    ]
    rank_stats_df = rank_basket_items(items_df, iterations=2).selectExpr(
        "min(neighbours)", "max(link_weight)", "sum(score)"
    )
    assert rank_stats_df.first() == (basket_size - 1, basket_size + 1, pytest.approx(1))


def test_many_large_baskets_of_frequent_products_are_not_expanded_into_pairs(
    spark, monkeypatch
):
    large_baskets_df = spark.range(100 * 300).selectExpr(
        "-1 - id div 300 AS basket", "id AS item"
    )
    single_item_baskets_df = spark.range(2 * 100 * 300).selectExpr(
        "id + 9 AS basket", "id div 2 AS item"
    )
    items_df = large_baskets_df.union(single_item_baskets_df).union(
        spark.range(4).selectExpr("id div 2", "id % 2")
    )
    large_basket_row_counts = []

    def spy(df, *args, **kwargs):
        large_basket_row_counts.extend(
            [df.filter("basket < 0").count()] if "basket" in df.columns else []
        )
        return salted_join(df, *args, **kwargs)

    for module in (itemsets, basket_rank):
        monkeypatch.setattr(module, "salted_join", spy)
    assert frequent_itemsets(items_df, min_baskets=3, max_size=2).collect() == [
        ([0, 1], 3)
    ]
    assert rank_basket_items(items_df, iterations=1).select(
        "neighbours"
    ).distinct().collect() == [(299,)]
    assert large_basket_row_counts == [0, 0]


def test_accounts_sharing_a_name_are_repartitioned_before_explode(spark, capsys):
    pairs_df = find_similar_accounts(
        generate_large_table(spark, "customers", 600, customer_id="string(id)")
    )
    assert len(pairs_df.toArrow()) == 600 * 599 // 2
    assert re.search(
        r"Generate explode\(sequence(.*\n){1,4}.*hashpartitioning\(a#",
        get_query_plan(pairs_df, capsys),
    )


def test_batch_date_filter_is_pushed_down_to_every_snapshot(
    spark, small_tables, capsys
):
    star = LandingStar(spark, small_tables)
    snapshots = {name: star.dimension(name) for name in DIMENSIONS}
    for enrich_fn in (enrich, enrich_with_dimensions):
        filtered_df = enrich_fn(star.orders(), snapshots).filter(
            batch_date_filter([DAY_1, DAY_2])
        )
        pushed_filters = re.findall(
            r"PushedFilters: (.*)", get_query_plan(filtered_df, capsys, "formatted")
        )
        assert len(pushed_filters) == 3 and all(
            "In(batch_date" in filters for filters in pushed_filters
        )


def test_table_is_broadcast_only_within_size_limit(spark, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    for limit, is_broadcast in ((100, False), (100_000, True)):
        joined_df = spark.range(5).join(
            broadcast_if_small(spark.range(100), limit), "id"
        )
        assert (
            "BroadcastHashJoin" in get_query_plan(joined_df, capsys)
        ) == is_broadcast


def test_workspace_uses_shared_folder_from_session_config(spark):
    assert new_workspace(spark, "job").startswith(get_shared_folder(spark))
    cluster_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=cluster_context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
