"""Test the jobs' shuffle counts and per-task row limits."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlake.catalog import discover_queries
from orderlake.learning import recommendations
from orderlake.operators import dedupe, ordered, slices
from orderlake.plans import star
from tests.builders import DAY_1, DAY_2, make_raw_df, values
from tests.comparison import assert_same_rows

QUERIES = discover_queries()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles_with_column(column, df):
    return sum(
        f"{column}#" in exchange_input
        for exchange_input in re.findall(r"\) Exchange\nInput (.*)", get_query_plan(df))
    )


def get_shuffle_partition_counts(column, df):
    return re.findall(
        rf"hashpartitioning\([^\n]*\b{column}#\d+, (\d+)\)", get_query_plan(df)
    )


@pytest.fixture
def written(monkeypatch):
    """Return a function that lists the DataFrames written as Parquet to paths containing a given substring."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def spy(writer, path, **options):
        writes.append((path, writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return lambda substring: [df for path, df in writes if substring in path]


@pytest.mark.parametrize("hashes", [0, 10])
def test_deduplicate_for_write_keeps_first_row_regardless_of_broadcast_limit(
    spark, monkeypatch, hashes
):
    monkeypatch.setattr(dedupe, "MAX_BROADCAST_HASHES", hashes)
    null_id = {"customer_id": None}
    df = make_raw_df(
        spark,
        "customers",
        {},
        {"row_seq": 0},
        null_id,
        null_id,
        {"batch_date": DAY_2},
        {"city": "Rome"},
    )
    deduplicated_df = dedupe.deduplicate_for_write(df, ["batch_date", "customer_id"])
    assert_same_rows(
        deduplicated_df.select("row_seq", "batch_date"),
        [(0, DAY_1), (2, DAY_1), (4, DAY_2)],
    )


def test_only_rows_with_duplicate_keys_become_candidates(spark):
    df = make_raw_df(
        spark,
        "orders",
        *[{"order_id": order_id} for order_id in ("A", "B", "A", None, None, "C")],
    )
    unique_df, candidates_df = slices.split_duplicate_candidates(df, "order_id", 6)
    assert (values(unique_df, "row_seq"), values(candidates_df, "row_seq")) == (
        [1, 5],
        [0, 2, 3, 4],
    )
    assert count_shuffles_with_column("customer_id", unique_df) == 0


def test_hot_keys_are_deduplicated_before_repartitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id AS row_seq", "if(id < 10, id div 2, NULL) AS order_id"
    )
    assert values(
        dedupe.deduplicate_hot_keys(df, ["order_id"], 30_000), "row_seq"
    ) == list(range(11))


def test_recommendation_partitions_scale_with_sales(spark, shop, monkeypatch):
    partition_counts = []
    original_best_sellers = recommendations._best_sellers

    def spy(purchases_df, *args):
        candidates_df = original_best_sellers(purchases_df, *args)
        partition_counts.extend(
            df.rdd.getNumPartitions() for df in (purchases_df, candidates_df)
        )
        return candidates_df

    monkeypatch.setattr(recommendations, "_best_sellers", spy)
    monkeypatch.setattr(recommendations, "SALES_PER_TASK", 2, raising=False)
    tables = shop(
        [
            {"customer_id": f"C{number}", "product_id": f"P{number % 2}"}
            for number in range(20)
        ]
    )
    recommendations_df = recommendations.recommend_products(
        star.LandingStar(spark, tables).sales()
    )
    assert_same_rows(
        recommendations_df,
        [(f"C{number}", 1, f"P{1 - number % 2}") for number in range(20)],
    )
    assert partition_counts == [10, 10]
    assert (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None
    )


def test_positions_are_contiguous_across_dense_and_sparse_blocks(spark):
    df = spark.range(200_000).selectExpr(
        "id", "id div 150000 AS file", "if(id < 140000, id - 9, 3 * id) AS seq"
    )
    numbered_df = ordered.with_positions(df, ["file"], "seq", "place")
    assert numbered_df.agg(
        F.count("*"), F.expr("count_if(place = id % 150000 + 1)")
    ).first() == (200_000, 200_000)


def test_repaired_facts_are_shuffled_once(spark, shop, written):
    QUERIES["late_dimension_repair"](spark, shop([{}, {"batch_date": DAY_2}]))
    assert [
        count_shuffles_with_column("order_ts", facts_df)
        for facts_df in written("repaired-facts")
    ] == [1]


def test_compaction_splits_each_week_across_tasks(spark, shop, monkeypatch):
    monkeypatch.setattr(
        "orderlake.maintenance.compaction.MAX_ROWS_PER_FILE", 10, raising=False
    )
    monkeypatch.setattr("orderlake.operators.slices.ROWS_PER_AGGREGATION", 2)
    weekly_stats_df = QUERIES["order_history_compaction"](spark, shop([{}] * 20))
    assert get_shuffle_partition_counts("order_id", weekly_stats_df) == ["10"]
    assert weekly_stats_df.select(
        "order_rows", "distinct_orders", "file_count"
    ).collect() == [(20, 20, 2)]


def test_purchases_are_aggregated_only_after_repartitioning(spark, checkpoints):
    sales_df = make_raw_df(
        spark, "orders", {}, {}, {"customer_id": "C2", "product_id": "P2"}
    )
    assert_same_rows(
        recommendations.recommend_products(sales_df), [("C1", 1, "P2"), ("C2", 1, "P1")]
    )
    (purchases_df,) = [df for df in checkpoints if "purchases" in df.columns]
    assert re.findall(
        r"\(\d+\) (Exchange|HashAggregate)", get_query_plan(purchases_df)
    ) == ["Exchange", *["HashAggregate"] * 2]


@pytest.mark.parametrize(("words", "most_let_through"), [(1, 10_000), (125, 1_500)])
def test_undersized_hash_filter_has_no_false_negatives(
    spark, monkeypatch, words, most_let_through
):
    monkeypatch.setattr(dedupe, "MAX_FILTER_WORDS", words)
    df = spark.range(10_000)
    key_hash = F.xxhash64("id")
    splits = dedupe.split_by_hash(
        df, key_hash, df.filter("id < 1000").select(key_hash.alias("listed")), 1_000
    )
    unmatched_ids, candidate_ids = (values(split_df, "id") for split_df in splits)
    assert sorted(unmatched_ids + candidate_ids) == list(range(10_000))
    assert (
        candidate_ids[:1_000] == list(range(1_000))
        and len(candidate_ids) <= most_let_through
    )


def test_unique_orders_are_not_shuffled_when_duplicates_exceed_broadcast_size(
    spark, monkeypatch
):
    monkeypatch.setattr(dedupe, "MAX_FILTER_WORDS", 100)
    df = spark.range(10_000).selectExpr("id", "if(id < 1000, id div 2, id) AS order_id")
    unique_df, candidates_df = slices.split_duplicate_candidates(df, "order_id", 10_000)
    assert (
        "bit_or" in get_query_plan(unique_df)
        and count_shuffles_with_column("order_id", unique_df) == 0
    )
    unique_ids = values(unique_df, "id")
    candidate_ids = values(candidates_df, "id")
    assert sorted(unique_ids + candidate_ids) == list(range(10_000))
    assert unique_ids[0] >= 1_000 and len(candidate_ids) < 1_500


def test_row_numbering_with_few_gaps_avoids_shuffle(spark):
    df = spark.range(140_000).selectExpr(
        "id AS payload", "id - 70000 + id div 999 + 130 * (id div 50000) AS seq"
    )
    numbered_df = ordered.with_positions(df, [], "seq", "place")
    assert count_shuffles_with_column("payload", numbered_df) == 0
    assert numbered_df.agg(
        F.count("*"), F.expr("count_if(place = payload + 1)")
    ).first() == (140_000, 140_000)
