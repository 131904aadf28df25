"""Test the skew-resistant operators against brute-force references, using data with a hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.analytics.queries import product_network_rank
from orderlake.operators import basket_rank, edit_pairs, joins
from orderlake.operators.components import connected_components
from orderlake.operators.itemsets import frequent_itemsets
from orderlake.operators.ordered import with_previous, with_running_totals
from orderlake.operators.quartiles import compute_quartiles_x4
from orderlake.session import create_local_df
from tests.comparison import assert_same_rows, records


@pytest.fixture
def skewed(spark, set_conf):
    """Return rows whose hot key and null key each span several partitions, with long runs of nulls in ``rare``."""
    set_conf("spark.sql.shuffle.partitions", "17")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghijklmnopqrst")
    rows = [
        (rng.choice(keys), pos, rng.randrange(-9, 40), None if pos % 53 else pos)
        for pos in range(500)
    ]
    return create_local_df(spark, rows, "key string, place int, amount int, rare int")


@pytest.fixture
def baskets(monkeypatch):
    """Return sample baskets, about a dozen of which exceed the lowered large-basket threshold."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    rng = random.Random(2)
    sizes = [rng.randrange(1, 5) for _ in range(60)] + [
        rng.randrange(5, 14) for _ in range(12)
    ]
    return [rng.sample(range(18), size) for size in sizes] + [
        list(range(20, 32)),
        [40],
        [20, 41],
    ]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_local_df(spark, rows, "basket int, item int")


def reference_page_rank(baskets, iterations):
    edges = defaultdict(Counter)
    for basket in baskets:
        for item, neighbour in permutations(basket, 2):
            edges[item][neighbour] += 1
    scores = dict.fromkeys(edges, 1 / len(edges))
    for _ in range(iterations):
        contribs = {item: scores[item] / edges[item].total() for item in edges}
        scores = {
            item: 0.15 / len(edges)
            + 0.85
            * sum(
                contribs[neighbour] * weight
                for neighbour, weight in edges[item].items()
            )
            for item in edges
        }
    return [
        (item, len(edges[item]), edges[item].total(), scores[item]) for item in edges
    ]


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_totals_match_window_function(skewed, groups):
    window = Window.partitionBy(*groups)
    expected = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(F.desc("place"))),
        F.sum("amount").over(window),
    )
    assert_same_rows(
        with_running_totals(
            skewed, groups, [F.desc("place")], {"sum": F.col("amount")}
        ),
        expected,
    )


@pytest.mark.parametrize("value", ["amount", "rare"])
def test_previous_values_match_window_function(skewed, value):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*", F.last(value, ignorenulls=True).over(preceding_window)
    )
    assert_same_rows(with_previous(skewed, ["key"], ["place"], F.col(value)), expected)


def test_quartiles_are_exact(skewed):
    amounts_by_key = defaultdict(list)
    for key, _, amount, _ in records(skewed):
        amounts_by_key[key].append(amount)
    expected = [
        (
            key,
            len(amounts),
            *(round(4 * value) for value in np.quantile(amounts, [0.25, 0.5, 0.75])),
        )
        for key, amounts in amounts_by_key.items()
    ]
    assert_same_rows(compute_quartiles_x4(skewed, "key", "amount"), expected)


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(4).sample(range(1000), 400)
    chain, star = nodes[:300], nodes[300:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], leaf) for leaf in star)]
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a int, b int")), expected
    )


@pytest.mark.parametrize("max_segments", [2, 512])
def test_finds_all_pairs_at_edit_distance_one(spark, monkeypatch, max_segments):
    monkeypatch.setattr(edit_pairs, "MAX_SEGMENTS", max_segments)
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("aé😀", repeat=length)
    ]
    id_by_text = {text: text_id for text_id, text in enumerate(texts)}
    expected = {
        tuple(sorted((id_by_text[text], id_by_text[variant])))
        for text in texts
        for pos, char in product(range(len(text)), ["", *"aé😀"])
        if (variant := text[:pos] + char + text[pos + 1 :]) not in ("", text)
    }
    rows = [(text_id, "x", text) for text, text_id in id_by_text.items()] + [
        (-1, "y", "aa")
    ]
    assert_same_rows(
        edit_pairs.find_single_edit_pairs(
            create_local_df(spark, rows, "id int, block string, text string")
        ),
        expected,
    )


@pytest.mark.parametrize("min_baskets", [1, 4])
def test_frequent_itemset_counts_include_large_baskets(spark, baskets, min_baskets):
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in counts.items()
        if count >= min_baskets
    ]
    assert_same_rows(
        frequent_itemsets(
            create_basket_items_df(spark, baskets), min_baskets, max_size=4
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("pool_above", "broadcast_scores"), [(99, 0), (9, 0), (4, 1000)]
)
def test_page_rank_matches_reference_for_any_large_basket_threshold(
    spark, monkeypatch, baskets, pool_above, broadcast_scores
):
    monkeypatch.setattr(basket_rank, "MAX_BROADCAST_SCORES", broadcast_scores)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", pool_above)
    assert_same_rows(
        basket_rank.rank_basket_items(
            create_basket_items_df(spark, baskets), iterations=3
        ),
        reference_page_rank(baskets, 3),
    )
