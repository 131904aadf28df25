"""Test contamination detection against brute-force n-gram matching. The questions and answers are synthetic."""

import random

import pytest

from orderlake.llm.decontamination import find_contamination
from orderlake.llm.queries import benchmark_contamination
from orderlake.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import documents, read_rows


def test_hits_match_brute_force_on_edge_cases(spark, corpus):
    items = read_rows(corpus, "benchmark")
    expected = []
    for row in read_rows(corpus):
        n_words, n_hit, matched_ids = plain.measure_contamination(row["text"], items)
        digest = plain.sha256(",".join(matched_ids))
        expected.append(
            (
                row["doc_id"],
                n_words,
                n_hit,
                len(matched_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    assert sum(row[-1] for row in expected) > 2
    assert_same_rows(benchmark_contamination(spark, corpus), expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert benchmark_contamination(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("automaton_text_bytes", [1000, 25])
def test_passage_offsets_refer_to_original_text(spark, automaton_text_bytes):
    items = [
        ("q1", "Why is the sky so blue?", "Light scatters"),
        (None, "the sky so wide", None),
        ("q3", "", "sky s"),
    ]
    benchmark_df = create_local_df(
        spark, items, "item_id string, question string, answer string"
    )
    padded_texts = [
        "light, scatters" + " x" * n_padding_words for n_padding_words in (38, 39)
    ]
    texts = ["😀 WHY -- is the\nsky so wide", *padded_texts, "twilight scatters"]
    result_df = find_contamination(
        documents(spark, texts),
        benchmark_df,
        ["question", "answer"],
        3,
        20,
        automaton_text_bytes,
    )
    rows = sorted(result_df.collect())
    assert [(row.n_hit, row.contaminated) for row in rows] == [
        (6, True),
        (2, True),
        (2, False),
        (0, False),
    ]
    assert [
        (passage.item_id, texts[0][passage.start : passage.end])
        for passage in rows[0].passages
    ] == [
        ("q1", "WHY -- is the\nsky so"),
        ("", "the\nsky so wide"),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        documents(spark, ["two words"]),
        create_local_df(spark, [], "item_id long, text string"),
    )
    assert_same_rows(
        result_df.select("n_words", "n_hit", "items", "contaminated"),
        [(2, 0, [], False)],
    )


@pytest.mark.parametrize("automaton_text_bytes", [10_000, 400])
def test_hits_match_brute_force_with_frequent_partial_matches(
    spark, automaton_text_bytes
):
    rng = random.Random(5)

    def generate_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "ab"], k=n_words))

    items = [
        {"item_id": n_words % 17, "text": generate_text(n_words)}
        for n_words in range(7, 30)
    ]
    texts = (
        [generate_text(rng.randrange(120)) for _ in range(60)] * 2
        + [item["text"] for item in items]
        + [None]
    )
    benchmark_df = create_local_df(
        spark, (item.values() for item in items), "item_id long, text string"
    )
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, automaton_text_bytes=automaton_text_bytes
    )
    expected = [
        (doc_id, *plain.measure_contamination(text or "", items))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc.doc_id", "n_words", "n_hit", "items"), expected
    )


@pytest.mark.parametrize("window_words", [1, 2, 8, 13])
def test_matches_full_window_at_every_offset_but_not_shorter_excerpts(
    spark, window_words
):
    words = [f"w{i}" for i in range(33)]
    excerpts = [
        words[start : start + size]
        for size in (window_words - 1, window_words)
        for start in range(34 - size)
    ]
    benchmark_df = create_local_df(
        spark, [(1, " ".join(words))], "item_id long, text string"
    )
    result_df = find_contamination(
        documents(spark, map(" ".join, excerpts)),
        benchmark_df,
        window_words=window_words,
    )
    expected = [
        (doc_id, window_words * (len(excerpt) == window_words))
        for doc_id, excerpt in enumerate(excerpts)
    ]
    assert_same_rows(result_df.select("doc.doc_id", "n_hit"), expected)
