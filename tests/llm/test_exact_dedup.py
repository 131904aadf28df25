"""Test Grace hash deduplication against an in-memory group-by on the full text."""

from collections import defaultdict

from pyspark.sql import functions as F

from orderlake.llm import exact_dedup
from orderlake.llm.exact_dedup import find_exact_duplicates, find_first_occurrences
from orderlake.llm.queries import exact_duplicate_groups
from orderlake.session import stage
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import documents, read_rows


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, plain.sha256(text)


def test_groups_match_brute_force_on_edge_cases(spark, corpus):
    expected = reference_duplicate_groups(
        (row["doc_id"], row["text"]) for row in read_rows(corpus)
    )
    assert_same_rows(exact_duplicate_groups(spark, corpus), expected)


def test_empty_corpus_returns_no_groups(spark, empty_corpus):
    assert exact_duplicate_groups(spark, empty_corpus).collect() == []


def test_hash_collisions_are_not_treated_as_duplicates():
    contents = [b"a", b"b", b"a", b"", b"c", b"b", b""]
    assert find_first_occurrences(contents, [-1] * len(contents)).tolist() == [
        0,
        1,
        0,
        3,
        4,
        1,
        3,
    ]


def test_oversized_buckets_are_repartitioned(spark, monkeypatch):
    spill_labels = []
    monkeypatch.setattr(
        exact_dedup,
        "stage",
        lambda df, label: spill_labels.append(label) or stage(df, label),
    )
    texts = [
        "Hot " * 500 if i % 3 == 0 else f"Text {i % 100}".swapcase() for i in range(300)
    ]
    groups_df = find_exact_duplicates(
        documents(spark, texts), F.lower("text"), bucket_bytes=1600
    )
    expected = reference_duplicate_groups(enumerate(text.lower() for text in texts))
    assert_same_rows(groups_df.withColumn("digest", F.lower(F.hex("digest"))), expected)
    assert "grace-spill-1" in spill_labels
