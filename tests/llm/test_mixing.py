"""Test source mixing against reference targets, and check that the schedule interleaves sources evenly."""

from collections import Counter, defaultdict

import pytest

from orderlake.llm.mixing import plan_mix
from orderlake.llm.queries import source_mix_usage
from orderlake.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import read_rows


def test_each_source_meets_its_target_on_edge_cases(spark, corpus):
    docs = [
        (row["doc_id"], row["source"], len(plain.words(row["text"])))
        for row in read_rows(corpus)
    ]
    sizes = Counter()
    for _, source, size in docs:
        sizes[source] += size
    usage = source_mix_usage(spark, corpus).collect()
    targets = plain.compute_mix_targets(sizes)
    sampled_words = Counter()
    assert_same_rows([(row.doc_id, row.source, row.size) for row in usage], docs)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_empty_corpus_returns_empty_mix(spark, empty_corpus):
    assert source_mix_usage(spark, empty_corpus).collect() == []


def test_blocks_are_fixed_size_and_evenly_interleaved_regardless_of_partitioning(
    spark, set_conf
):
    sources = ["hot", "hot", "warm", None, "unwanted"]
    expected_shares = {"hot": 0.6, "warm": 0.3, None: 0.1}
    rows = [(i, "x " * (i % 23), sources[i % 5]) for i in range(1000)]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, source string")
    weights_df = create_local_df(
        spark,
        [("hot", 6), ("warm", 3), (None, 1), ("absent", 9)],
        "source string, weight int",
    )
    segments = plan_mix(docs_df, weights_df, block_words=10).pieces.collect()
    set_conf("spark.sql.shuffle.partitions", "7")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(
        plan_mix(docs_df.repartition(5), weights_df, block_words=10).pieces, segments
    )

    segments_by_slot = defaultdict(list)
    usage_counts = Counter()
    for segment in sorted(segments, key=lambda segment: segment.slot):
        segments_by_slot[segment.slot].append(segment)
        usage_counts.update(
            (segment.doc_id, segment.first_word + offset)
            for offset in range(segment.n_words)
        )
    assert max(usage_counts.values()) == 2 and all(
        word_index < doc_id % 23 for doc_id, word_index in usage_counts
    )
    assert (
        sum(
            sum(segment.n_words for segment in block) != 10
            for block in segments_by_slot.values()
        )
        <= 3
    )

    blocks_per_source = Counter()
    for n_blocks, block in enumerate(segments_by_slot.values(), start=1):
        blocks_per_source.update({segment.source for segment in block})
        assert blocks_per_source.total() == n_blocks
        assert all(
            abs(blocks_per_source[source] - share * n_blocks) < 5
            for source, share in expected_shares.items()
        )
