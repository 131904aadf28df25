"""Test repeated-substring removal against a brute-force count of every sliding window."""

import random
import re
from collections import Counter

import pytest

from orderlake.llm.queries import repeated_string_removal
from orderlake.llm.suffix_arrays import SEGMENT_BYTES, sample_suffixes
from orderlake.llm.suffix_index import SuffixIndex
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import documents, generate_prose, read_rows


def reference_span_removal(texts, window_size):
    """Yield the removed spans and the remaining bytes for each text."""
    counts = Counter(
        text[offset : offset + window_size]
        for text in texts
        for offset in range(len(text) - window_size + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window_size + 1):
            if counts[text[offset : offset + window_size]] > 1:
                removal_mask[offset : offset + window_size] = b"x" * window_size
        remaining = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], remaining


def test_removal_matches_brute_force_on_edge_cases(spark, corpus):
    rows = read_rows(corpus)
    texts = [row["text"].encode() for row in rows]
    expected = [
        (
            row["doc_id"],
            len(text),
            len(text) - len(remaining),
            len(spans),
            plain.sha256(remaining),
        )
        for row, text, (spans, remaining) in zip(
            rows, texts, reference_span_removal(texts, 200), strict=True
        )
    ]
    assert_same_rows(repeated_string_removal(spark, corpus), expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert repeated_string_removal(spark, empty_corpus).collect() == []


def test_incremental_index_merges_levels_and_splits_skewed_prefixes(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a", "b", "\x00", "the same line"], [9, 9, 2, 1], k=80))[
            :80
        ]
        for _ in range(150)
    ]
    docs_df, level_sizes = documents(spark, texts), []
    for doc_ids in (range(30), range(30, 90), range(90, 150)):
        index = SuffixIndex(
            spark, str(tmp_path), match_bytes=16, shard_text_bytes=1000, task_windows=60
        )
        index.add(
            docs_df.filter(docs_df.doc_id.isin(*doc_ids)), batches=len(doc_ids) // 30
        )
        level_sizes.append([round(level.n_bytes / 2400) for level in index.levels()])
    assert level_sizes == [[1], [2, 1], [4, 1]]
    actual = [
        ([tuple(span) for span in row.spans], row.kept)
        for row in sorted(index.deduplicated().collect())
    ]
    assert actual == list(reference_span_removal([text.encode() for text in texts], 16))
    with pytest.raises(ValueError, match="16 bytes"):
        SuffixIndex(spark, str(tmp_path))


def test_identical_windows_sample_same_prefix_across_segments():
    passage = generate_prose(1, 200).encode()
    texts = [
        passage,
        generate_prose(2, 20_000).encode()[: SEGMENT_BYTES - 500]
        + passage
        + b"ab" * 400,
    ]
    prefix_by_window, coverage = {}, Counter()
    for sample in sample_suffixes(texts, match_bytes=200, depth=32).to_pylist():
        for offset in range(sample["start"], sample["end"] - 199):
            assert (
                prefix_by_window.setdefault(
                    texts[sample["row"]][offset : offset + 200], sample["prefix"]
                )
                == sample["prefix"]
            )
            coverage[sample["row"], offset] += 1
    assert coverage == {
        (row, offset): 1
        for row, text in enumerate(texts)
        for offset in range(len(text) - 199)
    }
