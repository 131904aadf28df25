"""Test the count-based language models against dictionary-based reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from orderlake.llm.ppm import train_ppm
from orderlake.llm.queries import language_model_scores
from orderlake.llm.scoring import score_documents
from orderlake.llm.unigram import train_unigram
from tests.llm import plain
from tests.llm.corpora import documents, generate_prose, read_rows


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.follow = defaultdict(Counter)
        for (context, symbol), count in Counter(
            event for text in texts for event in self.steps(text)
        ).items():
            for backoff in range(order + 1):
                self.follow[context[backoff:]][symbol] += count
        self.chance = cache(self.chance)

    def steps(self, text):
        data = b"\xff" * self.order + plain.ascii_lower(text).encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def chance(self, context, symbol):
        prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if candidates := {
                byte: n
                for byte, n in self.follow[context[backoff:]].items()
                if byte not in excluded
            }:
                prob *= candidates.get(symbol, len(candidates)) / (
                    sum(candidates.values()) + len(candidates)
                )
                if symbol in candidates:
                    return prob
                excluded.update(candidates)
        return prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.chance(*event)) for event in self.steps(text))


def test_scores_match_brute_force_on_edge_cases(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus)]
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    counts = Counter(
        token for text in train_texts for token in [*plain.words(text), None]
    )
    ppm = ReferencePpm(train_texts, 4)
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*plain.words(text), None]]
        unigram_log10p = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                unigram_log10p,
                ppm.score(text),
            )
        )

    scores = language_model_scores(spark, corpus).drop("bits_per_byte").collect()
    sorted_results = [
        sorted(result, key=lambda row: (str(row[0]), row[-1]))
        for result in (scores, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert language_model_scores(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("context", [b"the", b"zhe", b"zzz", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    model = ReferencePpm([generate_prose(seed, 30) for seed in range(9)], order=3)
    assert sum(model.chance(context, symbol) for symbol in range(256)) == pytest.approx(
        1
    )


def test_scores_match_reference_when_events_exceed_broadcast_limit(spark):
    train_texts = [generate_prose(seed, 30) for seed in range(9)]
    texts = [generate_prose(0, 30), generate_prose(20, 30), "Zürich 😀", ""]
    models = {
        "long": train_ppm(documents(spark, train_texts), order=6),
        "untrained": train_unigram(documents(spark, [])),
    }
    scores = sorted(
        score_documents(documents(spark, texts), models, broadcast_events=20).collect()
    )
    assert [row.long.log10p for row in scores] == pytest.approx(
        list(map(ReferencePpm(train_texts, 6).score, texts))
    )
    assert {(row.untrained.n_known, row.untrained.log10p) for row in scores} == {
        (0, 0.0)
    }
