"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest

from orderlake.llm.golay import (
    generate_error_patterns,
    compute_fuzzy_keys,
    decode_nearby_indices,
)
from orderlake.llm.queries import simhash_groups
from orderlake.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from orderlake.session import create_local_df
from tests.comparison import assert_same_rows, records
from tests.llm import plain
from tests.llm.corpora import documents, read_rows


def test_groups_match_brute_force_on_edge_cases(spark, corpus):
    rows = [(row["doc_id"], plain.simhash(row["text"])) for row in read_rows(corpus)]
    fingerprints = [fingerprint for _, fingerprint in rows]
    groups = plain.components(fingerprints, plain.find_hamming_pairs(fingerprints, 2))

    def get_min_doc_id(fingerprint):
        return min(
            {doc_id for doc_id, other in rows if other in groups[fingerprint]} - {None},
            default=None,
        )

    assert_same_rows(
        simhash_groups(spark, corpus),
        [
            (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
            for doc_id, fingerprint in rows
        ],
    )


def test_drop_near_duplicates_shuffles_documents_once(spark, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(documents(spark, ["a b c", "A B C"])).explain("formatted")
    assert len(re.findall(r"Exchange\nInput .*row#", capsys.readouterr().out)) == 1


def test_empty_corpus_returns_no_groups(spark, empty_corpus):
    assert simhash_groups(spark, empty_corpus).collect() == []


def test_word_decodes_to_six_indices_iff_three_bits_from_codeword():
    words = generate_error_patterns(23, 3)
    for word, indices in zip(
        words.tolist(), decode_nearby_indices(words).tolist(), strict=True
    ):
        assert 0 in indices and len(set(indices)) == (6 if word.bit_count() == 3 else 1)


@pytest.mark.parametrize("distance", [2, 3])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    error_patterns = generate_error_patterns(64, distance)
    for original in np.random.default_rng(1).integers(
        -(2**63), 2**63, 40 if distance == 2 else 3
    ):
        variants, keys = compute_fuzzy_keys(original ^ error_patterns, distance)
        assert len(
            set(
                variants[
                    np.isin(keys, compute_fuzzy_keys(np.array([original]), distance)[1])
                ]
            )
        ) == len(error_patterns)


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 1000), (2, 8), (3, 8)])
def test_oversized_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng = random.Random(2)
    fingerprints = [rng.randrange(-(2**63), 2**63) for _ in range(20)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    edges = records(build_fingerprint_edges(fingerprints_df, distance, bucket_size))
    assert plain.components(fingerprints, edges) == plain.components(
        fingerprints, plain.find_hamming_pairs(fingerprints, distance)
    )
