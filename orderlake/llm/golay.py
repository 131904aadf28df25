"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and its 23 one-bit neighbours gives one or six codeword indices. Two words that differ in at most two bits have
such a neighbour in common, and therefore share an index. See Berkovich and El-Qawasmeh, "Reversing the
Error-Correction Scheme for a Fault-Tolerant Indexing" (2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def generate_error_patterns(n_bits: int, max_errors: int) -> np.ndarray:
    """Return all masks of width ``n_bits`` with at most ``max_errors`` bits set."""
    bit_combinations = (
        positions
        for n_errors in range(max_errors + 1)
        for positions in combinations(range(n_bits), n_errors)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_combinations],
        np.uint64,
    ).view(np.int64)


def decode_nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the six codeword indices that each word and its one-bit neighbours decode to. All six may be equal."""
    return (words >> CHECK_BITS)[:, None] ^ _CORRECTION_TABLE[_compute_syndromes(words)]


def compute_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel fingerprint and key arrays. Fingerprints within ``max_distance`` bits (at most 5) share a key.

    Each key encodes two adjacent segments. Two bit errors leave one of the three segments unchanged and the next within
    two bits, so the key combines the first's raw value with the second's codeword indices: up to 18 keys of 33 bits or
    more. Up to five errors still leave two segments within two bits each, so codeword indices are then used for both.
    """
    segments = [
        (fingerprints >> offset & (1 << width) - 1) << WORD_BITS - width
        for offset, width in SEGMENTS
    ]
    codeword_indices = [decode_nearby_indices(segment) for segment in segments]
    key_prefixes = (
        [segment[:, None] for segment in segments]
        if max_distance <= 2
        else codeword_indices
    )
    keys = np.hstack(
        [
            (
                (segment_idx << WORD_BITS | prefix[:, :, None]) << WORD_BITS
                | suffix[:, None, :]
            ).reshape(len(fingerprints), -1)
            for segment_idx, (prefix, suffix) in enumerate(
                zip(
                    key_prefixes,
                    codeword_indices[1:] + codeword_indices[:1],
                    strict=True,
                )
            )
        ]
    )
    keys.sort(axis=1)
    distinct_mask = np.diff(keys, axis=1, prepend=-1) != 0
    return np.repeat(fingerprints, distinct_mask.sum(axis=1)), keys[distinct_mask]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's upper bits into the codeword indices within four bits."""
    error_patterns = generate_error_patterns(WORD_BITS, 4)
    syndromes = _compute_syndromes(error_patterns)
    return np.array(
        [
            np.resize(error_patterns[syndromes == syndrome] >> CHECK_BITS, 6)
            for syndrome in range(1 << CHECK_BITS)
        ]
    )


_CORRECTION_TABLE = _build_correction_table()
