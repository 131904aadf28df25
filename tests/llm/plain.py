"""Simple, unoptimized reference implementations shared by several tests."""

import hashlib
import os
import re
from collections.abc import Iterable
from functools import cache
from itertools import combinations, cycle

import xxhash
from tokenizers import Tokenizer


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


@cache
def simhash(text: str) -> int:
    tokens = words(text)
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def find_hamming_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def measure_contamination(text: str, items: list[dict]) -> tuple[int, int, list[str]]:
    """Return the word count, the matched word count and the sorted IDs of the matched benchmark items."""

    def tokenize(raw_text: str) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))
        )

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item in items:
        item_words = tokenize(item["text"])
        if width := min(13, len(item_words)):
            ngrams = {
                item_words[start : start + width]
                for start in range(len(item_words) - width + 1)
            }
            for start in (
                start
                for start in range(len(doc_words))
                if doc_words[start : start + width] in ngrams
            ):
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item["item_id"]))
    return len(doc_words), len(hit_positions), sorted(matched_ids)


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate 150% of all words by 5:2:1 weights, capping each source at twice its size and redistributing the excess."""
    sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in sources if name not in capped)
        targets = {
            name: remaining_budget * weights[name] / uncapped_weight for name in sources
        } | capped
        if not (
            newly_capped := {
                name: 2.0 * sizes[name]
                for name in sources
                if targets[name] > 2 * sizes[name]
            }
        ):
            return targets
        capped |= newly_capped


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode_text(text: str, name: str = "word_bpe_49k.json") -> list[int]:
    return load_tokenizer(name).encode(text, add_special_tokens=False).ids
