"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton.

Benchmark items and documents are normalised identically: A-Z are lower-cased, and a word is a run of ASCII letters,
digits and non-ASCII characters. Matching therefore ignores ASCII case, punctuation and whitespace.

Each item is split into non-overlapping chunks of half a window, so the automaton scales with the size of the item text
rather than that of all its overlapping windows (word n-grams). Every window contains a complete chunk, so only the few
candidate windows around each chunk match need to be verified by exact comparison.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import make_arrow_udf, utf8_or_empty, text_or_empty
from orderlake.operators.joins import broadcast_if_small, lookup_join, union_by_name
from orderlake.session import stage

# A matcher uses about 100 bytes of memory per byte of item text.
AUTOMATON_TEXT_BYTES = 2 * 1024 * 1024

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_PASSAGES_SCHEMA = "array<struct<first_word: long, end_word: long, item_id: string, start: long, end: long>>"


class _Matcher(NamedTuple):
    """``pieces`` maps each chunk to its word count and window widths; ``owners`` maps each window to its item IDs."""

    pieces: ahocorasick.Automaton | None
    owners: dict[bytes, list[str]]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 13,
    max_words_per_hit: int = 20,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return each row of ``docs_df`` as ``doc``, along with its overlap with the items in ``benchmark_df``.

    A window is any ``window_words`` consecutive words in one of an item's ``fields``, such as its question or answer;
    a shorter field is a single window. A document word is a hit if it falls within a matched window.

    - ``passages``: the contiguous spans of hits per item, as word offsets and code point offsets in the original text
    - ``n_words``, ``n_hit`` and ``items``: the word count, the hit count and the sorted IDs of the matched items
    - ``contaminated``: true if there is at least one hit, and at least one per ``max_words_per_hit`` words

    The benchmark's size is checked before it is broadcast. Up to ``automaton_text_bytes``, a single automaton scans
    each text once. A larger benchmark is hash-partitioned into shards of about that size, with one scan per shard and
    identical results. Only the matched passages are staged between scans, never the document text.

    Text is never truncated; null and empty texts have no words and are not contaminated. Rows are evaluated
    independently, regardless of null or duplicate IDs and other columns. Items that share an ``item_id`` count as one,
    and a null ``item_id`` is treated as an empty string. An empty benchmark gives no hits, and an empty corpus no rows.
    """
    field_texts = F.explode(F.array(*map(utf8_or_empty, fields)))
    items_df = benchmark_df.select(
        text_or_empty("item_id").alias("item_id"), field_texts.alias("text")
    ).distinct()
    n_bytes = (
        items_df.agg(F.sum(F.length("text") + F.octet_length("item_id"))).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / automaton_text_bytes)

    def broadcast_matcher(shard: int) -> Broadcast:
        shard_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).collect()
        return docs_df.sparkSession.sparkContext.broadcast(
            _build_matcher(shard_items, window_words)
        )

    scanned_df = _scan_documents(docs_df, broadcast_matcher(0))
    if n_shards > 1:
        scanned_df = _with_additional_passages(
            scanned_df, docs_df, map(broadcast_matcher, range(1, n_shards))
        )
    return scanned_df.withColumn("n_hit", _count_covered_words("passages")).withColumns(
        {
            "items": F.sort_array(F.array_distinct("passages.item_id")),
            "contaminated": (F.col("n_hit") > 0)
            & (max_words_per_hit * F.col("n_hit") >= F.col("n_words")),
        }
    )


def _scan_documents(docs_df: DataFrame, matcher: Broadcast) -> DataFrame:
    scan_udf = make_arrow_udf(
        partial(_scan, matcher), f"struct<n_words: long, passages: {_PASSAGES_SCHEMA}>"
    )
    return docs_df.select(
        F.struct("*").alias("doc"), scan_udf(utf8_or_empty()).alias("scan")
    ).select("doc", "scan.*")


def _with_additional_passages(
    scanned_df: DataFrame, docs_df: DataFrame, matchers: Iterable[Broadcast]
) -> DataFrame:
    """Scan with each matcher in turn and merge the matched passages into ``scanned_df``, joining on the text hash."""
    digest = F.unhex(F.sha2(utf8_or_empty("doc.text"), 256)).alias("digest")
    passage_dfs = []
    for matcher in matchers:
        passage_dfs.append(
            stage(
                _scan_documents(docs_df, matcher).select(
                    digest, F.explode("passages").alias("passage")
                ),
                "passages",
            )
        )
        matcher.destroy()
    additional_df = (
        union_by_name(passage_dfs)
        .groupBy("digest")
        .agg(F.collect_set("passage").alias("further"))
    )
    joined_df = lookup_join(
        scanned_df.select("*", digest), broadcast_if_small(additional_df), ["digest"]
    )
    return joined_df.selectExpr(
        "doc",
        "n_words",
        "coalesce(sort_array(passages || further), passages) AS passages",
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _encode_words(words: list[bytes]) -> str:
    """Join words into a string of one character per byte, with spaces around each so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_matcher(items: Iterable[tuple[str, bytes]], window_words: int) -> _Matcher:
    widths_by_chunk = defaultdict(set)
    item_ids_by_window = defaultdict(list)
    for item_id, text in items:
        if words := _words(bytes(text)):
            width = min(window_words, len(words))
            chunk_size = width if width == len(words) else (width + 1) // 2
            for start in range(0, len(words) - chunk_size + 1, chunk_size):
                widths_by_chunk[_encode_words(words[start : start + chunk_size])].add(
                    width
                )
            for window in {
                b" ".join(words[start : start + width])
                for start in range(len(words) - width + 1)
            }:
                item_ids_by_window[window].append(item_id)
    if not item_ids_by_window:
        return _Matcher(None, {})
    automaton = ahocorasick.Automaton()
    for chunk, widths in widths_by_chunk.items():
        automaton.add_word(chunk, (chunk.count(" ") - 1, tuple(widths)))
    automaton.make_automaton()
    return _Matcher(automaton, dict(item_ids_by_window))


def _find_candidate_windows(
    automaton: ahocorasick.Automaton | None, words: list[bytes]
) -> Iterator[tuple[int, int]]:
    """Yield the end offset and width, in words, of every candidate window that contains a matched chunk."""
    encoded_text = _encode_words(words)
    end_word = position = 0
    for match_end, (n_words, widths) in (
        automaton.iter(encoded_text) if automaton else ()
    ):
        end_word = end_word + encoded_text.count(" ", position, match_end)
        position = match_end
        for width in widths:
            for end in range(
                max(end_word, width), min(end_word + width - n_words, len(words)) + 1
            ):
                yield end, width


def _scan(matcher: Broadcast, text: bytes) -> tuple[int, list[tuple]]:
    (automaton, item_ids_by_window), words = matcher.value, _words(text)
    spans_by_item = defaultdict(list)
    for end_word, width in sorted(set(_find_candidate_windows(automaton, words))):
        for item_id in item_ids_by_window.get(
            b" ".join(words[end_word - width : end_word]), ()
        ):
            first_word, spans = end_word - width, spans_by_item[item_id]
            while spans and spans[-1][1] >= first_word:
                first_word = min(first_word, spans.pop()[0])
            spans.append((first_word, end_word))
    char_offsets = (
        [word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))]
        if spans_by_item
        else []
    )
    return len(words), sorted(
        (start, end, item_id, char_offsets[start][0], char_offsets[end - 1][1])
        for item_id, spans in spans_by_item.items()
        for start, end in spans
    )


def _count_covered_words(passages_col: str) -> Column:
    """Count the words covered by at least one passage. The passages must be sorted."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reached")
        )

    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc["reached"], passage["end_word"])
        return make_state(
            acc["covered"]
            + max_end
            - F.greatest(acc["reached"], passage["first_word"]),
            max_end,
        )

    return F.aggregate(passages_col, make_state(F.lit(0), F.lit(0)), merge_passage)[
        "covered"
    ]
