"""Feature extraction for the two document views used in co-training. The feature sets are disjoint.

The text view covers content: discriminative stem densities, character class ratios, and word repetition. The page view
covers crawl metadata: source, language, declared size, layout, and compressed size.
"""

import math
import operator
import string
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import make_arrow_udf, utf8_or_empty
from orderlake.session import stage

# Two stem lists per target: the positively associated stems, then the negatively associated ones.
Lexicons = Sequence[Sequence[bytes]]
# Feature indices per stem: its own and its lexicons'. Keyed by shortest stem so that most words need one lookup.
StemPositions = dict[bytes, dict[bytes, list[int]]]

VIEWS = ("text_view", "page_view")
# Number of continuous metrics at the start of each view. The remaining features are indicators and densities.
NUM_PAGE_METRICS = 6
NUM_SOURCE_BUCKETS = 32
NUM_LANGUAGE_BUCKETS = 16
# Stems are word prefixes of these byte lengths, which groups inflected forms in any language.
STEM_BYTES = (4, 6, 8)
STEMS_PER_TARGET = 48
# Long texts contain nearly every stem at least once, so each stem is tested at all of these relative frequencies.
STEM_SHARE_THRESHOLDS = (0, 1 / 512, 1 / 256, 1 / 128, 1 / 64)
# Critical value of the G-test at a significance level of about 1 in 2,000.
MIN_G_STATISTIC = 12.0
# Smoothing term added to the word count, so that one match does not inflate the density of a very short text.
PRIOR_WORDS = 20

_KNOT_QUANTILES = (0, 0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98, 1)
_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = np.array(
    [
        [chr(byte) in members for byte in range(256)]
        for members in (
            set(string.ascii_uppercase),
            set(string.digits),
            set(_SENTENCE_PUNCTUATION),
            set(string.punctuation) - set(_SENTENCE_PUNCTUATION),
        )
    ]
).astype(float)
_STRIP_PUNCTUATION_TABLE = bytes(
    0x20 if chr(byte) in string.punctuation else byte for byte in range(256)
).lower()


def extract_view_features(lexicons: Lexicons) -> Column:
    """Build a ``views`` struct of packed float32 vectors from ``text``, ``source``, ``lang`` and ``n_chars``."""
    stem_positions: StemPositions = {}
    for feature_idx, stem in enumerate(_build_vocabulary(lexicons), len(lexicons)):
        lexicon_indices = [i for i, lexicon in enumerate(lexicons) if stem in lexicon]
        stem_positions.setdefault(stem[: STEM_BYTES[0]], {})[stem] = [
            feature_idx,
            *lexicon_indices,
        ]
    source = F.pmod(F.xxhash64("source"), F.lit(NUM_SOURCE_BUCKETS))
    language = F.pmod(F.xxhash64("lang"), F.lit(NUM_LANGUAGE_BUCKETS))
    encode = partial(
        _encode_views, stem_positions, len(lexicons), len(_build_vocabulary(lexicons))
    )
    views_udf = make_arrow_udf(encode, "struct<text_view: binary, page_view: binary>")
    return views_udf(
        utf8_or_empty(),
        F.greatest(F.col("n_chars").cast("long"), F.lit(0)),
        source,
        language,
    ).alias("views")


def get_view_dimensions(lexicons: Lexicons) -> dict[str, int]:
    """Return the number of features in each view."""
    n_densities = 2 * len(lexicons) + len(_build_vocabulary(lexicons))
    return {
        "text_view": NUM_PAGE_METRICS + n_densities,
        "page_view": NUM_PAGE_METRICS + NUM_SOURCE_BUCKETS + NUM_LANGUAGE_BUCKETS,
    }


def select_discriminative_stems(labelled_df: DataFrame, n_targets: int) -> Lexicons:
    """Select the stems in ``text`` most positively and negatively associated with each of ``labels``, by G-test."""
    label_cols = [F.col("labels")[target] for target in range(n_targets)]
    label_counts = F.array(
        *[F.array(F.count(label), F.count_if(label == 1)) for label in label_cols]
    ).alias("tallies")
    stem_levels_udf = make_arrow_udf(
        _compute_stem_levels, "array<struct<stem: binary, levels: int>>"
    )
    stems_df = labelled_df.select("labels", F.inline(stem_levels_udf(utf8_or_empty())))
    by_stem_level = stems_df.withColumn(
        "level", F.explode(F.sequence(F.lit(1), "levels"))
    ).groupBy("stem", "level")
    counts_df = stage(
        by_stem_level.agg(label_counts, F.count("*").alias("docs")).filter("docs > 1"),
        "stem-tallies",
    )

    lexicons = []
    for target, (n_rows, n_positives) in enumerate(
        labelled_df.agg(label_counts).first()[0]
    ):
        stem_rows = F.col("tallies")[target][0]
        stem_positives = F.col("tallies")[target][1]
        split_ll = _log_likelihood(stem_rows, stem_positives) + _log_likelihood(
            n_rows - stem_rows, n_positives - stem_positives
        )
        g_statistic = 2 * (
            split_ll - _log_likelihood(F.lit(n_rows), F.lit(n_positives))
        )
        ranked_df = counts_df.filter(g_statistic >= MIN_G_STATISTIC).orderBy(
            g_statistic.desc(), "stem", "level"
        )
        candidates = (
            ranked_df.limit(10 * STEMS_PER_TARGET)
            .select("stem", stem_positives * n_rows > stem_rows * n_positives)
            .collect()
        )
        polarities: dict[bytes, bool] = {}
        for stem, is_positive in (
            (bytes(stem), is_positive) for stem, is_positive in candidates
        ):
            is_redundant = any(
                stem in _extract_stems(other) or other in _extract_stems(stem)
                for other in polarities
            )
            if not is_redundant and len(polarities) < STEMS_PER_TARGET:
                polarities[stem] = is_positive
        lexicons += [
            sorted(stem for stem in polarities if polarities[stem] is polarity)
            for polarity in (True, False)
        ]
    return lexicons


@dataclass(frozen=True)
class Scaling:
    """Piecewise linear encoder for a packed view. Each metric becomes one [0, 1] feature per interval of ``knots``."""

    width: int
    knots: np.ndarray

    @classmethod
    def fitted(cls, packed: pa.Array, width: int) -> "Scaling":
        """Fit the knots to sample quantiles, so that a linear model can capture nonlinear effects."""
        metrics = (
            _unpack_features(packed, width)[:, :NUM_PAGE_METRICS]
            if len(packed)
            else np.zeros((1, NUM_PAGE_METRICS))
        )
        return cls(width, np.quantile(metrics, _KNOT_QUANTILES, axis=0))

    def __call__(self, packed: pa.Array) -> np.ndarray:
        features = _unpack_features(packed, self.width)
        bin_widths = np.maximum(np.diff(self.knots, axis=0), 1e-3)
        encoded = np.clip(
            (features[:, None, :NUM_PAGE_METRICS] - self.knots[:-1]) / bin_widths, 0, 1
        )
        return np.hstack(
            [
                encoded.reshape(len(features), bin_widths.size),
                features[:, NUM_PAGE_METRICS:],
            ]
        )


def _unpack_features(packed: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), "<f4").reshape(-1, width)


def _log_likelihood(n_rows: Column, n_positives: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``n_positives`` out of ``n_rows`` at the observed rate."""
    pos_term, neg_term, total_term = (
        count * F.log(F.greatest(count, F.lit(1)))
        for count in (n_positives, n_rows - n_positives, n_rows)
    )
    return pos_term + neg_term - total_term


def _words(text: bytes) -> list[bytes]:
    return text.translate(_STRIP_PUNCTUATION_TABLE).split()


def _build_vocabulary(lexicons: Lexicons) -> list[bytes]:
    return sorted(set().union(*lexicons))


def _extract_stems(word: bytes) -> set[bytes]:
    return {word[:length] for length in STEM_BYTES}


def _compute_stem_levels(text: bytes) -> list[tuple[bytes, int]]:
    """Return each stem in the text with the number of ``STEM_SHARE_THRESHOLDS`` its relative frequency reaches."""
    words, stem_counts = _words(text), Counter()
    for word, count in Counter(words).items():
        for stem in _extract_stems(word):
            stem_counts[stem] += count
    return [
        (stem, bisect_right(STEM_SHARE_THRESHOLDS, count / len(words)))
        for stem, count in stem_counts.items()
    ]


def _encode_views(
    places: StemPositions, n_lexicons: int, n_stems: int, text: bytes, *page: int
) -> tuple[bytes, bytes]:
    return (
        _extract_text_features(places, n_lexicons, n_stems, text).tobytes(),
        _extract_page_features(text, *page).tobytes(),
    )


def _extract_text_features(
    places: StemPositions, n_lexicons: int, n_stems: int, text: bytes
) -> np.ndarray:
    words = _words(text)
    word_counts = Counter(words)
    char_ratios = (
        _CHARACTER_CLASSES
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    lexical_diversity = math.log(len(word_counts) + 2) / math.log(len(words) + 2)
    adjacent_repeat_rate = sum(map(operator.eq, words, words[1:])) / max(len(words), 1)

    hits = [0] * (n_lexicons + n_stems)
    min_stem_bytes = STEM_BYTES[0]
    for word in word_counts:
        if indices_by_stem := places.get(word[:min_stem_bytes]):
            for idx in {
                idx
                for stem in _extract_stems(word)
                for idx in indices_by_stem.get(stem, ())
            }:
                hits[idx] += word_counts[word]
    # Lexicon totals let rare stems share a weight with the others. A single hit may be noise, so also count without it.
    hits_after_first = [max(count - 1, 0) for count in hits[:n_lexicons]]
    hits_per_100_words = np.array(hits + hits_after_first) * (
        100 / (len(words) + PRIOR_WORDS)
    )
    return np.concatenate(
        [
            char_ratios,
            [lexical_diversity, adjacent_repeat_rate],
            2 * np.log1p(hits_per_100_words),
        ],
        dtype="<f4",
    )


def _extract_page_features(
    text: bytes, n_chars: int, source_bucket: int, language_bucket: int
) -> np.ndarray:
    size = len(text) + 1
    n_lines = text.count(b"\n") + 1
    n_words = text.count(b" ") + 1
    compressed_size = len(zlib.compress(text, 1))
    features = np.zeros(
        NUM_PAGE_METRICS + NUM_SOURCE_BUCKETS + NUM_LANGUAGE_BUCKETS, "<f4"
    )
    features[:NUM_PAGE_METRICS] = np.log(
        [
            n_chars + 1,
            n_lines,
            size / n_lines,
            size / n_words,
            compressed_size / size,
            compressed_size / n_words,
        ]
    )
    features[
        [
            NUM_PAGE_METRICS + source_bucket,
            NUM_PAGE_METRICS + NUM_SOURCE_BUCKETS + language_bucket,
        ]
    ] = 1
    return features
