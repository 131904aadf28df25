"""Suffix array operations that run within a single task.

A window is a substring of ``match_bytes`` bytes. Each window samples its minimizer: among the suffixes whose first
``depth`` bytes lie inside the window, the one with the lowest prefix hash. The choice depends only on the window's
content, so equal windows always sample suffixes with equal prefixes, and a sparse suffix array finds every repeat that
a full one would. See Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers" (2015).

Each sampled suffix represents a span of its text: the ``start`` to ``end`` byte range of the windows that sample it.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Longer texts are sampled in overlapping segments, so that a position fits in the low 16 bits of a 32-bit rank.
SEGMENT_BYTES = 1 << 16

_MULTIPLIER_32 = 0x9E3779B1
_MULTIPLIER_64 = 0x9E3779B97F4A7C15


def sample_suffixes(texts: Sequence[bytes], match_bytes: int, depth: int) -> pa.Table:
    """Sample suffixes from ``texts``, returning each ``prefix``, its source ``row`` and its ``start`` and ``end``."""
    empty = np.empty(0, np.int32)
    samples = [(np.empty(0, f"S{depth}"), empty, empty, empty)]
    for row, text in enumerate(texts):
        for offset in range(
            0, len(text) - match_bytes + 1, SEGMENT_BYTES - match_bytes + 1
        ):
            prefixes, starts, ends = _sample_segment(
                text[offset : offset + SEGMENT_BYTES], match_bytes, depth
            )
            samples.append(
                (prefixes, np.full(len(starts), row), offset + starts, offset + ends)
            )
    prefixes, *int_columns = map(np.concatenate, zip(*samples, strict=True))
    prefix_column = pa.Array.from_buffers(
        pa.binary(depth), len(prefixes), [None, pa.py_buffer(prefixes.tobytes())]
    )
    return pa.table(
        [prefix_column, *(column.astype(np.int32) for column in int_columns)],
        ["prefix", "row", "start", "end"],
    )


def get_prefixes(suffixes: pa.Table) -> np.ndarray:
    """Return the prefixes as fixed-width byte strings, which compare lexicographically."""
    column = suffixes["prefix"].combine_chunks()
    width = column.type.byte_width
    return np.frombuffer(
        column.buffers()[1] or b"", f"S{width}", len(column), column.offset * width
    )


def compute_prefix_seeds(suffixes: pa.Table) -> np.ndarray:
    """Return a non-negative hash of each prefix. It is only used for partitioning, so collisions are harmless."""
    prefixes = get_prefixes(suffixes)
    hashes = np.zeros(len(prefixes), np.uint64)
    for column in prefixes.view(np.uint8).reshape(-1, prefixes.itemsize).T:
        hashes = (hashes + column) * np.uint64(_MULTIPLIER_64)
    return (hashes >> np.uint64(16)).view(np.int64)


def sort_suffixes(suffixes: pa.Table) -> pa.Table:
    """Sort the suffixes by prefix."""
    return suffixes.take(np.argsort(get_prefixes(suffixes), kind="stable"))


def merge_suffixes(left: pa.Table, right: pa.Table) -> pa.Table:
    """Merge two sorted suffix arrays without re-sorting."""
    insert_positions = np.searchsorted(get_prefixes(left), get_prefixes(right))
    merge_order = np.insert(
        np.arange(left.num_rows),
        insert_positions,
        left.num_rows + np.arange(right.num_rows),
    )
    return pa.concat_tables([left, right]).take(merge_order)


def flag_adjacent_duplicates(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted strings: equal to the previous value, and equal to either neighbour."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[:-1], equals_previous[:-1] | equals_previous[1:]


def find_repeated_ranges(
    spans: Sequence[bytes], match_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (span index, start, end) for each run of repeated windows, using a full suffix array of depth ``match_bytes``."""
    offsets = np.cumsum([0, *map(len, spans)])
    positions = np.concatenate(
        [
            np.arange(len(span) - match_bytes + 1) + offsets[span_index]
            for span_index, span in enumerate(spans)
        ]
    )
    windows = _sliding_string_view(b"".join(spans), match_bytes)
    suffix_array = positions[np.argsort(windows[positions], kind="stable")]
    repeat_positions = np.sort(
        suffix_array[flag_adjacent_duplicates(windows[suffix_array])[1]]
    )
    if len(repeat_positions):
        for run in np.split(
            repeat_positions, np.flatnonzero(np.diff(repeat_positions) > 1) + 1
        ):
            span_index = int(np.searchsorted(offsets, run[0], side="right")) - 1
            yield span_index, int(run[0] - offsets[span_index]), int(
                run[-1] - offsets[span_index]
            ) + match_bytes


def _sample_segment(
    segment: bytes, match_bytes: int, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = _reduce_sliding_windows(
        np.frombuffer(segment, np.uint8).astype(np.uint32), depth, _combine_hashes
    )
    ranks = hashes * np.uint32(_MULTIPLIER_32) & np.uint32(0xFFFF0000) | np.arange(
        len(hashes), dtype=np.uint32
    )
    minimizers = _reduce_sliding_windows(
        ranks, match_bytes - depth + 1, lambda left, right, _: np.minimum(left, right)
    )
    starts = _differs_from_previous(minimizers).nonzero()[0]
    prefixes = _sliding_string_view(segment, depth)[minimizers[starts] & 0xFFFF]
    # Periodic text samples the same prefix in every period. Two spans that match each other cover the whole run.
    keep_mask = _differs_from_previous(prefixes)
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    starts = starts[keep_mask]
    return (
        prefixes[keep_mask],
        starts,
        np.concatenate([starts[1:], [len(minimizers)]]) + match_bytes - 1,
    )


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The two halves may overlap in the last step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    return left * np.uint32(pow(_MULTIPLIER_32, step, 1 << 32)) + right


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _sliding_string_view(data: bytes, length: int) -> np.ndarray:
    """Return a zero-copy view of every ``length``-byte substring of ``data``."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
