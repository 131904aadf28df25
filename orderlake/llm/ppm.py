"""A pretrained byte-level language model using prediction by partial matching (PPM).

Each byte is predicted from the longest context in which it was seen during training. Every longer context emits an
escape, weighted by its number of distinct non-excluded bytes (method C), and bytes seen in a longer context are
excluded from the shorter ones. After the empty context, the model falls back to a uniform distribution over the
remaining bytes. See Moffat, "Implementing the PPM Data Compression Scheme" (1990).

An event is a byte n-gram (a byte and its context) packed into one integer, with the most recent byte in the low bits.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.scoring import CountBasedModel, count_events
from orderlake.operators.joins import lookup_join
from orderlake.session import stage

ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the context at the start of a text and serves as the end-of-text symbol.
BOUNDARY_BYTE = b"\xff"


def train_ppm(docs: DataFrame, order: int = 4) -> CountBasedModel:
    """Train a PPM model with contexts of up to ``order`` bytes (0 to 6) on all texts, with A-Z lowercased.

    The model is not pruned. Null and empty texts contribute only the end-of-text symbol, and duplicate rows are each
    counted. With no training data, every byte has probability 1/256. A text's code length in bits is its ``log10p``
    divided by -log10(2).
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    extract_events = partial(_extract_byte_ngrams, order)
    counts = count_events(docs, extract_events, "long")
    return CountBasedModel(
        extract_events,
        counts,
        partial(_compute_log_probs, counts, build_context_trie(counts, order), order),
    )


def build_context_trie(counts: DataFrame, order: int) -> DataFrame:
    """Return one row per trie node: ``depth``, ``context``, next-byte counts (``follow``) and their ``total``.

    A node's parent is its context without the oldest byte. ``excluded`` is the sum of the parent's counts for this
    node's bytes, which is subtracted from the parent's total after an escape from this node.
    """
    edges = (
        _expand_contexts(counts, F.lit(0), order)
        .groupBy("depth", "context", "symbol")
        .agg(F.sum("count").alias("count"))
    )
    symbol_counts = F.map_from_entries(F.collect_list(F.struct("symbol", "count")))
    nodes = stage(
        edges.groupBy("depth", "context").agg(
            symbol_counts.alias("follow"), F.sum("count").alias("total")
        ),
        "ppm",
    )
    parents = nodes.filter(f"depth < {order}").selectExpr(
        "depth + 1 AS depth", "context AS parent", "follow AS above"
    )
    children = nodes.withColumn(
        "parent",
        _last_n_bytes(F.col("context"), F.greatest(F.col("depth") - 1, F.lit(0))),
    )
    excluded = F.expr(
        "aggregate(map_keys(follow), 0L, (mass, symbol) -> mass + above[symbol]) AS excluded"
    )
    joined = children.join(parents, ["depth", "parent"], "left")
    return stage(
        joined.select("depth", "context", "follow", "total", excluded), "ppm-trie"
    )


def _compute_log_probs(
    counts: DataFrame, trie: DataFrame, order: int, rows: DataFrame
) -> DataFrame:
    """Add ``known`` and ``log10p`` to ``rows`` by backing off from each distinct event's longest context."""
    event_counts = rows.select("event").distinct().join(counts, "event", "left")
    events = event_counts.select("event", F.isnotnull("count").alias("known"))
    contexts = _expand_contexts(
        events, F.when(F.col("known"), order).otherwise(0), order
    )
    backoff_steps = lookup_join(contexts, trie, ["depth", "context"]).select(
        "event",
        "known",
        "depth",
        F.zeroifnull(F.try_element_at("follow", F.col("symbol"))).alias("count"),
        F.zeroifnull(F.array_size(F.map_keys("follow"))).alias("kinds"),
        "total",
        "excluded",
    )

    def from_longer_context(column: str) -> Column:
        return F.zeroifnull(
            F.lag(column).over(Window.partitionBy("event").orderBy(F.desc("depth")))
        )

    count = F.col("count")
    escape_count = F.col("kinds") - from_longer_context("kinds")
    denominator = F.col("total") - from_longer_context("excluded") + escape_count
    context_log_prob = F.when(
        (from_longer_context("count") == 0) & (escape_count > 0),
        F.log10(F.when(count > 0, count).otherwise(escape_count) / denominator),
    )
    uniform_log_prob = F.when(
        (F.col("depth") == 0) & (count == 0), -F.log10(ALPHABET_SIZE - F.col("kinds"))
    )
    step_log_probs = backoff_steps.withColumn(
        "log10p", F.zeroifnull(context_log_prob) + F.zeroifnull(uniform_log_prob)
    )
    return lookup_join(
        rows,
        step_log_probs.groupBy("event", "known").agg(F.sum("log10p").alias("log10p")),
        ["event"],
    )


def _expand_contexts(events: DataFrame, min_depth: Column, order: int) -> DataFrame:
    """Explode each event into one row per ``depth`` from ``min_depth`` to ``order``, with ``context`` and ``symbol``."""
    return events.withColumn(
        "depth", F.explode(F.sequence(min_depth, F.lit(order)))
    ).withColumns(
        {
            "context": _last_n_bytes(F.shiftright("event", 8), F.col("depth")),
            "symbol": (F.col("event") % ALPHABET_SIZE).cast("short"),
        }
    )


def _last_n_bytes(packed: Column, n_bytes: Column) -> Column:
    return packed % F.call_function("shiftleft", F.lit(1).cast("long"), 8 * n_bytes)


def _extract_byte_ngrams(order: int, texts: pa.Array) -> pa.ListArray:
    padded_texts = [
        BOUNDARY_BYTE * order + text.lower() + BOUNDARY_BYTE
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    end_offsets = np.cumsum([len(text) for text in padded_texts])
    uint64_windows = np.ndarray(
        end_offsets[-1], ">u8", b"".join([*padded_texts, bytes(7)]), strides=1
    )
    cross_boundary_indices = (end_offsets[:, None] - np.arange(1, order + 1)).ravel()
    events = np.delete(
        uint64_windows >> np.uint64(8 * (7 - order)), cross_boundary_indices
    ).view(np.int64)
    return pa.ListArray.from_arrays(
        np.append(0, end_offsets - order * np.arange(1, len(end_offsets) + 1)), events
    )
