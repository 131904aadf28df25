"""Document scoring with count-based language models that may be too large for a single machine.

A model treats a text as a sequence of events, such as words or bytes in context, and the text's log probability is the
sum over its events. A size-limited table of the most frequent events is broadcast, so nearly all events are scored
map-side. The remaining events are joined against the full model, so the split does not affect scores.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import rechunk_batches, text_or_empty
from orderlake.session import stage

EventExtractor = Callable[[pa.Array], pa.ListArray]

MAX_BROADCAST_EVENTS = 500_000
MAX_BROADCAST_EVENT_BYTES = 32

_TEXT_CHUNK_BYTES = 2 * 1024 * 1024
_COUNT_CHUNK_BYTES = 24 * 1024 * 1024


@dataclass(frozen=True)
class CountBasedModel:
    """A language model defined by its event counts.

    ``events`` splits each text into one or more events, and ``counts`` holds each training ``event`` and its ``count``.
    ``price`` adds ``log10p`` and ``known`` (seen in training) to any DataFrame with an ``event`` column.
    """

    events: EventExtractor
    counts: DataFrame
    price: Callable[[DataFrame], DataFrame]


def count_events(docs: DataFrame, events: EventExtractor, event_type: str) -> DataFrame:
    """Return the ``count`` of each ``event`` across all texts, pre-aggregating in each task before the shuffle."""
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_partition_events, events), f"event {event_type}, count long"
    )
    return stage(
        partial_counts.groupBy("event").agg(F.sum("count").alias("count")),
        "event-counts",
    )


def score_documents(
    docs: DataFrame,
    models: Mapping[str, CountBasedModel],
    keys: Sequence[str] = ("doc_id",),
    broadcast_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Return each row's ``keys`` and, under each model's name, a struct of ``n_events``, ``n_known`` and ``log10p``.

    ``text`` is never truncated, and null is treated as empty. Rows with null or duplicate keys are preserved.
    Other columns are ignored, and empty input produces no rows.
    """
    sc = docs.sparkSession.sparkContext
    tables = [
        (model.events, sc.broadcast(_collect_frequent_events(model, broadcast_events)))
        for model in models.values()
    ]
    texts = docs.select(F.struct(*keys).alias("keys"), text_or_empty().alias("text"))
    model_fields = [
        f"model_{i} struct<n_events: long, log10p: double, rare: array<{dict(model.counts.dtypes)['event']}>>"
        for i, model in enumerate(models.values())
    ]
    partial_scores = texts.mapInArrow(
        partial(_score_partition, tables),
        ", ".join([texts.drop("text").schema.toDDL(), *model_fields]),
    )
    staged_scores = scored = stage(
        partial_scores.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )

    score_columns = []
    for i, (name, model) in enumerate(models.items()):
        partial_score = F.col(f"model_{i}")
        rare_score = F.col(f"rest_{i}")
        rare_totals = F.struct(
            F.sum("log10p").alias("log10p"),
            F.count_if(~F.col("known")).alias("n_unknown"),
        )
        rare_log_probs = model.price(
            staged_scores.select("row", F.explode(partial_score["rare"]).alias("event"))
        )
        scored = scored.join(
            rare_log_probs.groupBy("row").agg(rare_totals.alias(f"rest_{i}")),
            "row",
            "left",
        )
        total_score = F.struct(
            partial_score["n_events"].alias("n_events"),
            (partial_score["n_events"] - F.zeroifnull(rare_score["n_unknown"])).alias(
                "n_known"
            ),
            (partial_score["log10p"] + F.zeroifnull(rare_score["log10p"])).alias(
                "log10p"
            ),
        )
        score_columns.append(total_score.alias(name))
    return scored.select("keys.*", *score_columns)


def _collect_frequent_events(model: CountBasedModel, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short events with their ``log10p``, using a histogram to avoid a sort."""
    short_events = model.counts.filter(
        F.octet_length(F.col("event").cast("string")) <= MAX_BROADCAST_EVENT_BYTES
    )
    binned_events = short_events.withColumn("band", F.floor(4 * F.log2("count")))
    selected_bins, running_total = [], 0
    for bin_id, n_events in sorted(
        binned_events.groupBy("band").count().collect(), reverse=True
    ):
        if (running_total := running_total + n_events) <= limit:
            selected_bins.append(bin_id)
    return (
        model.price(
            binned_events.filter(F.col("band").isin(selected_bins)).select("event")
        )
        .select("event", "log10p")
        .toArrow()
    )


def _count_partition_events(
    events: EventExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = (
        pc.value_counts(events(docs["text"]).flatten())
        for docs in rechunk_batches(batches, _TEXT_CHUNK_BYTES)
    )
    for count_batch in rechunk_batches(
        map(pa.RecordBatch.from_struct_array, counts), _COUNT_CHUNK_BYTES
    ):
        totals = (
            pa.table(count_batch)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        yield from totals.select(["values", "counts_sum"]).rename_columns(
            ["event", "count"]
        ).to_batches()


def _score_partition(
    tables: list[tuple[EventExtractor, Broadcast]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in rechunk_batches(batches, _TEXT_CHUNK_BYTES):
        scores = {
            f"model_{i}": _sum_frequent_log_probs(
                extract_events(docs["text"]), frequent_events.value
            )
            for i, (extract_events, frequent_events) in enumerate(tables)
        }
        yield pa.record_batch({"keys": docs["keys"], **scores})


def _sum_frequent_log_probs(
    events: pa.ListArray, frequent_events: pa.Table
) -> pa.StructArray:
    """Return each text's event count, the summed log probability of its frequent events, and its remaining events."""
    offsets = events.offsets.to_numpy()
    lookup_indices = (
        pc.index_in(events.values, value_set=frequent_events["event"])
        .fill_null(frequent_events.num_rows)
        .to_numpy()
    )
    log_prob_sums = np.add.reduceat(
        np.append(frequent_events["log10p"].to_numpy(), 0.0)[lookup_indices],
        offsets[:-1],
    )
    rare_positions = np.flatnonzero(lookup_indices == frequent_events.num_rows)
    rare_events = pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, offsets), events.values.take(rare_positions)
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets).astype(np.int64), log_prob_sums, rare_events],
        ["n_events", "log10p", "rare"],
    )
