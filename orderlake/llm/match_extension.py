"""Extend matches between sampled suffixes to the exact repeated byte ranges.

Pieces whose suffixes share a prefix have the same ``seed``, and every occurrence of a window is in a piece with the
same seed. Identical pieces are duplicates in full, so they only need counting, however many there are. The distinct
pieces of a seed are matched with a full suffix array in a single task. Skewed seeds that are too large for one task,
such as a short line found in millions of documents, are resampled with longer prefixes, which splits them without
missing any repeats.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.suffix_arrays import (
    find_repeated_ranges,
    sample_suffixes,
    compute_prefix_seeds,
)
from orderlake.llm.text_blocks import TextBlocks
from orderlake.llm.texts import rechunk_batches
from orderlake.operators.joins import lookup_join
from orderlake.session import stage

SPAN_COLUMNS = ["block", "row", "start", "end"]
SPAN_SCHEMA = "block long, row int, start int, end int"

_SPAN_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "row": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)
_RESAMPLE_CHUNK_BYTES = 1024 * 1024


def find_repeated_spans(
    texts: TextBlocks,
    pieces: DataFrame,
    match_bytes: int,
    depth: int,
    max_task_windows: int,
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover exactly the windows of ``pieces`` occurring more than once."""
    pieces = stage(
        texts.at(pieces, _with_digests, f"{SPAN_SCHEMA}, seed long, digest binary"),
        "pieces",
    )
    distinct_df = pieces.groupBy("seed", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct(*SPAN_COLUMNS)).alias("place")
    )
    distinct_df = stage(
        distinct_df.select("seed", "digest", "copies", "place.*"), "piece-kinds"
    )
    duplicates_df = lookup_join(
        pieces, distinct_df.filter("copies > 1").select("digest"), ["digest"], "semi"
    ).select(*SPAN_COLUMNS)

    seed_stats_df = distinct_df.groupBy("seed").agg(
        (
            F.sum(F.col("end") - F.col("start") - match_bytes + 1) > max_task_windows
        ).alias("crowded"),
        F.expr("count(*) > 1 AND min(copies) = 1 AS undecided"),
    )
    unresolved_df = lookup_join(
        distinct_df, seed_stats_df.filter("undecided"), ["seed"], "inner"
    ).select(*SPAN_COLUMNS, "seed", "crowded")
    unresolved_df = stage(
        texts.at(
            unresolved_df, _with_bytes, f"{unresolved_df.schema.toDDL()}, bytes binary"
        ),
        "open-pieces",
    )
    partitioned_df = (
        unresolved_df.filter("NOT crowded")
        .repartition("seed")
        .sortWithinPartitions("seed")
    )
    spans_df = duplicates_df.union(
        partitioned_df.mapInArrow(
            partial(_find_repeats_by_seed, match_bytes), SPAN_SCHEMA
        )
    )

    skewed_df = unresolved_df.filter("crowded")
    if skewed_df.isEmpty():
        return spans_df
    depth = match_bytes - (match_bytes - depth) // 4
    resampled_df = skewed_df.mapInArrow(
        partial(_resample_suffixes, match_bytes, depth),
        f"{SPAN_SCHEMA}, seed long, prefix binary",
    )
    if depth < match_bytes:
        return spans_df.union(
            find_repeated_spans(
                texts, resampled_df.drop("prefix"), match_bytes, depth, max_task_windows
            )
        )
    # Base case: the prefix is a full window, and every window in a piece equals that prefix.
    windows_df = stage(resampled_df, "windows")
    counts_df = windows_df.groupBy("prefix").agg(
        F.sum(F.col("end") - F.col("start") - match_bytes + 1).alias("count")
    )
    return spans_df.union(
        lookup_join(
            windows_df, counts_df.filter("count > 1"), ["prefix"], "semi"
        ).select(*SPAN_COLUMNS)
    )


def _iter_span_bytes(docs: pa.Table, places: pa.Table) -> Iterator[bytes]:
    texts = docs["text"].to_pylist()
    ranges = zip(
        *(places[name].to_numpy().tolist() for name in ("row", "start", "end")),
        strict=True,
    )
    return (texts[row][start:end] for row, start, end in ranges)


def _with_digests(docs: pa.Table, places: pa.Table) -> pa.Table:
    # Deduplicate first: several batches may have matched the same piece, which must not count as a duplicate of itself.
    places = places.group_by([*SPAN_COLUMNS, "seed"], use_threads=False).aggregate([])
    digests = [
        hashlib.blake2b(piece, digest_size=16).digest()
        for piece in _iter_span_bytes(docs, places)
    ]
    return places.append_column("digest", pa.array(digests, pa.binary()))


def _with_bytes(docs: pa.Table, places: pa.Table) -> pa.Table:
    return places.append_column(
        "bytes", pa.array(_iter_span_bytes(docs, places), pa.binary())
    )


def _find_repeats_by_seed(
    match_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_spans() -> Iterator[dict]:
        for _, group in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("seed"),
        ):
            pieces = list(group)
            for idx, start, end in find_repeated_ranges(
                [piece["bytes"] for piece in pieces], match_bytes
            ):
                yield pieces[idx] | {
                    "start": pieces[idx]["start"] + start,
                    "end": pieces[idx]["start"] + end,
                }

    spans = iter_spans()
    while chunk := list(islice(spans, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _SPAN_ARROW_SCHEMA)


def _resample_suffixes(
    match_bytes: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pieces in rechunk_batches(batches, _RESAMPLE_CHUNK_BYTES):
        samples = sample_suffixes(pieces["bytes"].to_pylist(), match_bytes, depth)
        parent_spans = pa.table(pieces.select(SPAN_COLUMNS)).take(samples["row"])
        start, end = (
            pc.add(parent_spans["start"], samples[bound]) for bound in ("start", "end")
        )
        columns = [
            parent_spans["block"],
            parent_spans["row"],
            start,
            end,
            compute_prefix_seeds(samples),
            samples["prefix"].cast(pa.binary()),
        ]
        yield from pa.table(columns, [*SPAN_COLUMNS, "seed", "prefix"]).to_batches()
