"""Exact substring deduplication using a tiered index of suffix arrays.

The index is a short list of levels, each a sparse suffix array stored in sorted shards. Each new batch of documents
gets its own suffix array, which is merge-scanned against every level to find suffixes with the same prefix. It is then
merged with the newest levels while they are of similar size (size-tiered compaction), so both the number of levels and
the number of rewrites per suffix are logarithmic. Only the new batch's suffixes are shuffled. See Bentley and Saxe,
"Decomposable Searching Problems I" (1980).
"""

import json
import math
import uuid
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.match_extension import SPAN_COLUMNS, SPAN_SCHEMA, find_repeated_spans
from orderlake.llm.suffix_arrays import (
    SEGMENT_BYTES,
    flag_adjacent_duplicates,
    merge_suffixes,
    get_prefixes,
    sample_suffixes,
    compute_prefix_seeds,
    sort_suffixes,
)
from orderlake.llm.text_blocks import TextBlocks, read_table, store_blocks, write_table
from orderlake.sources.files import Folder

PREFIX_BYTES = 32
SHARD_TEXT_BYTES = 32 * 1024 * 1024
WINDOWS_PER_TASK = 500_000
# An existing level is merged into the new level unless it is at least this many times as large.
LEVEL_RATIO = 1.5

_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class IndexLevel(NamedTuple):
    """Metadata for a suffix array over ``n_bytes`` of text. ``shards`` is always a power of two."""

    name: str
    n_bytes: int
    shards: int


class SuffixIndex:
    """An append-only corpus on shared storage, indexed to find repeated substrings of at least ``match_bytes``.

    Files are immutable and each load is committed through a single commit file, so an interrupted load leaves the
    index unchanged. Concurrent writers are not supported. ``shard_text_bytes`` and ``task_windows`` limit per-task
    memory and do not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        match_bytes: int = 200,
        shard_text_bytes: int = SHARD_TEXT_BYTES,
        task_windows: int = WINDOWS_PER_TASK,
    ) -> None:
        if not 2 <= match_bytes <= SEGMENT_BYTES // 2:
            raise ValueError(f"match_bytes must be between 2 and {SEGMENT_BYTES // 2}")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._texts = f"{self._folder.uri}/texts"
        self._match_bytes = match_bytes
        self._depth = min(PREFIX_BYTES, match_bytes // 2)
        self._shard_text_bytes = shard_text_bytes
        self._task_windows = task_windows
        if (stored_match_bytes := self._state()["match_bytes"]) != match_bytes:
            raise ValueError(
                f"{path} was built for matches of {stored_match_bytes} bytes"
            )

    def levels(self) -> list[IndexLevel]:
        """Return the current levels, largest first."""
        return [IndexLevel(*level) for level in self._state()["levels"]]

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Add documents (``doc_id`` and ``text``) to the index, split into ``batches`` sequential batches."""
        state = self._state()
        levels = self.levels()
        load_id = uuid.uuid4().hex
        manifest_path = f"loads/{load_id}"
        store_blocks(docs, self._texts, len(state["loads"]), batches).write.parquet(
            self._folder / manifest_path
        )
        blocks = self._read([manifest_path], "block long, batch long, n_bytes long")
        for batch, n_bytes in sorted(blocks.groupBy("batch").sum("n_bytes").collect()):
            if n_bytes >= self._match_bytes:
                texts = TextBlocks(
                    self._texts, blocks.filter(F.col("batch") == batch), n_bytes
                )
                levels = self._add_batch(texts, levels, f"{load_id}-{batch}")
                state["matches"].append(f"matches/{load_id}-{batch}")
        state |= {"levels": levels, "loads": [*state["loads"], manifest_path]}
        self._folder.write_line(f"commits/{len(state['loads']):06d}", json.dumps(state))

    def deduplicated(self) -> DataFrame:
        """Return every indexed row with all repeated substrings of at least ``match_bytes`` removed.

        The columns are ``doc_id``, ``n_bytes`` (size of the original UTF-8 text), ``spans`` (maximal removed ranges)
        and ``kept`` (remaining bytes, which may be cut mid-character). Every occurrence is removed, including
        overlapping ones and those within one document, so no tie-breaking is needed and the result does not depend on
        document order or batching.

        Texts are never truncated, and null is treated as empty. Duplicate rows count as repeats of each other. Rows
        with null or duplicate ids each produce an output row. Other columns are ignored, and an empty index returns
        no rows.
        """
        state = self._state()
        n_bytes = sum(level.n_bytes for level in self.levels())
        texts = TextBlocks(
            self._texts, self._read(state["loads"], "block long"), n_bytes
        )
        matches = self._read(state["matches"], f"{SPAN_SCHEMA}, seed long")
        repeats = find_repeated_spans(
            texts, matches, self._match_bytes, self._depth, self._task_windows
        )
        schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
        return texts.each_with(repeats, _remove_repeated_spans, schema)

    def _add_batch(
        self, texts: TextBlocks, levels: list[IndexLevel], name: str
    ) -> list[IndexLevel]:
        """Write the batch's matches and its merged level, and return the updated list of levels."""
        retained_levels = list(levels)
        n_bytes = texts.n_bytes
        while retained_levels and retained_levels[-1].n_bytes < LEVEL_RATIO * n_bytes:
            n_bytes += retained_levels.pop().n_bytes
        min_shards = math.ceil(
            (n_bytes + sum(level.n_bytes for level in retained_levels))
            / self._shard_text_bytes
        )
        shards = max(
            min_shards,
            self._spark.sparkContext.defaultParallelism,
            *(level.shards for level in levels),
        )
        merged = IndexLevel(name, n_bytes, 1 << (shards - 1).bit_length())

        suffixes = texts.each(
            partial(
                _build_block_suffixes, self._match_bytes, self._depth, merged.shards
            ),
            f"prefix binary, {SPAN_SCHEMA}, shard long, matched boolean",
        )
        folder = f"{self._folder.uri}/levels"
        depth = self._depth

        def merge_scan(shard: pa.Table, incoming: pa.Table) -> pa.Table:
            incoming = _cast_prefix(incoming, pa.binary(depth))
            return _match_and_merge_shard(
                folder,
                shard["shard"][0].as_py(),
                incoming,
                levels,
                retained_levels,
                merged,
            )

        all_shards = self._spark.range(merged.shards).toDF("shard").groupBy("shard")
        matches = all_shards.cogroup(suffixes.groupBy("shard")).applyInArrow(
            merge_scan, f"{SPAN_SCHEMA}, seed long"
        )
        matches.write.parquet(self._folder / f"matches/{name}")
        return [*retained_levels, merged]

    def _state(self) -> dict:
        if latest_commit := self._folder.last("commits/*"):
            return json.loads(self._folder.first_line(latest_commit))
        return {
            "match_bytes": self._match_bytes,
            "levels": [],
            "loads": [],
            "matches": [],
        }

    def _read(self, names: list[str], schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(self._folder / name for name in names)
        )


def _build_block_suffixes(
    match_bytes: int, depth: int, shards: int, block: int, docs: pa.Table
) -> pa.Table:
    """Build a block's suffix array and assign each suffix to a shard.

    To avoid skew from common prefixes, only one suffix per prefix is routed to that prefix's shard. Suffixes already
    ``matched`` within the block need no further lookup and are salted evenly across the shards.
    """
    suffixes = sort_suffixes(
        sample_suffixes(docs["text"].to_pylist(), match_bytes, depth)
    )
    suffixes = suffixes.add_column(
        1, "block", pa.array(np.full(suffixes.num_rows, block))
    )
    is_duplicate, has_match = flag_adjacent_duplicates(get_prefixes(suffixes))
    first_per_prefix = suffixes.filter(~is_duplicate)
    matched = suffixes.filter(has_match)
    salts = np.random.default_rng(block).integers(shards, size=matched.num_rows)
    shard_ids = np.concatenate([compute_prefix_seeds(first_per_prefix) % shards, salts])
    routed = _cast_prefix(
        pa.concat_tables([first_per_prefix, matched]), pa.binary()
    ).append_column("shard", pa.array(shard_ids))
    return routed.append_column(
        "matched", pa.array(np.arange(routed.num_rows) >= first_per_prefix.num_rows)
    )


def _match_and_merge_shard(
    folder: str,
    shard: int,
    incoming: pa.Table,
    levels: list[IndexLevel],
    retained_levels: list[IndexLevel],
    merged: IndexLevel,
) -> pa.Table:
    """Match one shard of a batch against itself and all levels, and write that shard of the ``merged`` level.

    The index stores only one suffix per prefix, because all others have already been reported as matches.
    """
    columns = ["prefix", *SPAN_COLUMNS]
    batch = sort_suffixes(
        incoming.filter(pc.invert(incoming["matched"])).select(columns)
    )
    prefixes = get_prefixes(batch)
    is_duplicate, has_match = flag_adjacent_duplicates(prefixes)
    matches = [incoming.filter(incoming["matched"]).select(columns)]
    shards_to_merge = []
    for level in levels:
        stored = _read_shard(folder, level, shard, merged.shards)
        stored_prefixes = get_prefixes(stored)
        positions = np.searchsorted(stored_prefixes, prefixes)
        hit = positions < stored.num_rows
        hit[hit] = stored_prefixes[positions[hit]] == prefixes[hit]
        matches.append(stored.take(np.unique(positions[hit])))
        is_duplicate = is_duplicate | hit
        has_match = has_match | hit
        if level not in retained_levels:
            shards_to_merge.append(stored)
    write_table(
        _shard_path(folder, merged, shard),
        reduce(merge_suffixes, reversed(shards_to_merge), batch.filter(~is_duplicate)),
    )
    all_matches = pa.concat_tables([*matches, batch.filter(has_match)])
    return all_matches.select(SPAN_COLUMNS).append_column(
        "seed", pa.array(compute_prefix_seeds(all_matches))
    )


def _cast_prefix(suffixes: pa.Table, binary_type: pa.DataType) -> pa.Table:
    """Cast the ``prefix`` column. Sorting requires fixed-width binary, which Spark has no type for."""
    return suffixes.set_column(0, "prefix", suffixes["prefix"].cast(binary_type))


def _shard_path(folder: str, level: IndexLevel, shard: int) -> str:
    return f"{folder}/{level.name}/{shard:07d}.parquet"


def _read_shard(folder: str, level: IndexLevel, shard: int, shards: int) -> pa.Table:
    """Read one of ``shards`` shards of a level, which may have been written with fewer when the index was smaller."""
    stored = read_table(_shard_path(folder, level, shard % level.shards))
    return (
        stored
        if level.shards == shards
        else stored.filter(compute_prefix_seeds(stored) % shards == shard)
    )


def _remove_repeated_spans(docs: pa.Table, repeats: pa.Table) -> pa.Table:
    spans: list[list[tuple[int, int]]] = [[] for _ in range(docs.num_rows)]
    ranges = zip(
        *(repeats[name].to_numpy().tolist() for name in ("row", "start", "end")),
        strict=True,
    )
    for row, start, end in sorted(ranges):
        doc_spans = spans[row]
        if doc_spans and start <= doc_spans[-1][1]:
            doc_spans[-1] = (doc_spans[-1][0], max(end, doc_spans[-1][1]))
        else:
            doc_spans.append((start, end))
    deduped_texts = []
    for text, doc_spans in zip(docs["text"].to_pylist(), spans, strict=True):
        offsets = [0, *(offset for span in doc_spans for offset in span), len(text)]
        deduped_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(offsets[::2], offsets[1::2], strict=True)
            )
        )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
            "spans": pa.array(spans, _SPANS),
            "kept": pa.array(deduped_texts, pa.binary()),
        }
    )
