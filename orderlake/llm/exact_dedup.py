"""Exact deduplication using Grace hashing. Hashes only partition records; equality is checked on the full content.

Records are spilled to Parquet files in the shared directory and hash-partitioned into buckets. A bucket that fits the
memory budget is deduplicated in a single task with an open-addressing hash table. Oversized buckets are spilled and
recursively repartitioned with a new hash seed. Duplicates are merged map-side before each spill, so even a heavily
skewed text that makes up a third of the corpus shrinks at every level until it fits.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import rechunk_batches
from orderlake.operators.joins import broadcast_if_small, lookup_join
from orderlake.session import stage

BUCKET_BYTES = 16 * 1024 * 1024

# A bucket fits this many records regardless of size; otherwise duplicates of a very large text could never be compared.
_MIN_BUCKET_CAPACITY = 8
_RECORD_OVERHEAD_BYTES = 100
_BUCKETS_PER_PARTITION = 4


def find_exact_duplicates(
    docs: DataFrame, content: Column | str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content's SHA-256 ``digest`` for each row.

    Rows are duplicates if their ``content``, a column or a normalising expression, is identical. The row with the
    largest id in each group is ``kept``. ``bucket_bytes`` limits the content per hash table and does not affect the result.

    Content is compared in full regardless of length, and null is treated as empty. Fully repeated rows each produce an
    output row and count towards ``group_size``, but exactly one row per group is kept. Null ids have the lowest
    priority. Other columns are ignored, and empty input returns no rows.
    """
    records = docs.select(
        "doc_id", F.coalesce(content, F.lit("")).cast("binary").alias("content")
    ).withColumns(
        {
            "digest": F.unhex(F.sha2("content", 256)),
            "record": F.monotonically_increasing_id(),
        }
    )
    assignments_df = stage(
        _assign_duplicate_groups(records, bucket_bytes, level=0), "exact-groups"
    )
    groups_df = assignments_df.groupBy("group").agg(
        F.max(F.struct("doc_id", "record")).alias("winner"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(assignments_df, groups_df, ["group"]).selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "record = winner.record AS kept",
        "digest",
    )


def find_first_occurrences(contents: list[bytes], hashes: list[int]) -> np.ndarray:
    """Return the index of each value's first occurrence, using linear probing with a load factor below 0.5."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots: list[int | None] = [None] * (mask + 1)
    first_indices = np.empty(len(contents), np.int64)
    for idx, (content, hash_value) in enumerate(zip(contents, hashes, strict=True)):
        # Use the high bits: the low bits determined the bucket, so they may all be identical here.
        slot = hash_value >> 32 & mask
        while slots[slot] is not None and contents[slots[slot]] != content:
            slot = (slot + 1) & mask
        if slots[slot] is None:
            slots[slot] = idx
        first_indices[idx] = slots[slot]
    return first_indices


def _assign_duplicate_groups(
    records: DataFrame, bucket_bytes: int, level: int
) -> DataFrame:
    """Replace ``content`` with ``group``, a ``record`` id shared by all records with identical content."""
    hashed_df = records.withColumn("hash", F.xxhash64(F.lit(level), "content"))
    merged_df = hashed_df.mapInArrow(
        partial(_deduplicate_locally, bucket_bytes),
        hashed_df.schema.toNullable().add("twin", "long"),
    )
    record_bytes = F.least(
        F.length("content") + _RECORD_OVERHEAD_BYTES,
        F.lit(bucket_bytes // _MIN_BUCKET_CAPACITY),
    )
    spilled_df = stage(
        merged_df.withColumn("weight", record_bytes), f"grace-spill-{level}"
    )

    distinct_df = spilled_df.filter("record = twin").select(
        "record", "content", "hash", "weight"
    )
    min_buckets = math.ceil(
        2 * (distinct_df.agg(F.sum("weight")).first()[0] or 0) / bucket_bytes
    )
    n_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = distinct_df.withColumn(
        "bucket",
        F.pmod("hash", F.lit(max(min_buckets, _BUCKETS_PER_PARTITION * n_partitions))),
    )
    bucket_sizes_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.sum("weight") / bucket_bytes).alias("tables")
    )
    oversized_df = broadcast_if_small(bucket_sizes_df.filter("tables > 1"))

    groups_df = (
        bucketed_df.join(oversized_df, "bucket", "anti")
        .groupBy("bucket")
        .applyInArrow(_resolve_bucket_groups, "twin long, group long")
    )
    if not oversized_df.isEmpty():
        salt = F.pmod(F.xxhash64("record"), "tables")
        overflow_df = (
            bucketed_df.join(oversized_df, "bucket")
            .repartition("hash", salt)
            .sortWithinPartitions("hash")
        )
        groups_df = groups_df.union(
            _assign_duplicate_groups(
                overflow_df.select("record", "content"), bucket_bytes, level + 1
            )
        )
    passthrough_cols = [column for column in records.columns if column != "content"]
    return lookup_join(spilled_df, groups_df, ["twin"]).select(
        *passthrough_cols, "group"
    )


def _deduplicate_locally(
    bucket_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Set ``twin`` to the first record in the chunk with identical content, and null out the content of duplicates."""
    for chunk in rechunk_batches(batches, bucket_bytes, _MIN_BUCKET_CAPACITY):
        first_indices = find_first_occurrences(
            chunk["content"].to_pylist(), chunk["hash"].to_pylist()
        )
        contents = pc.if_else(
            pa.array(first_indices == np.arange(len(first_indices))),
            chunk["content"],
            None,
        )
        compacted = chunk.set_column(
            chunk.schema.get_field_index("content"), "content", contents
        )
        yield compacted.append_column("twin", chunk["record"].take(first_indices))


def _resolve_bucket_groups(bucket: pa.Table) -> pa.Table:
    first_indices = find_first_occurrences(
        bucket["content"].to_pylist(), bucket["hash"].to_pylist()
    )
    return pa.table(
        {"twin": bucket["record"], "group": bucket["record"].take(first_indices)}
    )
