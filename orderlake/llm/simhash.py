"""Near-duplicate detection using SimHash fingerprints, bucketed by Golay-code fuzzy keys."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.golay import generate_error_patterns, compute_fuzzy_keys
from orderlake.llm.texts import (
    make_arrow_udf,
    utf8_or_empty,
    rechunk_batches,
    document_key,
    replicate_documents,
)
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup_join
from orderlake.session import stage

HASH_SEED = 42
EDGES_PER_TASK = 1_000_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash as a signed integer: the bitwise majority of its shingles' XXH64 hashes.

    Tied bits are zero. Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Texts are never truncated. Null, empty and blank texts have fingerprint zero, which is matched like any other.
    Duplicate rows are preserved. Rows with a null id still connect other rows, and a group with only null ids
    has a null ``component_id``. Other columns are ignored, and empty input produces no rows.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    component_ids = components.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return lookup_join(components, component_ids, ["root"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each group of ``find_near_duplicate_groups``.

    Null ids sort last, ties are broken by content hash, and only one copy of a duplicate row is kept.
    """
    sort_key = F.struct(F.isnull("key.doc_id"), "key")
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
    )
    return replicate_documents(
        docs,
        document_key(),
        representatives.select("first.key", F.lit(1).alias("copies")),
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 256
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all ``fingerprint`` values within ``max_distance`` bits (0 to 4).

    Fingerprints are deduplicated, self-joined on their fuzzy keys and verified by Hamming distance. Buckets larger than
    ``bucket_size`` skip the pairwise comparison and use ``_link_oversized_buckets``, which preserves connectivity.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")
    distinct_fingerprints = stage(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    fuzzy_keys = distinct_fingerprints.mapInArrow(
        partial(_with_fuzzy_keys, max_distance), "fingerprint long, key long"
    )
    bucket_counts = fuzzy_keys.groupBy("key").count().filter("count > 1")
    candidates = stage(
        lookup_join(fuzzy_keys, bucket_counts, ["key"], "inner"), "fuzzy-buckets"
    )
    is_oversized = F.col("count") > bucket_size
    left, right = (
        candidates.filter(~is_oversized).select("key", F.col("fingerprint").alias(side))
        for side in "ab"
    )
    verified_edges = (
        left.join(right, "key")
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )
    return verified_edges.union(
        _link_oversized_buckets(
            candidates.filter(is_oversized).select("fingerprint").distinct(),
            max_distance,
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and the ``root`` fingerprint of its connected component."""
    simhash_udf = make_arrow_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints = stage(
        docs.select(
            document_key().alias("key"),
            simhash_udf(utf8_or_empty()).alias("fingerprint"),
        ),
        "simhash",
    )
    edges = stage(build_fingerprint_edges(fingerprints, max_distance), "links")
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    roots = connected_components(
        edges.coalesce(num_partitions).mapInArrow(_contract_edges, edges.schema)
    )
    with_roots = lookup_join(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return stage(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")),
        "near-duplicates",
    )


def _with_fuzzy_keys(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches, 1 << 17):
        yield pa.record_batch(
            list(compute_fuzzy_keys(batch["fingerprint"].to_numpy(), max_distance)),
            ["fingerprint", "key"],
        )


def _link_oversized_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect nearby fingerprints through shared midpoints in Hamming space instead of comparing all pairs.

    Any two fingerprints within ``max_distance`` share a midpoint, and only a bounded number can share the same one.
    All fingerprints at a midpoint are linked to a single nearby hub, so the cost is linear in the bucket size.
    """
    flip_masks = F.lit(
        generate_error_patterns(64, math.ceil(max_distance / 2)).tolist()
    )
    hub_candidate = F.when(
        F.bit_count("flip") <= max_distance // 2, F.col("fingerprint")
    )
    hub = F.min(hub_candidate).over(Window.partitionBy(F.expr("fingerprint ^ flip")))
    edges = fingerprints.withColumn("flip", F.explode(flip_masks)).select(
        hub.alias("a"), F.col("fingerprint").alias("b")
    )
    return edges.filter("a <> b")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded batch of edges into star graphs with local union-find, avoiding most later shuffles."""
    for edges in rechunk_batches(batches, 16 * EDGES_PER_TASK):
        nodes, endpoint_indices = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        src, dst = endpoint_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes[root]], ["a", "b"])
