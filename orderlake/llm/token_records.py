"""Token ids stored as length-delimited binary records, with an offset index for random access.

A dataset is a folder containing ``records/part-<shard>.bin`` and a Parquet table ``index``. The index is written last,
so its presence marks the dataset as complete. All numbers are little-endian. The record layout is::

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    payload int64 doc_id, uint8 1 (or 0 if the id is null), uint8 bytes per token id (2 or 4), the token ids
    uint32  masked CRC-32 of the payload

A checksum is masked by rotating it right by 15 bits and adding a constant, which keeps it effective over data that
itself contains checksums.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.task_files import atomic_write, open_file
from orderlake.llm.texts import rechunk_batches, text_or_empty
from orderlake.llm.tokenizing import Encoder
from orderlake.session import stage
from orderlake.sources.files import Folder

MASK_DELTA = 0xA282EAD8

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_METADATA_FORMAT = "<q?B"
_CHUNK_BYTES = 4 * 1024 * 1024
_WRITE_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "shard", "offset", "n_bytes", "start", "n_tokens"], pa.int64()
    )
)
_READ_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def encode_record(payload: bytes) -> bytes:
    """Frame a payload with its length prefix and checksums."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes:
    """Return a record's payload. Raises ``ValueError`` on a length or checksum mismatch."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if encode_record(payload) != record:
        raise ValueError("a token record is damaged: its length or checksum is wrong")
    return payload


class TokenRecords:
    """A dataset of token records on storage shared by all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shards: int | None = None,
    ) -> None:
        """Tokenize each row's ``text`` and write it as one record ending in ``end_id``, in ascending ``doc_id`` order.

        The folder must be new or empty. Rows are range-partitioned by id into ``shards`` files, or as many as Spark
        chooses. Texts are never truncated; null and empty texts produce only ``end_id``. Duplicate rows each get a
        record, ties on id are broken by a hash of the text, and null ids sort last. Other columns are ignored, and
        empty input produces an empty index.
        """
        if self._folder.entries():
            raise FileExistsError(self._folder.path)
        tokenizer = Tokenizer.from_file(tokenizer_path)
        width = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
        vocabulary = self._spark.sparkContext.broadcast(
            {"definition": tokenizer.to_str()}
        )

        # The input partition id is the last sort key, so that a heavily duplicated row can span several files.
        rows = docs.select(
            F.col("doc_id").cast("long"),
            text_or_empty().alias("text"),
            F.spark_partition_id().alias("part"),
        )
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "part"]
        partitioned = (
            rows.repartitionByRange(shards, *sort_keys)
            if shards
            else rows.repartitionByRange(*sort_keys)
        )
        write_shard = partial(_write_shard, self._folder.uri, vocabulary, end_id, width)
        schema = ", ".join(f"{name} long" for name in _WRITE_RESULT_SCHEMA.names)
        entries = stage(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_shard, schema
            ),
            "token-offsets",
        )

        shard_sizes = entries.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        shard_starts = shard_sizes.select(
            "shard",
            (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias(
                "before"
            ),
        )
        # Safe to broadcast: one row per file, so at most one per partition.
        index = entries.join(F.broadcast(shard_starts), "shard").withColumn(
            "start", F.expr("start + before")
        )
        index.select(*_WRITE_RESULT_SCHEMA.names).write.parquet(self._folder / "index")

    def index(self) -> DataFrame:
        """Return the index, with one row per record.

        The columns are ``doc_id``, ``shard``, ``offset``, ``n_bytes``, ``start`` (global token offset) and ``n_tokens``.
        """
        return self._spark.read.parquet(self._folder / "index")

    def shuffled_index(self, seed: int) -> DataFrame:
        """Return the index in a reproducible random order, for one training epoch."""
        shuffle_key = F.xxhash64(F.lit(seed), "start")
        return (
            self.index()
            .repartitionByRange(self._shards(), shuffle_key, "start")
            .sortWithinPartitions(shuffle_key, "start")
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index ``entries`` in order, or all records by default, verifying checksums.

        Returns ``doc_id``, ``start``, ``n_tokens``, and the ``ids`` as little-endian unsigned 32-bit integers.
        """
        if entries is None:
            entries = (
                self.index()
                .repartitionByRange(self._shards(), "start")
                .sortWithinPartitions("start")
            )
        return entries.select("shard", "offset", "n_bytes", "start").mapInArrow(
            partial(_read_records, self._folder.uri),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _shards(self) -> int:
        return (self.index().agg(F.max("shard")).first()[0] or 0) + 1


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return (((checksum >> 15 | checksum << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/records/part-{shard:07d}.bin"


def _write_shard(
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a shard file and yield its index entries, with ``start`` relative to that file."""
    if (first_batch := next(batches, None)) is None:
        return
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in vocabulary.value:
        vocabulary.value["encoder"] = Encoder(vocabulary.value["definition"])
    shard = TaskContext.get().partitionId()
    offset = 0
    start = 0
    with atomic_write(_shard_path(folder, shard)) as file:
        for docs in rechunk_batches(chain([first_batch], batches), _CHUNK_BYTES):
            encoded = vocabulary.value["encoder"].encode(docs["text"])
            sequences = np.split(
                encoded.values.to_numpy().astype(f"<u{width}"),
                encoded.offsets.to_numpy()[1:-1],
            )
            entries = []
            for doc_id, ids in zip(docs["doc_id"].to_pylist(), sequences, strict=True):
                metadata = struct.pack(
                    _METADATA_FORMAT, doc_id or 0, doc_id is not None, width
                )
                n_bytes = file.write(
                    encode_record(
                        metadata + ids.tobytes() + end_id.to_bytes(width, "little")
                    )
                )
                entries.append((doc_id, shard, offset, n_bytes, start, len(ids) + 1))
                offset, start = offset + n_bytes, start + len(ids) + 1
            yield _to_record_batch(entries, _WRITE_RESULT_SCHEMA)


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for shard, entries in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("shard")
    ):
        with open_file(_shard_path(folder, shard)) as file:
            for entry in entries:
                payload = decode_record(file.read_at(entry["n_bytes"], entry["offset"]))
                doc_id, has_id, width = struct.unpack_from(_METADATA_FORMAT, payload)
                ids = np.frombuffer(
                    payload, f"<u{width}", offset=struct.calcsize(_METADATA_FORMAT)
                ).astype("<u4")
                records.append(
                    (
                        doc_id if has_id else None,
                        entry["start"],
                        len(ids),
                        ids.tobytes(),
                    )
                )
                buffered_bytes += entry["n_bytes"]
                if buffered_bytes >= _CHUNK_BYTES:
                    yield _to_record_batch(records, _READ_RESULT_SCHEMA)
                    records, buffered_bytes = [], 0
    if records:
        yield _to_record_batch(records, _READ_RESULT_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
