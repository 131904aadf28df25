"""Text storage for the suffix index: small Parquet blocks, addressed by ``block`` and ``row``.

Positions are shuffled to the task that reads their block, so the full texts are never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.task_files import atomic_write, open_file
from orderlake.llm.texts import utf8_or_empty, rechunk_batches

TASK_BYTES = 16 * 1024 * 1024


def read_table(path: str) -> pa.Table:
    """Read a single Parquet file from within a task."""
    with open_file(path) as file:
        return pq.ParquetFile(file).read(use_threads=False)


def write_table(path: str, table: pa.Table) -> None:
    """Write a single Parquet file atomically from within a task."""
    with atomic_write(path) as file:
        pq.write_table(
            table,
            file,
            compression="zstd",
            use_dictionary=["block"],
            write_statistics=False,
        )


def store_blocks(docs: DataFrame, folder: str, load: int, batches: int) -> DataFrame:
    """Write the texts as blocks, distributed round-robin across ``batches``.

    Returns a manifest of each ``block`` with its ``batch`` and ``n_bytes``. Every task attempt writes its own blocks,
    so only those listed in the persisted manifest are ever read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), utf8_or_empty().alias("text"))
    return texts.mapInArrow(
        partial(_store, folder, load, batches), "block long, batch long, n_bytes long"
    )


@dataclass(frozen=True)
class TextBlocks:
    """A set of stored ``blocks`` and their total text size in bytes."""

    folder: str
    blocks: DataFrame
    n_bytes: int

    def each(self, job: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``job`` to the id and rows of every block."""
        return (
            self.blocks.select("block")
            .repartition(self._tasks)
            .mapInArrow(partial(_map_blocks, self.folder, job), schema)
        )

    def at(
        self,
        positions: DataFrame,
        job: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``job`` to each block referenced in ``positions``, passing the block's rows and its positions."""
        folder = self.folder

        def apply(block_positions: pa.Table) -> pa.Table:
            return job(
                read_table(_block_path(folder, block_positions["block"][0].as_py())),
                block_positions,
            )

        return (
            positions.repartition(self._tasks, "block")
            .groupBy("block")
            .applyInArrow(apply, schema)
        )

    def each_with(
        self,
        positions: DataFrame,
        job: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``job`` as in ``at``, but include blocks that have no positions."""
        folder = self.folder

        def apply(block: pa.Table, block_positions: pa.Table) -> pa.Table:
            return job(
                read_table(_block_path(folder, block["block"][0].as_py())),
                block_positions,
            )

        left, right = (
            df.repartition(self._tasks, "block").groupBy("block")
            for df in (self.blocks, positions)
        )
        return left.cogroup(right).applyInArrow(apply, schema)

    @property
    def _tasks(self) -> int:
        # The cost depends on the block files, so Spark must not size these partitions by the small shuffle volume.
        cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        return max(cores, math.ceil(self.n_bytes / (2 * TASK_BYTES)))


def _block_path(folder: str, block_id: int) -> str:
    return f"{folder}/{block_id >> 24:010x}/{block_id:016x}.parquet"


def _store(
    folder: str, load: int, batches: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_ids = count(load << 48 | TaskContext.get().taskAttemptId() << 16)
    for docs in rechunk_batches(rows, TASK_BYTES):
        for batch in range(min(batches, docs.num_rows)):
            block_id = next(block_ids)
            block_docs = pa.table(docs.take(np.arange(batch, docs.num_rows, batches)))
            write_table(_block_path(folder, block_id), block_docs)
            n_bytes = pc.sum(pc.binary_length(block_docs["text"])).as_py()
            yield pa.record_batch(
                {"block": [block_id], "batch": [batch], "n_bytes": [n_bytes]}
            )


def _map_blocks(
    folder: str,
    job: Callable[[int, pa.Table], pa.Table],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id in batch["block"].to_pylist():
            yield from job(
                block_id, read_table(_block_path(folder, block_id))
            ).to_batches()
