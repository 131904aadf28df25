"""Column and Arrow helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderlake.operators.dedupe import keep_first

# Python objects use far more memory than Arrow values, so buffer at most this many results before converting.
_MAX_BUFFERED_RESULTS = 256


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, with nulls replaced by the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_or_empty(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes, with nulls treated as empty."""
    return text_or_empty(column).cast("binary")


def make_arrow_udf(func: Callable[..., Any], result_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(value.as_py() for value in row))
            for row in zip(*columns, strict=True)
        )
        arrays = [pa.array([], arrow_type)]
        while chunk := list(islice(results, _MAX_BUFFERED_RESULTS)):
            arrays.append(pa.array(chunk, arrow_type))
        return pa.concat_arrays(arrays)

    return F.arrow_udf(apply, spark_type)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split and concatenate batches to about ``target_bytes`` each, preserving order. Rows are never split."""
    buffer, buffered_bytes, buffered_rows = [], 0, 0
    for batch in batches:
        for chunk in _split_batch(batch, target_bytes // 4):
            buffer.append(chunk)
            buffered_bytes = buffered_bytes + chunk.nbytes
            buffered_rows = buffered_rows + chunk.num_rows
            if buffered_bytes >= target_bytes and buffered_rows >= min_rows:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes, buffered_rows = [], 0, 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.nbytes <= max_bytes or batch.num_rows <= 1:
        yield batch
    else:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2), max_bytes)
        yield from _split_batch(batch.slice(batch.num_rows // 2), max_bytes)


def document_key(*columns: str) -> Column:
    """Build a composite key from the id and a hash of the text and ``columns``, to disambiguate null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty(), *columns).alias("digest"))


def replicate_documents(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """For each ``key`` in ``copy_counts``, return one matching row of ``docs``, unchanged, ``copies`` times."""
    # Matching the join key types exactly avoids a second shuffle of the texts.
    keyed = docs.select(
        key.cast(copy_counts.schema["key"].dataType).alias("key"),
        F.struct("*").alias("row"),
    )
    deduped = keep_first(keyed, ["key"], [F.xxhash64(F.col("row").cast("string"))])
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return deduped.join(copy_counts, "key").select("row", copies).select("row.*")
