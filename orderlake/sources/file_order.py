"""Recover the order of records in text files without reading all the files in a single task."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import broadcast_if_small
from orderlake.session import create_local_df

# Sequence numbers reserved per file: enough for two million files of 4 TiB each.
_FILE_SPAN = 1 << 42
_PATH_DEPTH = 3


def with_file_order(
    scan_df: DataFrame,
    all_files: Sequence[str] = (),
    **labels: Callable[[list[str]], str],
) -> DataFrame:
    """Add ``row_seq`` to a direct file scan. It increases within each file, and across files in name order.

    Also adds ``_split``, which identifies the row's input split, and a string column for each of the ``labels``,
    computed once per file from the last three components of its path. A task reads fewer rows than a split has
    bytes, so adding the row index to the split's byte offset never overlaps the next split. To share one sequence
    across several scans, pass their combined files as ``all_files``.
    """
    path_suffixes = [
        uri.split("/")[-_PATH_DEPTH:] for uri in all_files or scan_df.inputFiles()
    ]
    sorted_files = sorted(
        ([unquote(part) for part in suffix], "/".join(suffix))
        for suffix in path_suffixes
    )
    files_df = create_local_df(
        scan_df.sparkSession,
        [
            (uri, rank * _FILE_SPAN, *(label_fn(path) for label_fn in labels.values()))
            for rank, (path, uri) in enumerate(sorted_files)
        ],
        ", ".join(
            ["_uri string", "_file_start long", *(f"{name} string" for name in labels)]
        ),
    )
    with_offsets_df = scan_df.withColumns(
        {
            "_uri": F.substring_index("_metadata.file_path", "/", -_PATH_DEPTH),
            "_offset": F.col("_metadata.file_block_start"),
            "_row_in_task": F.monotonically_increasing_id() % (1 << 33),
        }
    )
    unlisted_file_error = F.raise_error(
        F.concat(F.lit("read a file that was not listed: "), "_uri")
    )
    return (
        with_offsets_df.join(files_df, "_uri", "left")
        .withColumn(
            "_split", F.coalesce("_file_start", unlisted_file_error) + F.col("_offset")
        )
        .withColumn("row_seq", F.col("_split") + F.col("_row_in_task"))
        .drop("_uri", "_offset", "_row_in_task", "_file_start")
    )


def file_number() -> Column:
    """Return the index of the source file for a row produced by ``with_file_order``."""
    return F.expr(f"row_seq DIV {_FILE_SPAN}")


def with_record_numbers(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number all rows from ``with_file_order`` consecutively from 1 within each group of files.

    Only one aggregate row per split is sorted; the records themselves are not. ``df`` is read twice and must be
    materialized: a rescan of the files could be split differently if executors are added or removed.
    """
    split_stats_df = df.groupBy(*group_cols, "_split").agg(
        F.count("*").alias("rows"), F.max("row_seq").alias("last")
    )
    running_count = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("_split")
    )
    offsets_df = split_stats_df.select(
        *group_cols, "_split", (running_count - F.col("last")).alias("_shift")
    )
    joined_df = df.join(broadcast_if_small(offsets_df), [*group_cols, "_split"])
    return joined_df.withColumn(output_col, F.col("row_seq") + F.col("_shift")).drop(
        "_shift"
    )
