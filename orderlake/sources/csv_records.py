"""Split CSV files of any size into records, allowing for line breaks inside quoted values.

Spark's CSV reader processes a multiline file in a single task, and one stray quote silently absorbs the records after
it. This module validates quoting on the raw text instead. Lines are merged only between an opening quote and a valid
closing quote. A line with an unclosed quote becomes a separate malformed record, so no data is lost.

Small files are read whole. Large and compressed files are scanned line by line, with one task per input split, and
the quote state is tracked only across the few lines that can change it.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.csv_fields import FIELD_PATTERN, QUOTED_TEXT_PATTERN
from orderlake.operators.joins import broadcast_if_small, union_by_name
from orderlake.operators.ordered import with_previous, with_running_totals
from orderlake.session import PARQUET_CODEC
from orderlake.sources.file_order import (
    file_number,
    with_file_order,
    with_record_numbers,
)

WHOLE_FILE_BYTES = 8 * 1024 * 1024
# A quoted value that spans more lines than this is treated as malformed.
MAX_RECORD_LINES = 100_000

_BLANK = r"[ \t\r]*+"
_NEXT_RECORD = rf'\G(?:\A\x{{FEFF}})?+(?:{_BLANK}\n)*+([^"\n]*+|{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r?+|[^\n]*+)\n'
_LEAVES_QUOTE_OPEN = rf'^(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
_ENDS_OPEN_RECORD = rf'^{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?+\z'
_FILE, _IN_ORDER = ["file"], ["line_no"]


def read_records(
    spark: SparkSession,
    sizes: Mapping[str, int],
    is_header: Callable[[Column], Column],
    scratch: str,
    **labels: Callable[[list[str]], str],
) -> DataFrame:
    """Return each non-blank ``record`` of the files in ``sizes``, with its file order and a per-file ``is_first`` flag.

    Records end in LF or CRLF. ``labels`` are passed to ``with_file_order``. Large files are staged in the new directory
    ``scratch`` unless every record is a single line and exactly one line per file matches the header.
    """
    small_paths = {
        path
        for path, size in sizes.items()
        if size <= WHOLE_FILE_BYTES and path.endswith(".csv")
    }
    files_df = spark.read.text(list(small_paths), wholetext=True)
    lines_df = spark.read.text(list(sizes.keys() - small_paths), lineSep="\n")
    all_files = files_df.inputFiles() + lines_df.inputFiles()
    dfs = [_split_files_into_records(with_file_order(files_df, all_files, **labels))]
    if len(small_paths) < len(sizes):
        dfs.append(
            _merge_multiline_records(
                with_file_order(lines_df, all_files, **labels), is_header, scratch
            )
        )
    return union_by_name(dfs).select(
        _strip_trailing_cr("value").alias("record"),
        "is_first",
        "row_seq",
        "_split",
        *labels,
    )


def _strip_trailing_cr(column: str) -> Column:
    return F.expr(
        rf"if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def _split_files_into_records(files_df: DataFrame) -> DataFrame:
    records = F.regexp_extract_all(
        F.concat("value", F.lit("\n")), F.lit(_NEXT_RECORD), 1
    )
    return files_df.select("*", F.posexplode(records)).withColumns(
        {
            "value": F.col("col"),
            "row_seq": F.expr("_split + pos"),
            "is_first": F.expr("pos = 0"),
        }
    )


def _merge_multiline_records(
    lines_df: DataFrame, is_header: Callable[[Column], Column], scratch: str
) -> DataFrame:
    line = F.col("value")
    non_blank = ~F.col("value").rlike(rf"^{_BLANK}\z")
    lines_df = lines_df.withColumns(
        {
            "file": file_number(),
            "opens": line.contains('"') & line.rlike(_LEAVES_QUOTE_OPEN),
            "closes": line.contains('"') & line.rlike(_ENDS_OPEN_RECORD),
            "is_first": is_header(_strip_trailing_cr("value")),
        }
    )
    file_flags_df = lines_df.groupBy("file").agg(
        F.expr("bool_or(opens) OR count_if(is_first) <> 1 AS intricate")
    )
    if file_flags_df.filter("intricate").isEmpty():
        return lines_df.filter(non_blank)

    # Materialize the lines: they are identified by position within a split, and a rescan could be split differently.
    lines_df.drop("is_first").write.parquet(scratch, compression=PARQUET_CODEC)
    lines_df = with_record_numbers(
        lines_df.sparkSession.read.parquet(scratch), _FILE, "line_no"
    )
    tagged_df = lines_df.join(
        broadcast_if_small(_find_multiline_record_lines(lines_df)),
        [*_FILE, *_IN_ORDER],
        "left",
    )
    merged_df = (
        tagged_df.filter("first_line IS NOT NULL")
        .groupBy("file", "first_line")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("line_no", F.struct(*lines_df.columns).alias("line"))
                )
            ).alias("all")
        )
        .select(
            F.col("all")[0]["line"]
            .withField("value", F.array_join("all.line.value", "\n"))
            .alias("record")
        )
    )
    records_df = (
        tagged_df.filter(F.isnull("first_line") & non_blank)
        .select(*lines_df.columns)
        .union(merged_df.select("record.*"))
    )
    file_starts_df = broadcast_if_small(
        lines_df.filter(non_blank).groupBy("file").agg(F.min("line_no").alias("start"))
    )
    return records_df.join(file_starts_df, "file").withColumn(
        "is_first", F.expr("line_no = start")
    )


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return the number of every line that belongs to a multiline record, with that record's ``first_line``.

    A line that could either open or close a quoted value toggles the quote state, and a line that can do only one of
    the two sets it. The state before a line is therefore the last state set, adjusted by the toggles since then.
    """
    transitions_df = lines_df.filter("opens OR closes").select(
        "file", "line_no", "opens", "closes"
    )
    transitions_df = transitions_df.withColumn("flip", F.expr("int(opens AND closes)"))
    transitions_df = with_running_totals(
        transitions_df, _FILE, _IN_ORDER, {"flips": F.col("flip")}
    )
    transitions_df = with_previous(
        transitions_df,
        _FILE,
        _IN_ORDER,
        F.expr("if(flip = 0, int(opens) + running_flips, NULL)"),
    )
    transitions_df = transitions_df.withColumn(
        "inside", F.expr("(coalesce(previous, 0) + running_flips - flip) % 2 = 1")
    )
    boundaries_df = transitions_df.filter("if(inside, closes, opens)").select(
        "file", "line_no", "inside"
    )
    return (
        with_previous(boundaries_df, _FILE, _IN_ORDER, F.col("line_no"))
        .filter(f"inside AND line_no - previous < {MAX_RECORD_LINES}")
        .selectExpr(
            "file",
            "previous AS first_line",
            "explode(sequence(previous, line_no)) AS line_no",
        )
    )
