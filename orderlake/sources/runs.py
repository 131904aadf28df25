"""Sort stored rows without a shuffle when each file already holds a contiguous range of the sort order."""

from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.session import create_local_df

RUN_COLUMN = "_run"
UNASSIGNED_RUN = -1
# Each run becomes one file. Above this limit, reading the exported files would take longer than sorting the rows.
MAX_RUNS = 20_000
# Each task sorts its entire input split, and a row takes about ten times its on-disk size in memory.
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

_RUN_KEY = ["batch_date", "_task", "_file"]


def assign_sorted_runs(df: DataFrame) -> DataFrame | None:
    """Add a run ID in ``RUN_COLUMN`` and sort the rows within each partition.

    A run is the set of rows that one task reads from one file for one batch date. Within a date, run IDs follow
    ``row_seq`` order. Returns None if the runs overlap or exceed ``MAX_RUNS``.

    The input is scanned twice. A row that the second scan reads in a different task, for example after executors are
    added or removed, gets ``UNASSIGNED_RUN``.
    """
    try:
        tagged_df = df.withColumns(
            {"_task": F.spark_partition_id(), "_file": F.xxhash64(F.input_file_name())}
        )
    except AnalysisException:
        # Joined rows have no single input file.
        return None
    ranges_df = tagged_df.groupBy(*_RUN_KEY).agg(
        F.min("row_seq").alias("low"), F.max("row_seq").alias("high")
    )
    runs = ranges_df.orderBy("batch_date", "low").take(MAX_RUNS + 1)
    if len(runs) > MAX_RUNS or any(None in tuple(run) for run in runs):
        return None
    if any(
        prev.batch_date == curr.batch_date and prev.high >= curr.low
        for prev, curr in pairwise(runs)
    ):
        return None
    runs_df = create_local_df(
        df.sparkSession,
        [(*run, run_id) for run_id, run in enumerate(runs)],
        f"batch_date date, _task int, _file long, _low long, _high long, {RUN_COLUMN} int",
    )
    joined_df = lookup_join(
        tagged_df,
        F.broadcast(runs_df),
        _RUN_KEY,
        where=F.expr("row_seq BETWEEN _low AND _high"),
    )
    assigned_df = joined_df.drop("_task", "_file", "_low", "_high").fillna(
        UNASSIGNED_RUN, RUN_COLUMN
    )
    return assigned_df.sortWithinPartitions("batch_date", RUN_COLUMN, "row_seq")
