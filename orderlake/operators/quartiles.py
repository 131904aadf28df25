"""Exact quartiles for groups of any size. Spark's exact ``percentile`` buffers an entire group in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ordered import with_running_totals


def compute_quartiles_x4(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's row count ``rows`` and its linearly interpolated quartiles times four, ``q1_x4`` to ``q3_x4``.

    The interpolation weights are multiples of 1/4, so a quartile scaled by four needs no more decimal places
    than the input values and can be compared exactly.
    """
    value_counts = df.groupBy(group_col, value_col).agg(F.count("*").alias("copies"))
    cumulative_counts = with_running_totals(
        value_counts, [group_col], [value_col], {"rows": F.col("copies")}
    )

    def weight_at(position: str, weight: str) -> Column:
        return F.expr(
            f"if({position} >= running_rows - copies AND {position} < running_rows, {weight}, 0)"
        )

    def quartile_x4(quartile: int) -> Column:
        position_x4 = f"{quartile} * (total_rows - 1)"
        lower_index = f"{position_x4} div 4"
        remainder = f"{position_x4} % 4"
        weight = weight_at(lower_index, f"4 - {remainder}") + weight_at(
            f"{lower_index} + 1", remainder
        )
        return F.sum(F.col(value_col) * weight).alias(f"q{quartile}_x4")

    return cumulative_counts.groupBy(group_col).agg(
        F.sum("copies").alias("rows"), *map(quartile_x4, (1, 2, 3))
    )
