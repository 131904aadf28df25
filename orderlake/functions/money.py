"""Exact sums. Floating-point addition depends on row order, so values are summed as decimals.

No decimal type covers the full double range, and an extreme outlier must neither fail a job nor be silently dropped.
An *amount* is therefore a struct with two fields: the decimal ``exact`` for values within ``EXACT_VALUE_LIMIT``, and
the double ``rest`` for all others. Amounts sort by ``rest``, then by ``exact``.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EXACT_DECIMAL_TYPE = "decimal(38,6)"
# A trillion values below this limit can be summed without overflowing the decimal type.
EXACT_VALUE_LIMIT = 1e20

_AMOUNT_FIELDS = ["rest", "exact"]


def amount(value: Column | str) -> Column:
    """Convert a number to an amount struct with six decimal places. Null becomes 0."""
    return _build_amount(_split(value))


def exact_sum(value: Column | str, where: Column | None = None) -> Column:
    """Sum a numeric column into an amount, optionally filtered by ``where``. Return 0 if no rows match."""
    return _build_amount([F.sum(part) for part in _split(_null_unless(value, where))])


def sum_amounts(
    amounts: Column | str, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum a column of amount structs like ``exact_sum``, optionally over the window ``over``."""
    sums = [
        F.sum(_null_unless(_to_column(amounts)[part], where)) for part in _AMOUNT_FIELDS
    ]
    return _build_amount(sums if over is None else [total.over(over) for total in sums])


def subtract_amounts(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left``, treating null amounts as 0."""
    return _build_amount(
        [
            zero_if_null(_to_column(left)[part]) - zero_if_null(_to_column(right)[part])
            for part in _AMOUNT_FIELDS
        ]
    )


def amount_to_double(amount_col: Column | str) -> Column:
    """Convert an amount to the nearest double."""
    return (
        _to_column(amount_col)["exact"].cast("double") + _to_column(amount_col)["rest"]
    )


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast every amount column to double. Call this only after all aggregations and comparisons."""
    struct_fields = [
        field for field in df.schema if isinstance(field.dataType, StructType)
    ]
    return df.withColumns(
        {
            field.name: amount_to_double(field.name)
            for field in struct_fields
            if field.dataType.names == _AMOUNT_FIELDS
        }
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two numeric columns as doubles, returning null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def _split(value: Column | str) -> list[Column]:
    number = _to_column(value)
    in_range = F.abs(number) < EXACT_VALUE_LIMIT
    return [
        F.when(~in_range, number.cast("double")),
        F.when(in_range, number.cast(EXACT_DECIMAL_TYPE)),
    ]


def _build_amount(parts: list[Column]) -> Column:
    return F.struct(
        *[
            zero_if_null(part).alias(name)
            for name, part in zip(_AMOUNT_FIELDS, parts, strict=True)
        ]
    )


def _null_unless(value: Column | str, condition: Column | None) -> Column:
    return (
        _to_column(value) if condition is None else F.when(condition, _to_column(value))
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
