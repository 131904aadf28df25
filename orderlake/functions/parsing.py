"""Strict parsers for numbers, dates and timestamps. Unparseable input becomes null.

Spark's casts are too lenient: they accept ``2d``, ``NaN``, a bare year or a time zone suffix. Each parser therefore
validates the format before casting. Most values need no trimming, so that fast path is tried first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import strip

_SHORT_DECIMAL_PATTERN = r"^-?+\d{1,18}+\.?+\d{0,18}+\z"
_NUMBER_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?+)?+)?+\z"
)


def number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    stripped = strip(text)
    is_finite = stripped.rlike(_NUMBER_PATTERN) & (
        F.abs(stripped.try_cast("double")) < math.inf
    )
    return (
        F.when(text.rlike(_SHORT_DECIMAL_PATTERN), text)
        .when(is_finite, stripped)
        .try_cast("double")
    )


def parse_bigint(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    stripped = strip(text)
    return F.when(stripped.rlike(r"^[+-]?+\d++\z"), stripped).try_cast("bigint")


def parse_timestamp(text: Column) -> Column:
    """Parse a ``TIMESTAMP_NTZ`` from a valid ISO date with an optional time of up to six fractional digits."""
    stripped = strip(text)
    return (
        F.when(text.rlike(_TIMESTAMP_PATTERN), text)
        .when(stripped.rlike(_TIMESTAMP_PATTERN), stripped)
        .try_cast("timestamp_ntz")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in exactly the ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


# Parser for each column type supported in the configuration.
PARSERS_BY_TYPE = {
    "string": lambda text: text,
    "bigint": parse_bigint,
    "double": number,
    "date": parse_iso_date,
    "timestamp_ntz": parse_timestamp,
}
