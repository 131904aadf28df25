"""Parse individual CSV records from files whose schema is only known from their header.

``from_csv`` requires a fixed schema and silently repairs bad quoting, so it can neither count fields nor detect
malformed lines. The patterns use possessive quantifiers, so long lines match in linear time without stack overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")[^,\n]*+)'

_VALID_LINE_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if a quoted field is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
