"""Normalize missing values and whitespace in raw strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers commonly found in CSV files from exports and spreadsheets.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_if_missing(name: str) -> Column:
    """Cast the named column to string, replacing exact matches of ``MISSING_TOKENS`` with null."""
    cast_sql = f"CAST({quote_identifier(name)} AS STRING)"
    return F.expr(
        f"CASE WHEN {cast_sql} NOT IN ({_MISSING_TOKENS_SQL}) THEN {cast_sql} END"
    )


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's default ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))
