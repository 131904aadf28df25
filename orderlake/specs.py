"""Reference SQL for the expected query results, used to validate the Spark jobs against DuckDB.

Each ``<package>/sql/<name>.sql`` contains one SELECT over the landing tables. A ``-- uses: a, b`` line declares
the other specs that it references as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists. Approximate and model-based results have none."""
    return name in _SQL_FILES


def load_sql_spec(name: str) -> str:
    """Return the named spec as a self-contained query, with its dependencies inlined as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _read_sql(name)
    ctes = ",\n".join(f"{table} AS (\n{_read_sql(table)})" for table in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        *dict.fromkeys(
            table for dep in direct_deps for table in _resolve_dependencies(dep)
        ),
        name,
    ]
