"""Reference SQL queries for the jobs, stored in an ``sql`` directory next to their code.

The queries are written for DuckDB and favor simplicity over scalability, so that tests can
compare each Spark plan's output with an independently computed result.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIRS = sorted(Path(__file__).parent.glob("*/sql"))
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_sql(name: str) -> bool:
    """Return whether the library includes a query with the given name."""
    return any((sql_dir / f"{name}.sql").exists() for sql_dir in _SQL_DIRS)


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load ``name.sql``, expanding each ``${other}`` reference into a parenthesized subquery."""
    for sql_dir in (*extra_dirs, *_SQL_DIRS):
        file = sql_dir / f"{name}.sql"
        if file.exists():
            text = file.read_text(encoding="utf-8")
            return _INCLUDE_PATTERN.sub(
                lambda match: f"(\n{load_sql(match[1], *extra_dirs)})", text
            )
    raise FileNotFoundError(f"No SQL statement is named {name}")
