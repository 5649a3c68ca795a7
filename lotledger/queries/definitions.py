"""Reference definitions of the exact queries, in DuckDB SQL over views named after the input tables.

The statements in ``sql/`` are written for clarity rather than scale: they allow join fan-out and allocate stock
sequentially. That makes them an independent check of the Spark jobs. ``${name}`` includes another statement.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql_definition(name: str) -> str:
    """Load the SQL statement for ``name``, recursively expanding its includes as subqueries."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda include: f"(\n{load_sql_definition(include[1])})", sql
    )


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()
