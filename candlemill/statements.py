"""Reference SQL statements for validating job output against another engine.

Each ``<name>.sql`` is stored next to its job and uses the DuckDB dialect, views named after the
tables, and the job's default dates. ``${other}`` includes another statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its includes."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
