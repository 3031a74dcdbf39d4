"""Reference SQL implementations of the queries.

Each package stores its statements in its ``sql`` directory, named after what they compute. They
target DuckDB tables named after the inputs, favour readability over performance, and serve as
documentation and as an independent check in the tests. A ``${name}`` placeholder expands to
another statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Check whether a SQL statement with this name exists."""
    return name in _files()


def plain_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders into subqueries."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{plain_sql(match[1])})", template)
