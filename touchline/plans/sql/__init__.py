"""Independent reference implementations of the entry points, in DuckDB SQL over the input tables.

`<name>.sql` corresponds to the entry point of the same name. Each `{{part}}` placeholder expands
to the subquery in `shared/part.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the entry points that have a reference SQL query."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return the fully expanded SQL statement for an entry point."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(query: str) -> str:
    """Replace each `{{part}}` placeholder in `query` with its shared subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{get_statement('shared/' + match[1])})",
        query,
    )
