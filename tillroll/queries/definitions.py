"""Reference SQL definitions of the queries, in DuckDB's dialect.

They favor readability over scalability. The tests compare the Spark jobs' results against them.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively inlining each ``{{other}}`` in parentheses."""
    sql = (
        resources.files(__package__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
