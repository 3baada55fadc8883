"""Reference DuckDB SQL for the queries, stored in ``sql/`` next to their code.

Each statement defines a query's expected result, favoring clarity over scalability, and the tests
compare the Spark output against it. A ``-- include NAME`` line inlines the file of that name.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the SQL statement called ``name`` and recursively expand its includes."""
    path = next(Path(__file__).parent.rglob(f"sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is named {name!r}")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_statement(match[1]), path.read_text(encoding="utf-8")
    )
