"""Reference SQL for validating query results on small datasets with DuckDB.

Each statement lives in the `sql` directory next to its query's code and favours clarity over
performance. A `{{name}}` placeholder inlines another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


@cache
def statement(name: str) -> str:
    """Load the named statement, expanded so that it references only the input tables."""
    return expand(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)
