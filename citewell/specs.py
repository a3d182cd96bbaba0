"""Reference SQL that specifies the expected result of each query.

A ``<name>.sql`` file next to a query's module defines its result in DuckDB SQL, without regard
for performance. The tests compare each query against it. ``@other`` inlines ``other.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    return name in _find_spec_files()


def read_spec_sql(name: str) -> str:
    """Return the spec's SQL with all ``@`` references inlined. It expects views named after the input tables."""
    sql = _find_spec_files()[name].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{read_spec_sql(match[1])})", sql)
