"""Reference implementations of the plans in plain DuckDB SQL over the input tables.

Tests compare the plans against these queries, which favour obvious correctness over scalability and
use global windows and cross joins freely. Each file is named after the plan that it implements.
A query may select from any other file here or in `steps/` by that file's name. A `{name}` placeholder
inlines that file's full query instead, so that enclosing CTEs can override its input tables.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Build a self-contained query for the named plan, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS (\n{_load_sql_files()[step]})"
        for step in dict.fromkeys(_resolve_dependencies(name))
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"({statement(match[1])})", query)


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    return [
        step
        for ref in table_refs
        if ref in _load_sql_files()
        for step in _resolve_dependencies(ref)
    ] + [name]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }
