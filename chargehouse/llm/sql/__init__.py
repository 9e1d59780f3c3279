"""The results of some queries stated a second time, as plain DuckDB SQL over the input tables.

The statements compare words and not hashes. They are meant to be evidently right, not to scale, and
tests compare the queries with them. A file is named after the query that it restates.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
