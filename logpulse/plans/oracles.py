"""Reference SQL kept beside the jobs, one ``<query>.sql`` file per query.

Each file states in DuckDB SQL what the job of the same name returns, over
the input tables registered as views under their own names, with default
parameters. The test suite runs both and compares them.

Files ending in ``_valid_utf8`` hold SQL for a query's result over the
messages that are valid UTF-8 only: SQL cannot decode the others the way the
jobs do (each invalid byte as U+FFFD), so those queries have no full
reference and are compared on that subset.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def _text(path: Path) -> str:
    """A file's SQL; ``{{file}}`` in it stands for the SQL of another file in this folder."""
    return re.sub(r"\{\{(.+?)\}\}", lambda m: _text(SQL_DIR / m[1]), path.read_text())


def reference_sql(name: str) -> str:
    """The SQL of one file beside this module."""
    return _text(SQL_DIR / name)


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL}`` for every query that has full reference SQL."""
    return {p.stem: _text(p) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.endswith(VALID_UTF8)}


VALID_UTF8 = "_valid_utf8"


def valid_utf8_queries() -> dict[str, str]:
    """``{query name: SQL}`` for queries whose reference covers valid UTF-8 messages only."""
    return {
        p.stem[: -len(VALID_UTF8)]: p.read_text() for p in sorted(SQL_DIR.glob(f"*{VALID_UTF8}.sql"))
    }
