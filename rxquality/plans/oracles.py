"""Reference SQL for queries whose result plain SQL can state.

Each statement runs on DuckDB over the raw tables registered as views under
their own names, and is an independent check of the Spark plan: tests compare
the two results row for row.  The statements live in ``operators/sql``, one
file per query; files starting with ``_`` are shared fragments, inserted where
a statement says ``{{name}}`` (``{{curated}}`` for ``_curated.sql``).
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "operators", "sql")


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def _load() -> dict[str, str]:
    if not os.path.isdir(SQL_DIR):
        return {}
    files = sorted(os.listdir(SQL_DIR))
    fragments = {name[1:-4]: "\n".join(line for line in _read(os.path.join(SQL_DIR, name))
                                       .splitlines() if not line.startswith("--"))
                 for name in files if name.startswith("_") and name.endswith(".sql")}
    out: dict[str, str] = {}
    for name in files:
        if name.endswith(".sql") and not name.startswith("_"):
            text = _read(os.path.join(SQL_DIR, name))
            out[name[:-4]] = re.sub(r"\{\{(\w+)\}\}", lambda m: fragments[m.group(1)], text)
    return out


ORACLE_SQL: dict[str, str] = _load()
