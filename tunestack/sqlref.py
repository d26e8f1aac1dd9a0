"""Reference SQL kept beside the query code, used to test the Spark plans.

Each ``<name>.sql`` file states in plain SQL (DuckDB dialect, over the raw
input tables registered as views) what the query of the same name returns.
A file may include another as a subquery with ``{{name}}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("plans", "sources", "streaming", "operators")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_path(name: str) -> Path | None:
    for folder in _FOLDERS:
        p = _ROOT / folder / f"{name}.sql"
        if p.exists():
            return p
    return None


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    p = sql_path(name)
    if p is None:
        raise KeyError(name)
    text = p.read_text().strip().rstrip(";")
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    names = []
    for folder in _FOLDERS:
        names += sorted(p.stem for p in (_ROOT / folder).glob("*.sql") if not p.stem.startswith("_"))
    return names
