"""Reference SQL (DuckDB dialect) stating what several queries return, used to test them.

Each ``sql/<name>.sql`` file is one self-contained query over the entity tables registered as
views under their own names. ``{{part}}`` pulls in another file as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql`` with its ``{{part}}`` includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)


def reference_queries() -> dict[str, str]:
    """All reference queries by name (helper parts included)."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
