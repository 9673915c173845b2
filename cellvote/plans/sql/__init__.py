"""Reference SQL (DuckDB dialect) stating what several jobs return, over views named after the tables.

``<name>.sql`` states the job ``name``. Files whose name starts with ``_``
hold shared common-table expressions; ``@<part>`` in a query is replaced by
the text of ``_<part>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def _expand(text: str, parts: dict[str, str]) -> str:
    while True:
        expanded = re.sub(r"@([a-z_]+)", lambda m: parts[m.group(1)], text)
        if expanded == text:
            return text
        text = expanded


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    parts = {p.stem[1:]: p.read_text().strip() for p in HERE.glob("_*.sql")}
    return {p.stem: _expand(p.read_text(), parts) for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")}
