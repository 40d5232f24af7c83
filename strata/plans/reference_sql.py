"""DuckDB statements of what several jobs return, used to test the Spark jobs.

Each ``sql/<name>.sql`` holds one query over the raw tables registered as views
under their table names. A file that starts its own ``WITH`` clause stands alone;
every other file continues the shared CTEs of ``sql/order_state.sql`` (latest
order versions, clean lines, active person orders, cleaned payments and product
labels).
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(__file__), "sql")


def statement(name: str) -> str:
    """The complete statement for ``sql/<name>.sql``, shared CTEs prepended
    (DuckDB ignores the ones a statement does not use)."""
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        body = f.read().strip()
    code = [line for line in body.splitlines() if line.strip() and not line.lstrip().startswith("--")]
    if code and code[0].lstrip().upper().startswith("WITH"):
        return body
    with open(os.path.join(_DIR, "order_state.sql"), encoding="utf-8") as f:
        base = "\n".join(line for line in f.read().splitlines() if not line.startswith("--"))
    return base + "\n" + body
