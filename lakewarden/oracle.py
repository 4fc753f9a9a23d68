"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each file in ``operators/sql`` is named after the query it checks and reads
the input tables as views named after them.  Tests run both sides over the
same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
