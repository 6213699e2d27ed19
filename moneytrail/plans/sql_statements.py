"""Independent SQL statements of what some queries return, for cross-checking.

Each ``.sql`` file in ``moneytrail/plans/sql`` is written naively (plain joins and
separate aggregates over ``transfers`` and ``alerts``) so that it checks the
DataFrame implementation rather than repeating it. They run on DuckDB.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every statement shipped with the library."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
