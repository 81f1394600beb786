"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``sql/<report>.sql`` file is one statement over the source tables
registered as views named ``shop_events``, ``catalog_rows`` and
``landing_lines``.  The test suite compares every report with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
