"""Reference SQL: what several queries return, stated in plain SQL.

Each ``sql/<query>.sql`` file is DuckDB SQL over the landed tables
registered as views under their table names. Tests run it next to the Spark
query and compare the results; the Spark queries never use it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text, for every query that has a reference."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
