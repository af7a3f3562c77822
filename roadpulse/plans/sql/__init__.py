"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it states and runs over the raw tables
registered as views under their own names, with the session time zone UTC.
The test suite runs the job and the SQL on the same folder and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
