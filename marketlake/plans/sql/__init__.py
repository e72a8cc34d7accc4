"""Reference SQL (DuckDB dialect) stating what the report, audit and log jobs return.

Each ``<job>.sql`` file sits beside the jobs it describes and reads the input
tables registered as views under their own names. The tests run every file
and compare its rows with the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Every reference query by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
