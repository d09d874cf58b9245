"""Reference SQL (DuckDB dialect) that states the result of some jobs independently.

Each ``<job>.sql`` file reads the input tables as views named after them and returns the
job's rows; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
