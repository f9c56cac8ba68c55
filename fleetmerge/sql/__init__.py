"""Reference SQL statements (DuckDB dialect) that state what some jobs return.

Each ``<job>.sql`` file computes the named job's result directly from the input tables, which
are registered as views under their table names. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name to reference SQL, for every ``.sql`` file of this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
