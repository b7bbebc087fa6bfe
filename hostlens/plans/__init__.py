"""End-to-end analyses over the host, advisory and dimension tables.

Beside the analysis modules lie ``<query>.sql`` files: each restates one
analysis in plain SQL over the input tables (DuckDB dialect), written the naive
way, so tests can check the Spark plans against an independent formulation.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """The SQL restatements shipped beside the analyses, by query name."""
    return {p.stem: p.read_text() for p in sorted(Path(__file__).parent.glob("*.sql"))}
