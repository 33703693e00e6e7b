"""DuckDB statements that state independently what some queries return.

Each .sql file beside a query's code is named after the query. relations.sql opens every
statement: it defines the typed, valid and located trips over the raw tables yellow_trips,
green_trips and taxi_zones. The statements serve as tests of the Spark implementation on
small data.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_RELATIONS = _ROOT / "relations.sql"


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every query with an .sql file."""
    opening = _RELATIONS.read_text()
    return {p.stem: f"{opening}SELECT * FROM (\n{p.read_text()})" for p in sorted(_ROOT.rglob("*.sql")) if p != _RELATIONS}
