"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement lives in a .sql file next to the module that computes the
query, named after the query. Tables are referenced by name: trip_records,
zone_snapshots, location_versions and period_ledger. A statement whose first
line is ``-- with: a, b`` continues the common table expressions of the
shared files ``_a.sql``, ``_b.sql`` (prepared trips; the loaded star).
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent
PRELUDES = {p.stem.lstrip("_"): p for p in PACKAGE.rglob("_*.sql")}


def compose(text: str) -> str:
    first, _, body = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    names = [n.strip() for n in first[len("-- with:"):].split(",") if n.strip()]
    ctes = ",\n".join(PRELUDES[n].read_text().strip() for n in names)
    body = body.strip()
    return f"WITH {ctes}\n{body}" if body.startswith(",") else f"WITH {ctes}\n{body}"


def all_sql() -> dict[str, str]:
    """Every reference statement, keyed by query name."""
    return {p.stem: compose(p.read_text()) for p in sorted(PACKAGE.rglob("*.sql")) if not p.stem.startswith("_")}
