"""Reference SQL (DuckDB dialect) stating what each query returns.

``panel_views.sql`` holds the shared views; each ``<query>.sql`` holds the
final SELECT of one query.  Tests run them over the same tables and compare
the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "panel_views")


def reference_sql(name: str) -> str:
    """The complete statement for one query: shared views, then its SELECT."""
    return with_views((_HERE / f"{name}.sql").read_text())


def with_views(body: str) -> str:
    """Prefix a SELECT (or a WITH statement) with the shared views."""
    views = (_HERE / "panel_views.sql").read_text()
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {views},\n{body[5:]}"
    return f"WITH {views}\n{body}"
