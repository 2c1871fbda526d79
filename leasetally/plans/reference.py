"""Reference SQL of the named queries, for tests against an independent engine.

``sql/billing_month.sql`` derives one billing month (2026-12-31, reviewed 2026-11-30) in
plain SQL over tables registered under their input names; ``sql/<query>.sql`` adds the
query's own SELECT. The text is written for DuckDB.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
MONTH_DEFINITIONS = "billing_month.sql"
INPUT_TABLES = (
    "lease_exports",
    "lease_rows",
    "customer_names",
    "additional_items",
    "price_matrix",
    "analysis_history",
    "routing_rules",
    "regional_clients",
)


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != MONTH_DEFINITIONS)


def reference_sql(name: str) -> str:
    """The complete reference query ``name``: the month's definitions and its SELECT."""
    month = (SQL_DIR / MONTH_DEFINITIONS).read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return month.rstrip() + "\n" + body
