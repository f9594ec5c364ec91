"""Reference SQL for the warehouse queries, for checking the DataFrame jobs.

``sql/<query>.sql`` states what each deterministic query returns, in plain
SQL over the six raw tables (registered under their feed names) and the
derived relations below.  :func:`query_sql` inlines the derived relations a
query reads as common table expressions, so the result is one standalone
statement.  The texts use the default reporting date, 2025-01-01, and leave
out the load stamp, which depends on the wall clock.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

#: Derived relations in dependency order; each is defined by ``sql/<name>.sql``.
DERIVED = (
    "silver_customers",
    "silver_products",
    "silver_sales",
    "silver_demographics",
    "silver_locations",
    "silver_categories",
    "dim_customers",
    "dim_products",
    "fact_sales",
    "report_customers",
    "report_products",
)


def sql_text(name: str) -> str:
    """The SQL file of one query or derived relation."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names that have a reference SQL file."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _reads(text: str) -> set[str]:
    return {d for d in DERIVED if re.search(rf"\b{d}\b", text)}


def query_sql(name: str) -> str:
    """One standalone statement for ``name`` with its derived inputs as CTEs."""
    body = sql_text(name)
    needed: set[str] = set()
    pending = _reads(body) - {name}
    while pending:
        rel = pending.pop()
        if rel in needed:
            continue
        needed.add(rel)
        pending |= _reads(sql_text(rel)) - needed - {rel}
    ctes = [f"{rel} AS (\n{sql_text(rel).rstrip()}\n)" for rel in DERIVED if rel in needed]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\n" + body
