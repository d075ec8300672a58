"""Plain-SQL statements of job results, for checking the Spark plans.

Each ``<job>.sql`` file in this folder states one job's result over the
source tables (registered as views under their table names).  A file may
start with ``-- needs: a, b``: it then reads the results of the statements
``a.sql`` and ``b.sql``, which :func:`composed_sql` supplies as common table
expressions in dependency order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def needs(name: str) -> list[str]:
    for line in sql_text(name).splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in needs(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def composed_sql(name: str) -> str:
    """One self-contained statement: dependencies as CTEs, then ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = sql_text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{sql_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
