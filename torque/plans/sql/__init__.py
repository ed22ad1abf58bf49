"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is a query over the raw exports registered as views
under their own names (clientes, pecas, ordens, estoque, ordens_lotes). A
query may refer to the cleaned tables by name (clean_customers, clean_parts,
clean_orders, clean_stock) and to the valid re-sent order versions
(_valid_versions); ``reference_sql`` prepends their definitions as common
table expressions. Tests compare each job with its SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
CLEANED = ("clean_customers", "clean_parts", "clean_orders", "clean_stock")
# Shared building blocks that are not jobs themselves (file names start with _).
SHARED = ("_valid_versions",)


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The full SQL of a job, with the cleaned tables it uses defined first."""
    body = _text(name)
    if name in CLEANED:
        return body
    used = [c for c in (*CLEANED, *SHARED) if re.search(rf"\b{c}\b", body)]
    if not used:
        return body
    ctes = ",\n".join(f"{c} AS (\n{_text(c)}\n)" for c in used)
    if re.match(r"(?is)^\s*(--[^\n]*\n\s*)*with\b", body):
        body = re.sub(r"(?is)^(\s*(?:--[^\n]*\n\s*)*)with\b", r"\1", body, count=1)
        return f"WITH {ctes},\n{body}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {
        p.stem: reference_sql(p.stem)
        for p in sorted(HERE.glob("*.sql"))
        if not p.stem.startswith("_")
    }
