"""Composing reference SQL (DuckDB dialect) from named common-table-expression fragments.

Each module keeps the SQL that states what its tables contain, as constants
beside its DataFrame code; tests run that SQL in DuckDB over the same raw
tables and compare.  A fragment is ``name AS (select ...)``; a full query is
``WITH <fragments> <final select>``.
"""

from __future__ import annotations


def cte(name: str, body: str) -> str:
    """One named fragment."""
    return f"{name} AS (\n{body.strip()}\n)"


def query(*fragments: str, select: str) -> str:
    """A complete statement from fragments (duplicates dropped, order kept) and a final select."""
    seen: list[str] = []
    for group in fragments:
        for part in group.split("\n-- next fragment\n"):
            if part and part not in seen:
                seen.append(part)
    return "WITH " + ",\n".join(seen) + "\n" + select.strip()


def chain(*parts: str) -> str:
    """Several fragments kept together as one reusable group, in dependency order."""
    return "\n-- next fragment\n".join(p for p in parts if p)
