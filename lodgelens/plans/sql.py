"""Locate the reference SQL files that sit next to the query modules.

A statement may use another query's result as a subquery by writing that
query's name between at-signs, for example ``@routed_prediction@``; the
name is replaced by the other statement in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

_USE = re.compile(r"@([a-z_0-9]+)@")

_ROOT = Path(__file__).resolve().parent.parent


def sql_files() -> dict[str, Path]:
    """Query name -> path of its SQL statement, across the whole package."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def query_module(name: str) -> str:
    """Dotted module that defines the query of a SQL file."""
    rel = sql_files()[name].parent.relative_to(_ROOT)
    return ".".join((_ROOT.name,) + rel.parts)


def read_sql(name: str, _seen: tuple[str, ...] = ()) -> str:
    """The statement of query ``name`` with the queries it uses written in."""
    if name in _seen:
        raise ValueError(f"SQL statements use each other in a cycle: {' -> '.join(_seen + (name,))}")
    text = sql_files()[name].read_text().rstrip().rstrip(";")
    return _USE.sub(lambda m: "(" + read_sql(m.group(1), _seen + (name,)) + ")", text)


def all_sql() -> dict[str, str]:
    return {name: read_sql(name) for name in sql_files()}

