"""Reference SQL for DuckDB, one file per query, used to test the Spark queries.

Each ``<query>.sql`` file holds the common table expressions and final ``SELECT`` specific to
one query; ``staging.sql`` holds the cleaning and conforming steps every query shares, written
once. ``reference_sql()`` joins them into one statement per query, to run over the raw tables
registered as views under their names.

A query that stages other opportunity rows than the raw snapshot starts with the line
``-- opportunities := <name>``, then the expressions defining ``<name>``, then a line
``-- shared --``, then its tail; the shared steps then read ``<name>`` instead.
"""

from __future__ import annotations

import re
from importlib import resources

SHARED = "staging.sql"
MARKER = "-- shared --"
SOURCE = re.compile(r"^-- opportunities := (\w+)\s*$", re.M)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def compose(shared: str, body: str) -> str:
    """One statement: the query's own leading expressions, the shared steps, its tail."""
    shared = shared.strip().rstrip(",")
    if MARKER not in body:
        return f"WITH {shared}\n{body.strip()}"
    head, tail = body.split(MARKER, 1)
    source = SOURCE.search(head)
    if source:
        shared = shared.replace("FROM opportunities\n", f"FROM {source.group(1)}\n")
        head = SOURCE.sub("", head)
    return f"WITH {head.strip()}\n{shared}\n{tail.strip()}"


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    shared = _read(SHARED)
    out: dict[str, str] = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and entry.name != SHARED:
            out[entry.name[:-4]] = compose(shared, entry.read_text(encoding="utf-8"))
    return out
