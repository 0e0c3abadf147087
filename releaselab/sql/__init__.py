"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name
over the raw tables registered as views under their table names. The tests
run these files in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


#: Shared common table expressions: load reports and accepted rows.
PREFIX_FILE = "accepted_tables.sql"


def reference_sql() -> dict[str, str]:
    """All reference queries by job name, each a complete statement."""
    files = resources.files(__name__)
    prefix = files.joinpath(PREFIX_FILE).read_text(encoding="utf-8")
    out = {}
    for item in files.iterdir():
        if item.name.endswith(".sql") and item.name != PREFIX_FILE:
            body = item.read_text(encoding="utf-8")
            out[item.name[:-4]] = "WITH RECURSIVE\n" + prefix + body
    return dict(sorted(out.items()))
