"""Named report and job plans over a folder of landed tables.

Each public function of :mod:`fleetledger.plans.queries` takes a session
and the folder holding the tables and returns a lazy DataFrame. Where a
plan's result can be stated in plain SQL, a ``<name>.sql`` file beside it
holds an independent formulation over the same tables, used by the test
suite as an oracle.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql_names() -> list[str]:
    """Names of the plans that have an SQL formulation."""
    return sorted(f[:-4] for f in os.listdir(os.path.join(_HERE, "sql"))
                  if f.endswith(".sql") and not f.startswith("_"))


def reference_sql(name: str) -> str:
    """The SQL formulation of one plan, over views named after the tables.

    A formulation may reuse another one: ``/*include:other*/`` stands for
    the other plan's SQL as a parenthesised subquery.
    """
    with open(os.path.join(_HERE, "sql", f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    while "/*include:" in text:
        start = text.index("/*include:")
        end = text.index("*/", start)
        other = text[start + len("/*include:"):end]
        text = text[:start] + "(\n" + reference_sql(other) + "\n)" + text[end + 2:]
    return text
