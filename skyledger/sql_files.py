"""Load the ``.sql`` files next to the jobs, each a reference implementation in plain DuckDB SQL.

The queries are deliberately naive, with whole-table windows and pairwise joins, so they serve as
both a readable specification and an independent check of the distributed version. A file references
another as a table, and declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Return the named statement as one query over the input tables, with dependencies as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = files[current].read_text(encoding="utf-8")
        dependencies[current] = re.findall(
            r"\w+", " ".join(_USES.findall(queries[current]))
        )
        pending += [dep for dep in dependencies[current] if dep not in queries]
    ctes = (
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
