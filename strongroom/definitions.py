"""Unoptimized reference SQL (DuckDB dialect) defining each query's expected result.

Each definition is in the ``sql`` directory next to its query and reads the same tables.
Implementation-defined columns, such as hash keys and generated ids, are omitted, and approximate
results are defined by their exact values. A ``-- uses:`` line lists files of shared CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def sql_definition(name: str) -> str:
    """Return the named query's reference SQL as one statement, including any shared CTEs."""
    statement = _read(name)
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if not uses_match:
        return statement
    ctes = ",\n".join(_read(cte_file) for cte_file in uses_match[1].split(", "))
    return f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{statement}\n)"


def _read(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"**/sql/{name}.sql")
    return path.read_text(encoding="utf-8").strip()
