"""Reference DuckDB SQL for each query, written independently of the Spark implementation.

``sql/<query>.sql`` is a single ``SELECT`` over the input tables. It can declare dependencies on
other files with a line such as ``-- uses: staging_clean, dim_product``. An entry ``a as b`` makes
subsequent files read ``a`` in place of the table ``b``. The tests run both implementations of a
query and compare their rows. The library itself never executes this SQL.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _get_sql_file(name: str):
    return files(__package__) / "sql" / f"{name}.sql"


def has_statement(name: str) -> bool:
    return _get_sql_file(name).is_file()


def _collect_selects(name: str, ctes: dict[str, str]) -> dict[str, str]:
    """Recursively add a file's dependencies to ``ctes``, followed by its own ``SELECT``."""
    sql = _get_sql_file(name).read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" as ")
            if has_statement(dependency):
                _collect_selects(dependency, ctes)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}\n"
    ctes.setdefault(name, sql)
    return ctes


def build_statement(name: str) -> str:
    """Build the complete SQL statement for a query, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{select})"
        for cte_name, select in _collect_selects(name, {}).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
