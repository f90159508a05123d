"""Independent reference implementations of the queries in DuckDB SQL, used to test their results.

Each file contains one SELECT over the tables in a data folder. It can reference the results of other files as
tables by declaring them on a line that starts with `-- uses:`.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _dependencies(name: str) -> dict[str, list[str]]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    graph = {name: uses_match[1].split(", ") if uses_match else []}
    for dependency in graph[name]:
        graph |= _dependencies(dependency)
    return graph


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the file `name`, including its dependencies as CTEs."""
    cte_names = TopologicalSorter(_dependencies(name)).static_order()
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{_read_sql(cte)})" for cte in cte_names)
        + f"\nSELECT * FROM {name}"
    )
