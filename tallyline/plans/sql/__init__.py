"""Reference queries for the plans, written in plain DuckDB SQL over views named after the tables.

The queries prioritize simplicity over scalability. They document the expected results, and the tests
compare each plan with the query of the same name. A `-- uses: a, b` directive includes other queries
from this folder as CTEs under their own names.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return (_FOLDER / f"{name}.sql").is_file()


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = {}
    for dependency_names in _USES_PATTERN.findall(sql):
        for dependency in dependency_names.split(", "):
            dependencies.update(_load_with_dependencies(dependency))
    return {**dependencies, name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
