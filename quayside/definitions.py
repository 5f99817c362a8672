"""Reference SQL definitions of the library's results, in DuckDB's dialect.

Each ``sql/<name>.sql`` file defines the result of the function with the same name, querying the input
tables as views. The files document the results, and the tests compare the Spark jobs against them. A file
declares its dependencies on its first line: ``-- uses: a, b``.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition."""
    return name in _find_sql_files()


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its transitive dependencies, deduplicated and in dependency order."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    dependencies: dict[str, str] = {}
    if sql.startswith(_USES_DIRECTIVE):
        first_line, sql = sql.split("\n", 1)
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            dependencies |= _resolve_dependencies(dependency.strip())
    return dependencies | {name: sql}


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
