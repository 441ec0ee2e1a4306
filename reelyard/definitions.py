"""Reference DuckDB SQL definitions of the job results, used as an independent check on small datasets.

Each package has one ``sql/<name>.sql`` file per result. A ``-- uses: a, b`` line declares the other
SQL files that a query reads as tables, in addition to the input tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    return set(_SQL_FILES)


def get_definition_sql(name: str) -> str:
    """Return the self-contained SQL query for the named result."""
    return prepend_dependency_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependency_ctes(query: str) -> str:
    """Return the query with its transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            if name not in dependencies:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if dependencies else query
