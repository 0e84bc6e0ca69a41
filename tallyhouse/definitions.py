"""Reference SQL definitions of job results.

Each ``sql/<name>.sql`` file next to a job defines its expected result in DuckDB SQL, without
optimizing for scale. The tests compare job output against these queries. A first line of
``-- uses: a, b`` lets a query read the results of definitions ``a`` and ``b`` as tables.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"-- uses: (.+)")


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Return a self-contained query with its dependencies inlined as CTEs.

    The query reads from views named after the input tables.
    """
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_match = _USES_DIRECTIVE.match(query)
    if uses_match is None:
        return query
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_sql_definition(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
