"""DuckDB reference implementations of the queries. They favour clarity over speed and give tests their expected results.

Each `<query>.sql` is a single SELECT. It may reference catalog tables, and the views in `shared/` by file name.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Return the runnable reference SQL, keyed by query name."""
    return {
        name: prepend_views(sql)
        for name, sql in _read_sql_files(resources.files(__package__)).items()
    }


def prepend_views(sql: str) -> str:
    """Prepend the shared views that a SELECT depends on as CTEs, in dependency order."""
    views = _read_sql_files(resources.files(__package__) / "shared")

    def resolve_dependencies(query: str) -> list[str]:
        referenced = [
            name for name in views if re.search(rf"\b(?:FROM|JOIN) {name}\b", query)
        ]
        return [
            view
            for name in referenced
            for view in (*resolve_dependencies(views[name]), name)
        ]

    ctes = ",\n".join(
        f"{name} AS (\n{views[name]})"
        for name in dict.fromkeys(resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
