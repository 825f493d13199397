"""Plain DuckDB statements of the measures that need no model. The tests compare the queries with them."""

from importlib import resources


def load_sql(name: str) -> str:
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
