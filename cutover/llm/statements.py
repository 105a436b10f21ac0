"""Reference implementations of the exact corpus queries in plain DuckDB SQL."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which refers to its input tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
