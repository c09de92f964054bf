"""Independent reference implementations of some of the corpus queries, in plain DuckDB SQL."""

from importlib.resources import files


def build_query(name: str) -> str:
    """Load the named SELECT statement. Its input tables must be registered as views under their own names."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
