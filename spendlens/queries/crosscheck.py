"""Reference DuckDB SQL that computes each query's expected result from the input tables."""

import re
from importlib.resources import files

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def has_sql(name: str) -> bool:
    return (files(__package__) / "sql" / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load a self-contained SQL statement, expanding each ``{other}`` placeholder from ``other.sql``."""
    return expand_placeholders(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_placeholders(sql: str) -> str:
    """Replace each ``{name}`` placeholder with the named statement as a subquery."""
    return _PLACEHOLDER_PATTERN.sub(lambda match: f"({load_sql(match[1])})", sql)
