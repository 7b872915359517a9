"""Reference SQL for the queries, written for DuckDB over the standard tables.

These definitions specify the expected results without regard to scalability, and the tests check
the Spark queries against them. Use ``{{name}}`` to include another file from the ``sql`` directory.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def load_sql_definition(name: str) -> str:
    """Load a query's SQL, recursively expanding its includes."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_sql_definition(match[1])}", sql)


def load_sql_definitions() -> dict[str, str]:
    """Load all available SQL definitions, keyed by query name."""
    files = sorted(
        entry.name for entry in _SQL_FOLDER.iterdir() if entry.name.endswith(".sql")
    )
    return {
        name: load_sql_definition(name)
        for name in (file.removesuffix(".sql") for file in files)
    }
