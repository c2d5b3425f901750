"""Reference implementations of the queries in DuckDB SQL.

Each package stores them in its ``sql`` directory. They share no code with the Spark jobs, so
comparing the results validates both. A file can include another as a subquery with ``{{name}}``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def get_sql_definition(name: str) -> str:
    """Return the expanded SQL for ``name``, which reads from views named after the input tables."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"no SQL definition is named {name}")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{get_sql_definition(match[1])}", template
    )


def get_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
