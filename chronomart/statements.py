"""Reference DuckDB SQL that defines expected query results independently of the Spark implementation.

Each statement is stored in `<package>/sql/<name>.sql`, next to the code it describes. A `{name}`
placeholder references an input or another statement, and `{name@2026-03-18 07:00}` references it as of
that run time. The tests compare every query against its reference statement.
"""

import re
from pathlib import Path

from chronomart.sources import schemas

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_PLACEHOLDER = re.compile(r"\{([a-z_]+)(?:@([^}]+))?\}")


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Render a statement with its dependencies as CTEs, to run against views named after the inputs."""
    ctes: dict[str, str] = {}

    def resolve_reference(name: str, run_time: str | None) -> str:
        alias = f"{name}_{re.sub(r'[^0-9]', '', run_time) if run_time else 'all'}"
        if alias in ctes:
            return alias
        if name in schemas.FEEDS and run_time:
            body = f"SELECT * FROM {name} WHERE {schemas.arrival_column(name)} <= '{run_time}'"
        elif name in schemas.INPUTS:
            return name
        else:
            template = _SQL_FILES[name].read_text(encoding="utf-8")
            body = _PLACEHOLDER.sub(
                lambda match: resolve_reference(match[1], match[2] or run_time),
                template,
            )
        ctes[alias] = f"{alias} AS (\n{body}\n)"
        return alias

    result_alias = resolve_reference(name, None)
    return f"WITH {', '.join(ctes.values())} SELECT * FROM {result_alias}"
