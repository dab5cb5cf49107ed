"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in the `sql` directory next to each query's code, favour clarity over speed, and expect the input
tables to be registered as views of the same name. They may use the CTEs defined in `common.sql`.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def with_common_relations(statement: str) -> str:
    """Prepend the CTEs from `common.sql` to make the statement self-contained."""
    return (
        f"{(_PACKAGE / 'common.sql').read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
    )


def sql_definitions() -> dict[str, str]:
    """Return the self-contained reference SQL for each query that has it, keyed by query name."""
    return {
        path.stem: with_common_relations(path.read_text("utf-8"))
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }
