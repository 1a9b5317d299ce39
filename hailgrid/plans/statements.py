"""Reference DuckDB SQL queries that the tests use to validate the Spark results.

Each `sql/<name>.sql` file implements one query as simply as possible, ignoring scalability. A
first-line directive such as `-- uses: ratios, messages as payloads` declares the shared views in
`sql/views` that the file depends on.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_DIRECTIVE = "-- uses: "


def load_statement(name: str) -> str:
    """Load a query as one self-contained statement. Its source tables must be registered by name."""
    return with_views((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def has_statement(name: str) -> bool:
    """Return whether the query `name` has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def with_views(sql: str) -> str:
    """Return `sql` with its direct and transitive view dependencies prepended as CTEs."""
    views = _resolve_views(sql)
    if not views:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{view_sql})" for name, view_sql in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def _resolve_views(sql: str) -> dict[str, str]:
    first_line = sql.lstrip().partition("\n")[0]
    if not first_line.startswith(_USES_DIRECTIVE):
        return {}
    views = {}
    for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(", "):
        name, _, alias = dependency.partition(" as ")
        view_sql = (_SQL_DIR / "views" / f"{name}.sql").read_text(encoding="utf-8")
        views |= _resolve_views(view_sql) | {alias or name: view_sql}
    return views
