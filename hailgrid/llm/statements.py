"""DuckDB SQL versions of selected corpus queries, used as reference implementations in tests."""

from pathlib import Path


def get_sql_statement(query_name: str) -> str:
    """Return the SQL for `query_name`. It expects its input tables to be registered by name."""
    return (Path(__file__).with_name("sql") / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
