"""Reference implementations of the queries in plain SQL for DuckDB."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_sql_path(query: Callable) -> Path:
    """Return the path of ``<query name>.sql`` next to the query's module; it may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def build_reference_sql(query: Callable) -> str:
    """Build SQL over the input tables that reproduces the query's result with default parameters.

    Documents are read from ``feed_files`` unless the SQL starts with ``-- archive: <table>``.
    """
    shared_ctes = (
        Path(__file__).with_name("shared_terms.sql").read_text(encoding="utf-8")
    )
    statement = get_sql_path(query).read_text(encoding="utf-8")
    if archive_match := re.match(r"-- archive: (\w+)", statement):
        shared_ctes = shared_ctes.replace("FROM feed_files", f"FROM {archive_match[1]}")
    return f"{shared_ctes}SELECT * FROM (\n{statement})"
