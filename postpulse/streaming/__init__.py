"""Structured Streaming jobs: live reports, continuous analysis and continuous ingest.

Some jobs carry a DuckDB statement, in a ``.sql`` file beside this package,
stating the result they reach once all input has been consumed.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """DuckDB statement stating the final result of streaming job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
