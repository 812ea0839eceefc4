"""Runnable jobs: each takes a SparkSession and a folder of ``<table>.parquet``
tables, applies the default parameters, and returns the result DataFrame.

Jobs that write (stores, snapshots, quarantine tables, stream checkpoints)
write under a fresh folder of the session's shared work area
(:func:`postpulse.session.work_root`) unless given an explicit location.
Some jobs carry a DuckDB statement, in a ``.sql`` file beside their module,
that states the same result over the same tables; the tests compare both.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """DuckDB statement stating the result of job ``name`` over views named after the tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def duckdb_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
