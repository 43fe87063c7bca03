"""Reporting jobs, one module per business area.

Each module holds DataFrame-in, DataFrame-out functions plus ``run_*`` entry
points that read the raw tables from a folder.  Where a job's result can be
stated in plain SQL, the statement lives in ``sql/<job>.sql`` and the tests run
it in DuckDB over the same tables as an independent check.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The plain-SQL statement of job ``name`` (DuckDB dialect, raw tables as views)."""
    return resources.files("tallyframe.plans").joinpath("sql", f"{name}.sql").read_text()


def jobs_with_sql() -> list[str]:
    folder = resources.files("tallyframe.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
