"""End-to-end batch jobs.

Each job takes a ``SparkSession`` and the folder holding the listing tables,
runs its plan on Spark and returns a DataFrame. Jobs that produce a table the
rest of the project reads (clean listings, labelled segments, fitted models)
write it to the shared store first and return the written table.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name`` (DuckDB dialect, over the raw tables
    registered under their own names), or None when the job has none."""
    for f in (
        resources.files(__name__).joinpath("sql", f"{name}.sql"),
        resources.files("menuscope.streaming").joinpath(f"{name}.sql"),
    ):
        if f.is_file():
            return f.read_text()
    return None
