"""Runnable jobs and named reports.

Each report function takes (spark, tables_dir): it reads the lending tables
stored as `<tables_dir>/<name>.parquet` and returns the report as a
DataFrame. Jobs that write take their input and output paths as arguments.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what report `name` returns, over views named like the input tables."""
    return resources.files("lendspark.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("lendspark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
