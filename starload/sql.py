"""Reference SQL queries that define the expected job output.

Each package stores its queries in its ``sql`` directory. They run on DuckDB with default settings
and the operational tables registered as views. The tests compare job output against them.
"""

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load the query ``name`` from a subpackage, e.g. ``load_sql("reports", "sales_rollup")``."""
    return (
        files(f"starload.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
