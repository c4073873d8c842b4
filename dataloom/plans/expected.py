"""Expected-result SQL of the queries, as DuckDB-dialect text over the raw tables.

Each ``sql/<query>.sql`` file states what its query returns, written
independently of the Spark code; the tests run it in DuckDB over the same
tables (registered as views under their names) and compare results.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(query: str) -> str:
    """The expected-result SQL of ``query``."""
    return resources.files("dataloom.plans").joinpath("sql", f"{query}.sql").read_text()


def queries_with_expected_sql() -> list[str]:
    """Names of the queries that have an expected-result SQL file."""
    folder = resources.files("dataloom.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
