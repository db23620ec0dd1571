"""The jobs and reports, each a function from tables to a DataFrame.

Every ``*_job``-style entry takes ``(spark, base_dir, ...)`` and reads the
statement tables below ``base_dir``; the DataFrame-level functions beside
them take DataFrames so they compose with any source.
"""

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL that states what query ``name`` returns, for cross-checking engines."""
    return resources.files("ledgerlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
