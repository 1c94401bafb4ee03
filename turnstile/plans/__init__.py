"""Jobs: each takes (spark, root, ...) and returns the DataFrame it reports."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """SQL text that states what a job returns, for comparison in tests."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
