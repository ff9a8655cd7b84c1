"""Report and job entry points, one function per named query taking ``(spark, root)``.

Queries whose result can be stated in plain SQL keep that statement beside
their code as ``<query>.sql``; it names each input table by its own name and
serves as an independent statement of what the query returns.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The plain-SQL statement of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    """Names of every query that has a plain-SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
