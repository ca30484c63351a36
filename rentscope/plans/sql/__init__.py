"""Independent SQL statements of what the queries return, one file per query.

Each file is plain SQL over the stored tables (registered as views under
their table names) with the default as-of date written as a literal.  Tests
run them in DuckDB and compare the rows with the DataFrame plans.
"""

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
