"""Reference SQL (DuckDB dialect) stating what each report returns.

Each file computes one report over tables registered as views under their
own names. The test suite runs them in DuckDB and compares the result with
the Spark plan, as an independent statement of the same semantics.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
