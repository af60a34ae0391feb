"""Reference SQL kept beside the queries, used to test them.

Each ``<name>.sql`` file next to a module states in plain SQL (DuckDB dialect,
tables registered as views under their own names) what the query of the same
name returns. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["liftwise.operators", "liftwise.sources", "liftwise.plans", "liftwise.learning"]


def available() -> dict[str, str]:
    """Every reference SQL text, by query name."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out


def reference_sql(name: str) -> str:
    return available()[name]
