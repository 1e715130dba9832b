"""Reference SQL for the named queries.

Each ``sql/<query>.sql`` file states in plain SQL (over views named after the
tables) what the query of the same name returns.  The texts avoid every
shortcut the Spark plans take (no grid, no sparse similarity), so comparing
the two checks the plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
