"""DuckDB SQL stating what each query returns, used to test the Spark plans.

Each ``<name>.sql`` file reads the input tables as views under their own
names (``gu_losses``, ``gr_losses``, ``locations``, ...).
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
