"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` reads the ledger tables as views named like the tables
(``shop_sales``, ``shop_purchases``, ...). The reporting date is 2024-12-15,
so the default 12-month period starts 2023-12-15 and the 30-day window 2024-11-15.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
