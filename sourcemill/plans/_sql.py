"""Loads the reference SQL kept beside each job as a ``.sql`` file."""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this package; DuckDB dialect over tables named as views."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
