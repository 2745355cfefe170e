"""DuckDB SQL stating what some jobs return, over the input tables
registered as views under their names.  Used as an independent check of
the Spark jobs; one ``.sql`` file per job, named after it."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
