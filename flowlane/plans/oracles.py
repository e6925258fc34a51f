"""DuckDB SQL stating what jobs return, over views named after the tables.

Each ``<job>.sql`` file beside this module computes the same rows as the
job of that name; tests run both and compare them as multisets.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for item in resources.files("flowlane.plans.sql").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
