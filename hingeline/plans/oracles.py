"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name over
views named after the tables (points, datasets, run_configs, ...).  The tests
compare the Spark jobs with these statements on small tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql")) as f:
        return f.read()


def load_all() -> dict[str, str]:
    return {f[:-4]: load(f[:-4]) for f in sorted(os.listdir(_HERE)) if f.endswith(".sql")}
