"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result over the stored tables registered as views
under their names; the test suite compares the Spark job with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
