"""Jobs: each reads the stored tables from a folder and returns a DataFrame."""

from __future__ import annotations

import importlib

_MODULES = (
    "keyfold.plans.snapshot_reports",
    "keyfold.plans.change_reports",
    "keyfold.plans.catalog_jobs",
    "keyfold.plans.export_jobs",
    "keyfold.plans.result_jobs",
    "keyfold.plans.operator_jobs",
)


def job(name: str):
    """The job function called ``name``."""
    for module_name in _MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
