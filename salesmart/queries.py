"""Every query of the library by name, for running them from the command line."""

from __future__ import annotations

import inspect

from salesmart.plans import (
    analyses, approx, baskets, customers, forecast, insights, lifecycle, mart, model, operations, quality, trends,
)

MODULES = (analyses, model, customers, trends, operations, quality, approx, baskets, forecast, insights, lifecycle, mart,)


def all_queries() -> dict:
    """name -> query function (taking a Sources snapshot or a SparkSession and a folder)."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and hasattr(fn, "__wrapped__") and not name.startswith("_"):
                out[name] = fn
    return out
