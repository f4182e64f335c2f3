"""Queries by name, for the command line."""

from __future__ import annotations

import inspect

from shoppulse.plans import (cdc, corrections, customers, devices, events, journeys, logs, merges,
                             orders, recommendations, reports, restore, sales, sessions,
                             warehouse)


def all_queries() -> dict:
    """Every batch query of the plans modules: name -> function(spark, tables_dir, ...)."""
    found = {}
    for module in (logs, devices, events, cdc, orders, sales, reports, merges, sessions, journeys, corrections,
                   customers, recommendations, restore, warehouse):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            if signature.return_annotation == "DataFrame" and fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] \
                    and not name.startswith("_"):
                found[name] = fn
    return found
