"""The ready-made queries by name. Each takes a session and a folder of exported tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans.ingest",
    "plans.vault",
    "plans.history",
    "plans.layout",
    "plans.quality",
    "plans.reports",
    "plans.marts",
    "plans.network",
    "plans.sketches",
    "plans.models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Every public function of every package's ``queries`` module."""
    modules = [import_module(f"strongroom.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
