"""Catalog of runnable queries, discovered from each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "reports",
    "quality",
    "analytics",
    "streaming",
    "sketches",
    "graph",
    "models",
)


class Query(NamedTuple):
    name: str
    package: str
    summary: str
    run: Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a data directory."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"triplake.{package}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = Query(
                    name, package, inspect.getdoc(member).splitlines()[0], member
                )
    return queries
