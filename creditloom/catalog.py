"""Catalog of named queries: `queries` functions that take a session and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "lake",
    "streaming",
    "warehouse",
    "reports",
    "features",
    "quality",
    "preparation",
    "training",
    "evaluation",
    "registry",
    "scoring",
    "plans",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    queries = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"creditloom.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and inspect.signature(function).return_annotation is DataFrame:
                queries[name] = function
    return queries
