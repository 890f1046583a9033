"""Registry of query functions by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlens.queries import (
    collaborative,
    content,
    evaluation,
    exports,
    hybrid,
    learned,
    preparation,
    profiling,
    streams,
)

_MODULES = (
    exports,
    preparation,
    profiling,
    content,
    collaborative,
    hybrid,
    evaluation,
    streams,
    learned,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
