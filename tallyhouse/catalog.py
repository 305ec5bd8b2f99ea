"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming
from tallyhouse.streaming.job import StreamJob


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions whose first parameters are ``spark, input_dir``, keyed by name."""
    return {
        member.__name__: member
        for member in _iter_members(inspect.isfunction)
        if list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    }


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all streaming job classes, keyed by job name."""
    return {
        member.name: member
        for member in _iter_members(inspect.isclass)
        if issubclass(member, StreamJob) and "name" in vars(member)
    }


def _iter_members(predicate: Callable[[object], bool]) -> Iterator:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for member in vars(import_module(module_info.name)).values():
                if predicate(member) and member.__module__ == module_info.name:
                    yield member
