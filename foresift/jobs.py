"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from foresift import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> Jobs:
    """Return the public functions defined in a module that take ``spark`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        annotations = inspect.get_annotations(function)
        is_public_member = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if (
            is_public_member
            and "spark" in annotations
            and annotations["return"] is DataFrame
        ):
            jobs[name] = function
    return jobs


def get_all_jobs() -> Jobs:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(import_module(module_info.name))
    return jobs
