"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> Jobs:
    """Return the jobs from every domain package, plus the streaming jobs."""
    submodules = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    packages = [
        *(domain.name for domain in submodules if domain.ispkg),
        streaming.__name__,
    ]
    return collect_jobs(
        *(importlib.import_module(f"{package}.jobs") for package in packages)
    )
