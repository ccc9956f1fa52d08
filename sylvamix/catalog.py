"""Job discovery: look up this package's jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from sylvamix import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return jobs_in(*modules)


def jobs_in(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules` that require exactly `spark` and `data`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data"]
