"""Discovery of jobs and reports by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from viewledger import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    params = inspect.signature(func).parameters.values()
    required = [param.name for param in params if param.default is param.empty]
    return required == ["spark", "data_dir"] and not func.__name__.startswith("_")


def discover_jobs() -> dict[str, Job]:
    """Find public functions in `plans` and `streaming` that require only `spark` and `data_dir`."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if _is_job(func)
    }


def takes_warehouse(job: Job) -> bool:
    """Return whether a job accepts a `warehouse_dir` in addition to its input directory."""
    return "warehouse_dir" in inspect.signature(job).parameters


def get_job_settings(job: Job) -> dict[str, int]:
    """Return a job's integer, boolean and string parameter defaults, keyed by name."""
    params = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in params
        if isinstance(param.default, int | str)
    }
