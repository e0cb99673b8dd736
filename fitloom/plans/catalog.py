"""Job registration and discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from fitloom import plans, streaming

_JOB_MARKER_ATTR = "is_job"


def job(function: Callable) -> Callable:
    """Mark a function taking `(spark, input path[, output_dir])` as a job runnable by name."""
    setattr(function, _JOB_MARKER_ATTR, True)
    return function


def get_all_jobs() -> dict[str, Callable]:
    """Return all batch and streaming jobs keyed by name, in module order."""
    return {
        name: member
        for package in (plans, streaming)
        for module in _import_submodules(package)
        for name, member in vars(module).items()
        if inspect.isfunction(member) and hasattr(member, _JOB_MARKER_ATTR)
    }


def get_table_jobs() -> dict[str, Callable]:
    """Return the jobs that read Parquet tables from `data_dir`, not raw or streaming files."""
    return {
        name: function
        for name, function in get_all_jobs().items()
        if "data_dir" in inspect.signature(function).parameters
    }


def _import_submodules(package: ModuleType) -> list[ModuleType]:
    module_infos = pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    return [importlib.import_module(module_info.name) for module_info in module_infos]
