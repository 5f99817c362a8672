"""Job discovery. A job is a public function whose first two parameters are ``spark`` and ``input_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("jobs", "quality", "analytics", "models", "streaming", "stages")


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]


def get_module_jobs(module_name: str) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    members = vars(importlib.import_module(module_name))
    return {
        name: member for name, member in members.items() if _is_job(member, module_name)
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by package and module."""
    jobs: dict[str, Job] = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"quayside.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(module_info.name)
    return jobs
