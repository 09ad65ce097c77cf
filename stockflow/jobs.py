"""Job discovery: every `run_<name>` function in the library is exposed as the job `<name>`."""

import importlib
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "cdc", "records", "audit", "delivery", "streaming", "models")


def discover_jobs(
    packages: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs sorted by name. Each takes a SparkSession and a source folder first."""
    jobs = {}
    for package_name in packages:
        package = importlib.import_module(f"stockflow.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name.removeprefix("run_"): job
                for name, job in members.items()
                if name.startswith("run_")
            }
    return dict(sorted(jobs.items()))
