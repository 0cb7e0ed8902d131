"""Discovery of job and report entry points for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlake import plans, reports, streaming

_INPUT_DIR_PARAMS = ("source_dir", "data_dir", "lake_dir", "zone_dir")


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all public jobs and reports, keyed and sorted by name.

    An entry point takes ``spark`` followed by an input directory and returns a DataFrame.
    """
    modules = [
        importlib.import_module(module.name)
        for package in (plans, reports, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    jobs = {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    leading_params = list(signature.parameters)[:2]
    has_job_params = any(
        leading_params == ["spark", dir_param] for dir_param in _INPUT_DIR_PARAMS
    )
    return has_job_params and signature.return_annotation is DataFrame
