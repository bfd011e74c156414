"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from floorwright import models, plans, reports, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name. New jobs need no registration."""
    jobs = {}
    for package in (plans, reports, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                if (
                    list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = function
    return jobs
