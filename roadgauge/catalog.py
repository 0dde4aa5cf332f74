"""Discovery of this package's jobs and reports."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadgauge import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the jobs in ``plans`` and ``streaming``, keyed by name.

    A job is a public function that takes ``(spark, data_dir, ...)`` and returns a DataFrame.
    """
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Job) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
