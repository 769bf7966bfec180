"""Report discovery: a report is any public function with the signature ``(spark, folder)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cotejo import jobs, models, plans, streaming

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    modules = (
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, jobs, streaming, models)
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
