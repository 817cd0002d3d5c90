"""Discovery of the library's jobs and queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by command name, e.g. 'drift-monitor' for `run_drift_monitor`."""
    functions = _discover_functions("spark", "input_dir", "output_dir")
    return {
        name.removeprefix("run_").replace("_", "-"): job
        for name, job in functions.items()
    }


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by function name."""
    return _discover_functions("spark", "data_dir")


def _discover_functions(*expected_params: str) -> dict[str, Callable[..., DataFrame]]:
    functions = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required_params = tuple(
                    p.name for p in parameters if p.default is p.empty
                )
                if required_params == expected_params and not name.startswith("_"):
                    functions[name] = function
    return dict(sorted(functions.items()))
