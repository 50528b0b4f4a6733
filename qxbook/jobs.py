"""Job discovery for the command line and schedulers."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from qxbook.plans import (
    book,
    closing,
    exports,
    loads,
    modelling,
    pricing,
    quality,
    reserving,
    risk,
    studies,
)
from qxbook.streaming import claims, mortality, policies

_BATCH_MODULES = (
    book,
    closing,
    loads,
    exports,
    studies,
    pricing,
    risk,
    reserving,
    quality,
    modelling,
)
_STREAMING_MODULES = (policies, claims, mortality)


def discover_jobs(
    modules: Sequence[ModuleType] = (*_BATCH_MODULES, *_STREAMING_MODULES),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
