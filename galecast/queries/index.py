"""Registry of report functions by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from galecast.queries import (
    exports,
    feed,
    footprints,
    forecast,
    grids,
    hazard,
    models,
    operations,
    rasters,
    risk,
    tracks,
    upkeep,
    views,
)

_REPORT_MODULES = (
    views,
    feed,
    forecast,
    operations,
    hazard,
    risk,
    footprints,
    tracks,
    models,
    grids,
    rasters,
    upkeep,
    exports,
)


def _is_report(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _is_report(function)
}
