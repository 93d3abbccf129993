"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderflow.plans import (
    layers,
    operations,
    predictions,
    quality,
    sales,
    steps,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return every public function in the plan modules that takes ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            layers,
            steps,
            upkeep,
            quality,
            sales,
            operations,
            predictions,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
