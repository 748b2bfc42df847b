"""Registry for looking up the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statframe.plans import (
    captions,
    car_models,
    fractions,
    preparation,
    profiles,
    pupil_models,
    scripts,
    stored_models,
    streams,
    uploads,
)

Job = Callable[[SparkSession, str], DataFrame]

AREAS = (
    profiles,
    preparation,
    uploads,
    car_models,
    pupil_models,
    stored_models,
    scripts,
    captions,
    fractions,
    streams,
)


def jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in AREAS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
