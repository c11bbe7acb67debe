"""Registry of built-in jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from delaylab.plans import (
    cleaning,
    delays,
    experiments,
    features,
    ingest,
    live,
    models,
    profiling,
    quality,
    study_steps,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (
        ingest,
        quality,
        cleaning,
        profiling,
        delays,
        features,
        models,
        experiments,
        live,
        study_steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
