"""Job discovery for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterline.plans import (
    auditing,
    cleaning,
    demand,
    distributions,
    evaluation,
    full_analysis,
    inspection,
    loading,
    outliers,
    relations,
    richer_models,
    training,
    upkeep,
)
from meterline.streaming import demand as demand_streams
from meterline.streaming import models as model_streams
from meterline.streaming import quotes as quote_streams
from meterline.streaming import trips as trip_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    full_analysis,
    inspection,
    cleaning,
    loading,
    demand,
    distributions,
    relations,
    outliers,
    training,
    evaluation,
    richer_models,
    auditing,
    upkeep,
    trip_streams,
    demand_streams,
    model_streams,
    quote_streams,
)


def jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
