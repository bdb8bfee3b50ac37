"""Registry of jobs by name. Each job takes a SparkSession and the input data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from triloom.plans.hospital import queries as hospital
from triloom.plans.points import queries as points
from triloom.plans.sweeps import queries as sweeps
from triloom.streaming import queries as streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (hospital, points, sweeps, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
