"""Ordinary least squares regression of execution time on all sweep factors."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.functions.labels import MIB
from triloom.plans.sweeps.common import TIME_COLUMN, filter_timed_runs

TERMS = {
    "num_mappers": "double(num_mappers)",
    "num_reducers": "double(num_reducers)",
    "block_mb": f"block_size_bytes / {MIB}",
    "thousand_records": "data_size / 1000",
}
# Terms are collinear up to rounding error if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-11


def _solve_least_squares(observations: DataFrame) -> list[float] | None:
    """Return the intercept and slopes from one aggregation of centred moments, or None if they are not unique."""
    columns = [*TERMS, TIME_COLUMN]
    all_terms_vary, means, covariance = observations.selectExpr(
        " AND ".join(f"min({name}) < max({name})" for name in TERMS),
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'covar_pop({term}, {name})' for term in TERMS for name in columns)})",
    ).first()
    if not all_terms_vary:
        return None
    covariance = np.reshape(covariance, (len(TERMS), len(columns)))
    stddevs = np.sqrt(covariance.diagonal())
    correlation = covariance[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation).min() < _COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, covariance[:, -1] / stddevs) / stddevs
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def fit_run_time(runs: DataFrame) -> DataFrame:
    """Return each term's coefficient in seconds per unit and the RMSE, or no rows if there is no unique fit.

    RMSE is computed in a second scan. Deriving it from the moments causes catastrophic cancellation for a good fit.
    """
    observations = filter_timed_runs(runs).selectExpr(
        *[f"{sql} AS {name}" for name, sql in TERMS.items()], TIME_COLUMN
    )
    solution = _solve_least_squares(observations)
    intercept, *slopes = coefficients = solution or [math.nan] * (len(TERMS) + 1)
    prediction = sum(
        (F.col(name) * slope for name, slope in zip(TERMS, slopes, strict=True)),
        F.lit(intercept),
    )
    rmse = F.sqrt(F.avg((F.col(TIME_COLUMN) - prediction) ** 2))
    coefficient_map = F.map_from_arrays(
        F.lit(["intercept", *TERMS]), F.lit(coefficients)
    )
    return (
        observations.agg(F.count("*").alias("runs"), rmse.alias("rmse"))
        .select(F.explode(coefficient_map).alias("term", "coefficient"), "runs", "rmse")
        .filter(F.lit(solution is not None))
    )
