"""Projections and column expressions shared by the hospital reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triloom.functions.text import full_name
from triloom.functions.times import parse_timestamp


def each_once(
    encounters: DataFrame, *columns: Column | str, grouped: bool = False
) -> DataFrame:
    """Select ``encounter_id`` and the given columns, deduplicated to one row per encounter.

    Rows with the same id are exact duplicates, so only the selected columns need to be shuffled.
    ``grouped`` leaves the result partitioned and sorted by those columns, so a window or join on them needs
    no further shuffle. All rows with equal values then go to one task, so avoid it for skewed keys.
    """
    df = encounters.select(F.col("id").alias("encounter_id"), *columns)
    if not grouped:
        return df.distinct()
    window = Window.partitionBy(*df.columns[1:]).orderBy("encounter_id")
    is_first_occurrence = F.row_number().over(window) == F.rank().over(window)
    return df.withColumn("_first", is_first_occurrence).filter("_first").drop("_first")


def start_year() -> Column:
    """Extract ``start_year`` from ``start_time``, or null if the timestamp is invalid."""
    return F.year(parse_timestamp("start_time")).alias("start_year")


def patient_names(patients: DataFrame) -> DataFrame:
    """Return a lookup table of ``patient_id`` and ``patient_name``."""
    return patients.select(
        F.col("id").alias("patient_id"), full_name().alias("patient_name")
    )


def payer_names(payers: DataFrame) -> DataFrame:
    """Return a lookup table of ``payer_id`` and ``payer_name``."""
    return payers.select(
        F.col("id").alias("payer_id"), F.col("name").alias("payer_name")
    )


def organization_names(organizations: DataFrame) -> DataFrame:
    """Return a lookup table of ``organization_id`` and ``organization_name``."""
    return organizations.selectExpr(
        "id AS organization_id", "name AS organization_name"
    )


def ids(*foreign_keys: str) -> list[Column]:
    """Alias foreign key columns with the ``_id`` suffix used in reports, e.g. ``patient`` as ``patient_id``."""
    return [F.col(key).alias(f"{key}_id") for key in foreign_keys]
