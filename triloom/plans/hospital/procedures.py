"""Procedure analytics: frequency, duration and cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.functions.numbers import finite_or_null, is_finite
from triloom.functions.times import normalize_timestamp, duration_seconds
from triloom.operators.filters import filter_without_pushdown
from triloom.operators.heavy_hitters import find_heavy_hitters
from triloom.operators.joins import lookup_join, salted_join
from triloom.operators.quantiles import mark_outliers
from triloom.operators.ranking import nulls_last, top_k, top_k_per_group
from triloom.plans.hospital.common import (
    each_once,
    ids,
    organization_names,
    patient_names,
    payer_names,
    start_year,
)

RANKING_SIZE = 10
PER_PAYER_SIZE = 5
OUTLIER_TOLERANCE = 1e-6


def with_durations(procedures: DataFrame) -> DataFrame:
    """Return each procedure with normalized timestamps and its duration (null if either timestamp is invalid)."""
    return procedures.select(
        *ids("patient", "encounter"),
        "code",
        normalize_timestamp("start_time").alias("start_clean"),
        normalize_timestamp("stop_time").alias("stop_clean"),
        duration_seconds().alias("duration_sec"),
    )


def _aggregate_by_procedure_type(procedures: DataFrame) -> DataFrame:
    return procedures.groupBy("code", "description").agg(
        F.count("*").alias("times"),
        F.avg(finite_or_null("base_cost")).alias("avg_base_cost"),
    )


def most_frequent(procedures: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the most frequent procedure types, grouped by code and description."""
    return top_k(
        _aggregate_by_procedure_type(procedures),
        [F.desc("times"), *nulls_last("code", "description")],
        size,
    )


def highest_average_cost(procedures: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the procedure types with the highest average cost.

    Averages are rounded for ranking so that floating-point summation order cannot affect ties.
    """
    avg_costs = _aggregate_by_procedure_type(procedures).filter(
        F.col("avg_base_cost").isNotNull()
    )
    return top_k(
        avg_costs,
        [F.round("avg_base_cost", 6).desc(), *nulls_last("code", "description")],
        size,
    )


def costliest_per_payer(
    procedures: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    size: int = PER_PAYER_SIZE,
) -> DataFrame:
    """Return the costliest procedures per payer and year."""
    detail_cols = ["encounter_id", "patient_id", "code"]
    sort_order = [F.desc("procedure_cost"), *nulls_last(*detail_cols)]
    costs = procedures.filter(
        is_finite("base_cost") & F.col("encounter").isNotNull()
    ).select(
        *ids("encounter", "patient"), "code", F.col("base_cost").alias("procedure_cost")
    )
    # Each encounter belongs to one payer and year, so only its own top-k procedures can reach that group's
    # top k. Pruning the rest first also removes skew from the join.
    candidates = top_k_per_group(costs, ["encounter_id"], sort_order, size).drop(
        "place"
    )
    payer_years = encounters.select(
        F.col("id").alias("encounter_id"), *ids("payer"), start_year()
    )
    payer_years = filter_without_pushdown(
        payer_years, payer_years.start_year.isNotNull()
    ).dropDuplicates(["encounter_id"])
    return (
        top_k_per_group(
            candidates.join(payer_years, "encounter_id"),
            ["payer_id", "start_year"],
            sort_order,
            size,
        )
        .join(payer_names(payers), "payer_id", "left")
        .select(
            "payer_id",
            "start_year",
            "place",
            "payer_name",
            *detail_cols,
            "procedure_cost",
        )
    )


def cost_outliers(procedures: DataFrame) -> DataFrame:
    """Return procedures whose cost is outside the interquartile range (IQR) fences for their code."""
    costs = procedures.filter(
        F.col("code").isNotNull() & is_finite("base_cost")
    ).select("code", *ids("patient", "encounter"), "base_cost")
    flagged = mark_outliers(costs, "code", "base_cost", OUTLIER_TOLERANCE)
    return flagged.filter(flagged.side.isNotNull()).select(
        *costs.columns, "q1", "q3", "side"
    )


def find_heavy_hitter_keys(procedures: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the codes and patients that account for approximately ``min_share`` or more of all procedures."""
    return find_heavy_hitters(procedures, ["code", "patient"], min_share)


def enrich_procedures(
    procedures: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    organizations: DataFrame,
    patients: DataFrame,
) -> DataFrame:
    """Add encounter, payer, organization and patient details, dropping procedures with no matching encounter."""
    procedure_facts = procedures.select(
        *ids("patient", "encounter"),
        "code",
        finite_or_null("base_cost").alias("procedure_cost"),
        start_year(),
    )
    encounter_details = each_once(
        encounters, "encounterclass", *ids("payer", "organization")
    )
    encounter_details = lookup_join(encounter_details, payer_names(payers), "payer_id")
    encounter_details = lookup_join(
        encounter_details, organization_names(organizations), "organization_id"
    )
    procedure_details = lookup_join(
        procedure_facts, patient_names(patients), "patient_id"
    )
    return salted_join(
        procedure_details,
        encounter_details,
        "encounter_id",
        "inner",
        keys_from=procedure_facts,
    ).select(
        "patient_id",
        "patient_name",
        "encounter_id",
        "encounterclass",
        "payer_name",
        "organization_name",
        "code",
        "procedure_cost",
        "start_year",
    )
