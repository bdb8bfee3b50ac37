"""The three standard reports: longest procedures, costliest procedures and annual claims.

Each has an unfiltered variant and a *screened* variant, which first removes header and malformed rows by regex.
Screening also drops valid rows whose id starts with an uppercase letter; `screening_losses` measures the impact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.numbers import finite_or_null, sum_or_zero
from triloom.functions.times import normalize_timestamp, duration_seconds
from triloom.operators.filters import filter_without_pushdown
from triloom.operators.joins import lookup_join
from triloom.operators.ordering import number_rows
from triloom.operators.ranking import (
    Join,
    nulls_last,
    top_k_after_joins,
    top_k_with_lookup,
)
from triloom.plans.hospital.common import ids, patient_names, payer_names
from triloom.session import run_concurrently

REPORT_SIZE = 5
CLAIMS_YEAR = 2022


def _looks_like_id(name: str) -> Column:
    return F.col(name).rlike(r"\A[0-9a-f]")


def screen_by_id(table: DataFrame) -> DataFrame:
    """Keep rows whose ``id`` starts with a lowercase hexadecimal digit."""
    return table.filter(_looks_like_id("id"))


def screen_by_time(procedures: DataFrame) -> DataFrame:
    """Keep rows whose ``start_time`` starts with four digits and a hyphen."""
    return procedures.filter(F.col("start_time").rlike(r"\A[0-9]{4}-"))


def _select_name_parts(patients: DataFrame) -> DataFrame:
    return patients.select(F.col("id").alias("patient_id"), "first_name", "last_name")


def _procedures_with_duration(procedures: DataFrame) -> DataFrame:
    durations = procedures.select(
        *ids("patient", "encounter"),
        "start_time",
        "stop_time",
        duration_seconds().alias("duration_sec"),
    )
    return filter_without_pushdown(durations, durations.duration_sec.isNotNull())


def _select_procedure_costs(procedures: DataFrame) -> DataFrame:
    return procedures.select(
        *ids("patient", "encounter"),
        finite_or_null("base_cost").alias("procedure_cost"),
    )


def _with_payer_name(
    encounters: DataFrame, payers: DataFrame, *columns: Column
) -> DataFrame:
    encounter_payers = encounters.select(
        F.col("id").alias("encounter_id"), *ids("payer"), *columns
    )
    return lookup_join(encounter_payers, payer_names(payers), "payer_id").drop(
        "payer_id"
    )


def _top_by_duration(procedures: DataFrame, names: DataFrame, size: int) -> DataFrame:
    sort_keys = [
        F.desc("duration_sec"),
        *nulls_last("patient_id", "encounter_id", "start_time", "stop_time"),
    ]
    longest = top_k_with_lookup(
        _procedures_with_duration(procedures), sort_keys, size, names, "patient_id"
    )
    return longest.select(
        "place",
        *names.columns,
        "encounter_id",
        "start_time",
        "stop_time",
        "duration_sec",
    )


def longest_procedures(
    procedures: DataFrame, patients: DataFrame, size: int = REPORT_SIZE
) -> DataFrame:
    """Return the longest procedures with patient names, excluding those without valid start and stop times."""
    return _top_by_duration(procedures, patient_names(patients), size)


def longest_procedures_screened(
    procedures: DataFrame, patients: DataFrame, size: int = REPORT_SIZE
) -> DataFrame:
    """Compute `longest_procedures` on screened inputs, with first and last name columns and normalized timestamps."""
    cleaned = screen_by_time(procedures).withColumns(
        {
            "start_time": normalize_timestamp("start_time"),
            "stop_time": normalize_timestamp("stop_time"),
        }
    )
    return _top_by_duration(cleaned, _select_name_parts(screen_by_id(patients)), size)


def _top_by_cost(
    procedures: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    names: DataFrame,
    size: int,
    *ties: str,
) -> DataFrame:
    encounter_payers = _with_payer_name(encounters, payers)
    joins = [
        Join(names, "patient_id", "left"),
        Join(encounter_payers, "encounter_id", "inner"),
    ]
    return top_k_after_joins(
        _select_procedure_costs(procedures),
        [F.desc("procedure_cost"), *nulls_last(*ties)],
        size,
        joins,
    )


def costliest_procedures(
    procedures: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    patients: DataFrame,
    size: int = REPORT_SIZE,
) -> DataFrame:
    """Return the costliest procedures that have a matching encounter, with payer and patient names.

    Duplicate join keys fan out into multiple rows.
    """
    names = patient_names(patients)
    return _top_by_cost(
        procedures, encounters, payers, names, size, "patient_id", "encounter_id"
    ).select(
        "place",
        "patient_id",
        "patient_name",
        "encounter_id",
        "payer_name",
        "procedure_cost",
    )


def costliest_procedures_screened(
    procedures: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    patients: DataFrame,
    size: int = REPORT_SIZE,
) -> DataFrame:
    """Compute `costliest_procedures` on screened inputs, with first and last name columns."""
    screened = (
        screen_by_time(procedures),
        screen_by_id(encounters),
        screen_by_id(payers),
    )
    names = _select_name_parts(screen_by_id(patients))
    return _top_by_cost(*screened, names, size, "patient_id", "encounter_id").select(
        "place",
        "procedure_cost",
        "patient_id",
        "first_name",
        "last_name",
        "payer_name",
        "encounter_id",
    )


def claims_for_year(
    encounters: DataFrame, payers: DataFrame, year: int = CLAIMS_YEAR
) -> DataFrame:
    """Return all encounter rows whose ``start_time`` starts with ``year``, ranked by descending claim cost."""
    year_encounters = encounters.filter(F.col("start_time").startswith(f"{year:04d}"))
    amounts = [
        finite_or_null(name).alias(name)
        for name in ("payer_coverage", "total_claim_cost")
    ]
    claims = _with_payer_name(year_encounters, payers, *amounts).select(
        F.col("payer_name").alias("payer_organization"),
        "payer_coverage",
        "encounter_id",
        "total_claim_cost",
    )
    sort_keys = [
        F.desc("total_claim_cost"),
        *nulls_last("encounter_id", "payer_organization"),
    ]
    return number_rows(claims, sort_keys)


def claims_for_year_screened(
    encounters: DataFrame, payers: DataFrame, year: int = CLAIMS_YEAR
) -> DataFrame:
    """Compute `claims_for_year` on screened inputs."""
    return claims_for_year(screen_by_id(encounters), screen_by_id(payers), year)


def all_reports(
    procedures: DataFrame,
    encounters: DataFrame,
    payers: DataFrame,
    patients: DataFrame,
    size: int = REPORT_SIZE,
    year: int = CLAIMS_YEAR,
) -> DataFrame:
    """Union the three reports under a common schema. Inputs are raw tables that may contain duplicate ids."""
    names = patient_names(patients)
    by_duration = [F.desc("duration_sec"), *nulls_last("encounter_id")]
    longest, costliest, claims = run_concurrently(
        procedures.sparkSession,
        lambda: top_k_after_joins(
            _procedures_with_duration(procedures),
            by_duration,
            size,
            [Join(names, "patient_id", "left")],
        ),
        lambda: _top_by_cost(
            procedures, encounters, payers, names, size, "encounter_id"
        ),
        lambda: claims_for_year(encounters, payers, year),
    )

    def align_schema(
        df: DataFrame, report_name: str, amount_col: str, patient: Column, payer: Column
    ) -> DataFrame:
        return df.select(
            F.lit(report_name).alias("report"),
            F.col("place").cast("long"),
            "encounter_id",
            patient.alias("patient_name"),
            payer.alias("payer_name"),
            F.col(amount_col).cast("double").alias("amount"),
        )

    null_name = F.lit(None).cast("string")
    return (
        align_schema(
            longest, "longest", "duration_sec", longest.patient_name, null_name
        )
        .union(
            align_schema(
                costliest,
                "costliest",
                "procedure_cost",
                costliest.patient_name,
                costliest.payer_name,
            )
        )
        .union(
            align_schema(
                claims,
                "claims",
                "total_claim_cost",
                null_name,
                claims.payer_organization,
            )
        )
    )


def screening_losses(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Count the claim rows per year that are dropped, lose their payer name or are unchanged after screening."""
    groups = (
        encounters.filter(F.col("start_time").rlike(r"\A[0-9]{4}"))
        .groupBy(
            F.substring("start_time", 1, 4).cast("int").alias("start_year"),
            _looks_like_id("id").alias("passes"),
            *ids("payer"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum(finite_or_null("total_claim_cost")).alias("cost"),
        )
        .join(payer_names(payers), "payer_id", "left")
    )
    passes_screening = F.col("passes")
    loses_payer = F.col("payer_name").isNotNull() & ~_looks_like_id("payer_id")
    return groups.groupBy("start_year").agg(
        F.sum("rows").alias("plain_rows"),
        sum_or_zero(F.when(passes_screening & ~loses_payer, groups.rows)).alias(
            "same_rows"
        ),
        sum_or_zero(F.when(~passes_screening, groups.rows)).alias("dropped_rows"),
        sum_or_zero(F.when(passes_screening & loses_payer, groups.rows)).alias(
            "renamed_rows"
        ),
        sum_or_zero(F.when(~passes_screening, groups.cost)).alias("dropped_claim_cost"),
    )
