"""Population-level analytics: diagnosis burden and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triloom.functions.numbers import finite_or_null, percent, sum_or_zero
from triloom.functions.times import age_in_years, parse_date, parse_timestamp
from triloom.operators.filters import filter_without_pushdown
from triloom.operators.joins import lookup_join
from triloom.plans.hospital.common import each_once, ids

AGE_BAND_YEARS = 10


def diagnosis_burden(
    encounters: DataFrame, patients: DataFrame, band_years: int = AGE_BAND_YEARS
) -> DataFrame:
    """Aggregate encounters, patients, claims and coverage by diagnosis, age band at encounter start, and gender.

    The age band is null if either date is invalid or the encounter precedes the birthdate. Unknown patients
    have a null age band and gender.
    """
    diagnosed = encounters.filter(F.col("reasoncode").isNotNull())
    deduplicated = each_once(
        diagnosed,
        *ids("patient"),
        "reasoncode",
        parse_timestamp("start_time").cast("date").alias("day"),
        finite_or_null("total_claim_cost").alias("claim"),
        finite_or_null("payer_coverage").alias("covered"),
    )
    demographics = patients.select(
        F.col("id").alias("patient_id"), parse_date("birthdate").alias("born"), "gender"
    )
    age = age_in_years(F.col("born"), F.col("day"))
    return (
        lookup_join(
            deduplicated,
            demographics,
            "patient_id",
            keys_from=diagnosed.select(*ids("patient")),
        )
        .groupBy("reasoncode", (age - age % band_years).alias("age_band"), "gender")
        .agg(
            F.count("*").alias("encounter_count"),
            F.count_distinct("patient_id").alias("patient_count"),
            sum_or_zero("claim").alias("claim_cost"),
            sum_or_zero("covered").alias("covered_cost"),
        )
    )


def cohort_retention(encounters: DataFrame) -> DataFrame:
    """Compute quarterly retention for cohorts defined by the quarter of each patient's first encounter.

    A patient is active in any quarter in which one of their encounters starts. Rows are pre-aggregated into a
    set of quarters per patient before the shuffle; the number of calendar quarters bounds the set's size.
    """
    starts = encounters.filter(F.col("patient").isNotNull()).select(
        "patient", parse_timestamp("start_time").alias("start")
    )
    quarters = F.collect_set(4 * F.year("start") + F.quarter("start") - 1)
    patients = (
        filter_without_pushdown(starts, starts.start.isNotNull())
        .groupBy("patient")
        .agg(quarters.alias("quarters"))
    )
    active_quarters = patients.select(
        F.array_min("quarters").alias("first"), F.explode("quarters").alias("quarter")
    )
    first_quarter = F.col("first")
    active_count = F.col("count")
    cohort_size = F.max(active_count).over(Window.partitionBy("first"))
    return (
        active_quarters.groupBy("first", "quarter")
        .count()
        .select(
            F.format_string(
                "%04d-Q%d", F.shiftright(first_quarter, 2), first_quarter % 4 + 1
            ).alias("cohort"),
            (F.col("quarter") - first_quarter).alias("quarters_since"),
            cohort_size.alias("cohort_size"),
            active_count.alias("active_patients"),
            percent(active_count, cohort_size).alias("retained_pct"),
        )
    )
