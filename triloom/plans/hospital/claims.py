"""Claim cost and payer coverage reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.functions.numbers import finite_or_null, is_finite, percent
from triloom.operators.filters import filter_without_pushdown
from triloom.plans.hospital.common import each_once, ids, payer_names, start_year

CLAIM_PERCENTS = (25, 50, 75, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Half a cent: anything smaller is floating-point rounding error.
SHORTFALL_TOLERANCE = 0.005


def zero_coverage_share(encounters: DataFrame) -> DataFrame:
    """Return the count and percentage of encounters with a payer coverage of exactly 0."""
    counts = each_once(
        encounters, (F.col("payer_coverage") == 0).alias("uncovered")
    ).agg(
        F.count_if("uncovered").alias("zero_coverage"),
        F.count("*").alias("encounter_count"),
    )
    return counts.withColumn(
        "pct", percent(counts.zero_coverage, counts.encounter_count)
    )


def avg_claim_by_payer(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Return the mean claim cost per payer. Null and unmatched payer ids are kept as separate rows."""
    return (
        each_once(
            encounters, *ids("payer"), finite_or_null("total_claim_cost").alias("claim")
        )
        .groupBy("payer_id")
        .agg(
            F.count("*").alias("encounter_count"),
            F.avg("claim").alias("avg_claim_cost"),
        )
        .join(payer_names(payers), "payer_id", "left")
        .select("payer_id", "payer_name", "encounter_count", "avg_claim_cost")
    )


def coverage_rollup(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Roll up claim costs and the percentage covered by payer and year, with payer subtotals and a grand total."""
    valid_claims = encounters.filter(
        is_finite("total_claim_cost") & is_finite("payer_coverage")
    )
    payer_year_totals = (
        each_once(
            valid_claims,
            *ids("payer"),
            start_year(),
            "total_claim_cost",
            "payer_coverage",
        )
        .groupBy("payer_id", "start_year")
        .agg(
            F.count("*").alias("encounter_count"),
            F.sum("total_claim_cost").alias("claim_cost"),
            F.sum("payer_coverage").alias("covered_cost"),
        )
    )
    measures = ["encounter_count", "claim_cost", "covered_cost"]
    grain = F.get(
        F.lit(["payer_year", "payer", "all"]),
        F.grouping("payer_id") + F.grouping("start_year"),
    )
    totals = (
        filter_without_pushdown(
            payer_year_totals, payer_year_totals.start_year.isNotNull()
        )
        .rollup("payer_id", "start_year")
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in measures])
    )
    covered_pct = percent(totals.covered_cost, totals.claim_cost).alias("covered_pct")
    return totals.join(payer_names(payers), "payer_id", "left").select(
        "grain", "payer_id", "start_year", "payer_name", *measures, covered_pct
    )


def underbilled_claims(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Return encounters whose claim is less than their base cost plus their procedure line items."""
    line_items = procedures.groupBy(*ids("encounter")).agg(
        F.count("*").alias("procedure_count"),
        F.sum(finite_or_null("base_cost")).alias("procedure_cost"),
    )
    # Deduplicate on the id alone, so the rows are already partitioned by the join key.
    claims = (
        encounters.filter(
            is_finite("base_encounter_cost") & is_finite("total_claim_cost")
        )
        .select(
            F.col("id").alias("encounter_id"), "base_encounter_cost", "total_claim_cost"
        )
        .dropDuplicates(["encounter_id"])
    )
    shortfall = (
        F.col("base_encounter_cost")
        + F.col("procedure_cost")
        - F.col("total_claim_cost")
    )
    procedure_cols = ["procedure_count", "procedure_cost"]
    return (
        claims.join(line_items, "encounter_id", "left")
        .fillna(0, procedure_cols)
        .select(
            "encounter_id", "base_encounter_cost", *procedure_cols, "total_claim_cost"
        )
        .withColumn("shortfall", shortfall)
        .filter(F.col("shortfall") > SHORTFALL_TOLERANCE)
    )


def estimated_claim_quantiles(
    encounters: DataFrame, percentiles: Sequence[int] = CLAIM_PERCENTS
) -> DataFrame:
    """Estimate claim cost percentiles per encounter class, using one mergeable sketch per class and task."""
    valid_claims = encounters.filter(
        F.col("encounterclass").isNotNull() & is_finite("total_claim_cost")
    )
    estimates = F.percentile_approx(
        "total_claim_cost", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        each_once(valid_claims, "encounterclass", "total_claim_cost")
        .groupBy("encounterclass")
        .agg(F.count("*").alias("cost_count"), estimates.alias("claim_cost"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(
            "encounterclass",
            "cost_count",
            F.inline(F.arrays_zip("percent", "claim_cost")),
        )
        .select("encounterclass", "percent", "cost_count", "claim_cost")
    )
