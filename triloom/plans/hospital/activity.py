"""Hospital utilization reports: encounters by year, class and length of stay, and patients by quarter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triloom.functions.numbers import finite_or_null, percent
from triloom.functions.times import SECONDS_PER_DAY, duration_seconds, parse_timestamp
from triloom.operators.filters import filter_without_pushdown
from triloom.operators.quantiles import QUARTILES, exact_quantiles
from triloom.plans.hospital.common import each_once, ids, start_year
from triloom.sources.storage import checkpoint

# 2**14 registers give a standard error of 0.8%, in at most 16 KB per period.
SKETCH_BITS = 14


def _count_encounters(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("encounter_count"))


def _with_percentage(counts: DataFrame, *partition_keys: str) -> DataFrame:
    total = F.sum("encounter_count").over(Window.partitionBy(*partition_keys))
    return counts.withColumn("pct", percent(F.col("encounter_count"), total))


def class_summary(encounters: DataFrame) -> DataFrame:
    """Return the row count and mean claim cost per encounter class. Also supports streaming DataFrames."""
    return (
        encounters.filter(F.col("encounterclass").isNotNull())
        .groupBy("encounterclass")
        .agg(
            F.count("*").alias("encounter_count"),
            F.avg(finite_or_null("total_claim_cost")).alias("avg_cost"),
        )
    )


def encounters_per_year(encounters: DataFrame) -> DataFrame:
    """Count encounters by start year. Those without a valid start time are grouped under a null year."""
    return _count_encounters(each_once(encounters, start_year()), "start_year")


def class_share_by_year(encounters: DataFrame) -> DataFrame:
    """Return the percentage of each year's encounters in each class."""
    deduped = each_once(encounters, start_year(), "encounterclass")
    deduped = filter_without_pushdown(deduped, deduped.start_year.isNotNull())
    return _with_percentage(
        _count_encounters(deduped, "start_year", "encounterclass"), "start_year"
    )


def long_stay_share(encounters: DataFrame) -> DataFrame:
    """Return the percentages of encounters lasting over and up to 24 hours, among those with valid start and stop times."""
    stays = each_once(
        encounters, (duration_seconds() > SECONDS_PER_DAY).alias("is_long")
    )
    counts = _count_encounters(stays, "is_long")
    bucket = F.when(counts.is_long, "over_24h").otherwise("up_to_24h").alias("bucket")
    return _with_percentage(
        filter_without_pushdown(counts, counts.is_long.isNotNull()).select(
            bucket, "encounter_count"
        )
    )


def length_of_stay(encounters: DataFrame) -> DataFrame:
    """Return exact quartiles and the 95th percentile of stay length in hours per class, ignoring negative durations."""
    stays = each_once(
        encounters, "encounterclass", (duration_seconds() / 3600).alias("hours")
    )
    probabilities = {
        f"{name}_hours": probability
        for name, probability in {**QUARTILES, "p95": 0.95}.items()
    }
    quantiles = exact_quantiles(
        filter_without_pushdown(stays, stays.hours >= 0),
        "encounterclass",
        "hours",
        probabilities,
    )
    return quantiles.withColumnRenamed("value_count", "encounter_count")


def midnight_census(encounters: DataFrame) -> DataFrame:
    """Count admissions, discharges and stays still open at the end of the day, per organization and day.

    Every day from an organization's first admission to the latest event in the dataset has a row. Stays without a
    stop time remain open; those with an invalid timestamp or a negative duration are excluded. The census is a running
    sum of admissions minus discharges, forward-filled over days without events, so long stays add no processing cost.
    """
    timestamps = [
        parse_timestamp(name).alias(name) for name in ("start_time", "stop_time")
    ]
    stays = each_once(
        encounters,
        *ids("organization"),
        *timestamps,
        (F.col("stop_time") != "").alias("has_stop"),
    )
    is_valid = F.when(stays.has_stop, stays.start_time <= stays.stop_time).otherwise(
        stays.start_time.isNotNull()
    )
    events = filter_without_pushdown(stays, is_valid).unpivot(
        "organization_id", ["start_time", "stop_time"], "end", "time"
    )
    events_by_day = events.dropna(subset="time").groupBy(
        "organization_id", events.time.cast("date").alias("busy_day")
    )
    counts = {
        "admissions": F.count_if(events.end == "start_time"),
        "discharges": F.count_if(events.end == "stop_time"),
    }
    daily_counts = checkpoint(
        events_by_day.agg(*[count.alias(name) for name, count in counts.items()])
    )

    window = Window.partitionBy("organization_id").orderBy("busy_day")
    fill_end_date = F.coalesce(
        F.lead("busy_day").over(window) - 1,
        daily_counts.agg(F.max("busy_day")).scalar(),
    )
    open_count = F.sum(F.col("admissions") - F.col("discharges")).over(window)
    census = daily_counts.withColumns(
        {"open_at_midnight": open_count, "until": fill_end_date}
    )
    return census.withColumn("day", F.explode(F.sequence("busy_day", "until"))).select(
        "organization_id",
        "day",
        *[
            F.when(F.col("day") == F.col("busy_day"), F.col(name))
            .otherwise(0)
            .alias(name)
            for name in counts
        ],
        "open_at_midnight",
    )


def _admissions(encounters: DataFrame, classes: Sequence[str] | None) -> DataFrame:
    if classes is not None:
        encounters = encounters.filter(F.col("encounterclass").isin(list(classes)))
    parsed = encounters.filter(F.col("patient").isNotNull()).withColumn(
        "start", parse_timestamp("start_time")
    )
    return filter_without_pushdown(parsed, parsed.start.isNotNull()).select(
        "patient",
        F.year("start").alias("start_year"),
        F.quarter("start").alias("start_quarter"),
    )


def patients_per_quarter(
    encounters: DataFrame, classes: Sequence[str] | None = None
) -> DataFrame:
    """Count distinct patients admitted per calendar quarter, optionally filtered to the given encounter classes."""
    quarters = _admissions(encounters, classes).groupBy("start_year", "start_quarter")
    return quarters.agg(F.count_distinct("patient").alias("patient_count"))


def estimated_patients_per_period(
    encounters: DataFrame, classes: Sequence[str] | None = None
) -> DataFrame:
    """Estimate the distinct patient count per quarter, per year and overall.

    One HyperLogLog sketch is built per quarter and merged for longer periods, so no patient ids are shuffled.
    """
    # Hash the ids first because the sketch ignores empty strings.
    quarters = (
        _admissions(encounters, classes)
        .groupBy("start_year", "start_quarter")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("patient"), SKETCH_BITS).alias("sketch"),
        )
    )
    year = F.format_string("%04d", "start_year")
    periods = F.array(
        F.format_string("%s-Q%d", year, "start_quarter"), year, F.lit("all")
    )
    return (
        quarters.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patient_estimate"),
        )
    )
