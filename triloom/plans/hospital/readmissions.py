"""Thirty-day readmissions and episodes of care.

A patient's *timeline* is their deduplicated encounters with a valid start time, ordered by start time and id.
An encounter is a readmission if it starts 0 to 30 days after the previous one stopped. The placeholder record
for unidentified patients accounts for a large share of all rows, so timelines are sliced to handle the skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.numbers import finite_or_null, percent, sum_or_zero
from triloom.functions.times import SECONDS_PER_DAY, epoch_seconds
from triloom.operators.filters import filter_without_pushdown
from triloom.operators.ordering import SlicedWindow
from triloom.operators.ranking import top_k_with_lookup
from triloom.plans.hospital.common import ids, organization_names, patient_names

READMISSION_WINDOW_SECONDS = 30 * SECONDS_PER_DAY
RANKING_SIZE = 10

TIMELINE_WINDOW = SlicedWindow(keys=["patient_id"], order=["start_sec", "encounter_id"])


def select_stays(encounters: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select encounters with a patient and a valid start time, without deduplicating.

    Returns the encounter and patient ids, ``start_sec``, ``stop_sec`` and ``extra_cols``.
    """
    stays = encounters.filter(F.col("patient").isNotNull()).select(
        F.col("id").alias("encounter_id"),
        *ids("patient"),
        epoch_seconds("start_time").alias("start_sec"),
        epoch_seconds("stop_time").alias("stop_sec"),
        *extra_cols,
    )
    return filter_without_pushdown(stays, stays.start_sec.isNotNull())


def build_timelines(encounters: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Slice the output of `select_stays` for use by `with_gaps` and `label_discharges`."""
    return TIMELINE_WINDOW.slice(
        select_stays(encounters, *extra_cols),
        keys_from=encounters.select(*ids("patient")),
    )


def is_readmission_gap(gap_sec: Column) -> Column:
    """Return whether the gap from one stop to the next start is within the readmission window; false if null."""
    return F.coalesce(gap_sec.between(0, READMISSION_WINDOW_SECONDS), F.lit(False))


def _drop_adjacent_duplicates(stays: DataFrame, adjacent_col: str) -> DataFrame:
    # Duplicates are adjacent in timeline order, so filtering them here avoids the shuffle of a distinct().
    return stays.filter(
        ~stays[adjacent_col]["encounter_id"].eqNullSafe(stays.encounter_id)
    )


def with_gaps(timelines: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate stays and add ``gap_sec``, the time since the previous stay stopped.

    The previous stay's id and ``extra_cols`` are added with a ``previous_`` prefix.
    """
    lag_cols = ["encounter_id", *extra_cols]
    stays = _drop_adjacent_duplicates(
        TIMELINE_WINDOW.with_previous(timelines, "previous", ["stop_sec", *lag_cols]),
        "previous",
    )
    previous_cols = {f"previous_{name}": stays.previous[name] for name in lag_cols}
    gap_sec = stays.start_sec - stays.previous["stop_sec"]
    return stays.withColumns({**previous_cols, "gap_sec": gap_sec}).drop("previous")


def label_discharges(timelines: DataFrame) -> DataFrame:
    """Return deduplicated stays with a valid stop time, flagged ``readmitted`` if a readmission followed."""
    stays = _drop_adjacent_duplicates(
        TIMELINE_WINDOW.with_next(timelines, "next", ["start_sec", "encounter_id"]),
        "next",
    )
    is_readmitted = is_readmission_gap(F.col("next.start_sec") - F.col("stop_sec"))
    return (
        stays.filter(stays.stop_sec.isNotNull())
        .withColumn("readmitted", is_readmitted)
        .drop("next")
    )


def _count_readmissions_per_patient(encounters: DataFrame) -> DataFrame:
    readmission_count = F.count_if(is_readmission_gap(F.col("gap_sec"))).alias(
        "readmissions"
    )
    return (
        with_gaps(build_timelines(encounters))
        .groupBy("patient_id")
        .agg(readmission_count)
    )


def readmitted_patients(encounters: DataFrame) -> DataFrame:
    """Return a single row counting readmitted patients, total readmissions and patients with a timeline."""
    return _count_readmissions_per_patient(encounters).agg(
        F.count_if(F.col("readmissions") > 0).alias("readmitted_patients"),
        sum_or_zero("readmissions").alias("readmissions"),
        F.count("*").alias("patient_count"),
    )


def top_readmitted_patients(
    encounters: DataFrame, patients: DataFrame, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the patients with the most readmissions, including their names."""
    readmission_counts = _count_readmissions_per_patient(encounters).filter(
        F.col("readmissions") > 0
    )
    sort_order = [F.desc("readmissions"), "patient_id"]
    top_patients = top_k_with_lookup(
        readmission_counts, sort_order, size, patient_names(patients), "patient_id"
    )
    return top_patients.select("place", "patient_id", "patient_name", "readmissions")


def rate_by_organization(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """Compute the readmission rate per discharging organization and class, counting readmissions to any organization."""
    return (
        label_discharges(
            build_timelines(encounters, *ids("organization"), "encounterclass")
        )
        .groupBy("organization_id", "encounterclass")
        .agg(
            F.count("*").alias("discharges"),
            F.count_if("readmitted").alias("readmitted"),
        )
        .join(organization_names(organizations), "organization_id", "left")
        .select(
            "organization_id",
            "encounterclass",
            "organization_name",
            "discharges",
            "readmitted",
        )
        .withColumn("rate_pct", percent(F.col("readmitted"), F.col("discharges")))
    )


def care_episodes(encounters: DataFrame) -> DataFrame:
    """Return one row per episode of care: an initial encounter and the consecutive readmissions that follow it."""
    stays = with_gaps(
        build_timelines(encounters, finite_or_null("total_claim_cost").alias("claim"))
    )
    flagged = stays.withColumn(
        "opens", (~is_readmission_gap(stays.gap_sec)).cast("int")
    )
    return (
        TIMELINE_WINDOW.with_sums(flagged, {"episode_no": "opens"})
        .groupBy("patient_id", "episode_no")
        .agg(
            F.max(F.when(F.col("opens") == 1, F.col("encounter_id"))).alias(
                "first_encounter_id"
            ),
            F.count("*").alias("encounter_count"),
            (F.max("start_sec") - F.min("start_sec")).alias("span_sec"),
            sum_or_zero("claim").alias("claim_cost"),
        )
    )
