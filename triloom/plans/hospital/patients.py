"""Patient-level analytics: care summaries, payer switches and nearest organizations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triloom.functions.numbers import finite_or_null
from triloom.functions.times import parse_timestamp
from triloom.functions.vectors import great_circle_km, is_valid_coordinate, unit_vector
from triloom.operators.hot_keys import find_hot_keys, key_hash
from triloom.operators.neighbours import Rule, search_few_points
from triloom.plans.hospital.common import each_once, ids, patient_names
from triloom.plans.hospital.readmissions import build_timelines, with_gaps

NEARBY_ORGANIZATIONS = 3


def care_summary(
    patients: DataFrame, encounters: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Return one summary row per patient, including patients with no encounters or procedures.

    Both fact tables are aggregated before the join.
    """
    encounter_date = parse_timestamp("start_time").cast("date").alias("seen")
    encounter_stats = (
        each_once(
            encounters,
            *ids("patient"),
            "payer",
            "total_claim_cost",
            "payer_coverage",
            encounter_date,
        )
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("encounter_count"),
            F.count_distinct("payer").alias("payer_count"),
            F.sum(finite_or_null("total_claim_cost")).alias("claim_cost"),
            F.sum(finite_or_null("payer_coverage")).alias("covered_cost"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
    procedure_stats = procedures.groupBy(*ids("patient")).agg(
        F.count("*").alias("procedure_count"),
        F.sum(finite_or_null("base_cost")).alias("procedure_cost"),
    )
    metric_cols = [
        "encounter_count",
        "payer_count",
        "claim_cost",
        "covered_cost",
        *procedure_stats.columns[1:],
    ]
    return (
        patient_names(patients)
        .join(encounter_stats, "patient_id", "left")
        .join(procedure_stats, "patient_id", "left")
        .fillna(0, metric_cols)
        .select("patient_id", "patient_name", *metric_cols, "first_seen", "last_seen")
    )


def payer_switches(encounters: DataFrame) -> DataFrame:
    """Count payer changes between a patient's consecutive encounters, per (from, to) payer pair."""
    lagged = with_gaps(build_timelines(encounters, "payer"), "payer")
    switches = lagged.filter(lagged.previous_payer != lagged.payer).groupBy(
        lagged.previous_payer.alias("from_payer_id"), lagged.payer.alias("to_payer_id")
    )
    return switches.agg(
        F.count("*").alias("switches"),
        F.count_distinct("patient_id").alias("patient_count"),
    )


def _to_unit_vectors(locations: DataFrame, id_alias: str) -> DataFrame:
    valid = locations.filter(is_valid_coordinate(locations.lat, locations.lon))
    return valid.select(
        F.col("id").alias(id_alias),
        unit_vector(locations.lat, locations.lon).alias("features"),
    )


def nearest_organizations(
    patients: DataFrame,
    organizations: DataFrame,
    encounters: DataFrame,
    k: int = NEARBY_ORGANIZATIONS,
) -> DataFrame:
    """Return each patient's ``k`` nearest organizations by great-circle distance, with their encounter count at each."""
    queries = _to_unit_vectors(patients, "query_id").withColumn("k", F.lit(k))
    nearest = search_few_points(
        queries, _to_unit_vectors(organizations, "point_id"), Rule(ties="rows")
    ).select(
        F.col("query_id").alias("patient_id"),
        "place",
        F.col("point_id").alias("organization_id"),
        great_circle_km("distance").alias("distance_km"),
    )
    return _with_encounter_counts(nearest, encounters)


def _with_encounter_counts(pairs: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add the ``encounter_count`` for each row's ``patient_id`` and ``organization_id``.

    Deduplication, counting and the join share a single shuffle and sort on that key. Hot keys with too many
    rows for one task are counted across all tasks instead.
    """
    foreign_keys = ["patient", "organization"]
    join_keys = ["patient_id", "organization_id"]
    encounter_count = F.coalesce("visits", F.lit(0))
    result = pairs
    if hot_keys := find_hot_keys(encounters.dropna(subset=foreign_keys), foreign_keys):
        is_hot_key = key_hash(foreign_keys).isin(list(hot_keys))
        hot_key_counts = (
            each_once(encounters.filter(is_hot_key), *ids(*foreign_keys))
            .groupBy(*join_keys)
            .count()
        )
        # One row per hot key, so MOST_HOT_KEYS bounds the broadcast size.
        result = result.join(F.broadcast(hot_key_counts), join_keys, "left")
        encounters = encounters.filter(~is_hot_key)
        encounter_count = F.coalesce("count", encounter_count)

    # A window preserves the sort order for the join, whereas groupBy's hash aggregation would discard it.
    pair_window = Window.partitionBy(*join_keys)
    numbered = each_once(encounters, *ids(*foreign_keys), grouped=True).select(
        *join_keys,
        F.count("*").over(pair_window).alias("visits"),
        F.row_number().over(pair_window.orderBy("encounter_id")).alias("visit"),
    )
    result = result.join(
        numbered.filter(F.col("visit") == F.col("visits")), join_keys, "left"
    )
    return result.select(*pairs.columns, encounter_count.alias("encounter_count"))
