"""Data quality checks for the hospital tables: row validation, referential integrity and consistency."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.functions.numbers import finite_or_null, sum_or_zero
from triloom.functions.times import epoch_seconds, parse_timestamp
from triloom.operators.joins import lookup_join, salted_join
from triloom.plans.hospital.common import each_once, ids
from triloom.plans.hospital.readmissions import (
    TIMELINE_WINDOW,
    build_timelines,
    with_gaps,
)
from triloom.sources.outputs import VersionedOutput

# Table name -> {foreign key column: table whose id it references}.
FOREIGN_KEYS = {
    "encounters": {
        "patient": "patients",
        "organization": "organizations",
        "payer": "payers",
    },
    "patient_procedures": {"patient": "patients", "encounter": "encounters"},
}


def check_encounters(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Deduplicate encounters by id, parse their timestamps and validate them.

    ``copies`` is the number of input rows with that id, and ``status`` is the first failed check or ``ok``.
    """
    deduplicated = (
        encounters.groupBy("id")
        .agg(
            F.any_value(F.struct(*encounters.drop("id").columns)).alias("row"),
            F.count("*").alias("copies"),
        )
        .select("id", "row.*", "copies")
    )
    known_patients = patients.select(
        F.col("id").alias("patient"), F.lit(True).alias("is_known")
    )
    parsed = lookup_join(
        deduplicated, known_patients, "patient", keys_from=encounters
    ).withColumns(
        {
            "started_at": F.timestamp_seconds(epoch_seconds("start_time")),
            "stopped_at": F.timestamp_seconds(epoch_seconds("stop_time")),
        }
    )
    claim_cost = finite_or_null("total_claim_cost")
    status = (
        F.when(parsed.started_at.isNull(), "bad_start")
        .when((parsed.stop_time != "") & parsed.stopped_at.isNull(), "bad_stop")
        .when(parsed.stopped_at < parsed.started_at, "backward")
        .when(parsed.is_known.isNull(), "unknown_patient")
        .when(claim_cost.isNull() | (claim_cost < 0), "bad_cost")
        .when(~parsed.payer_coverage.between(0, claim_cost), "bad_coverage")
        .otherwise("ok")
    )
    return parsed.select(
        *encounters.columns,
        "started_at",
        "stopped_at",
        "copies",
        status.alias("status"),
    )


def validate_encounters(
    encounters: DataFrame, patients: DataFrame, output: VersionedOutput
) -> DataFrame:
    """Replace the output's tables ``outcome=valid`` and ``outcome=quarantine``, and list what went where.

    Both are written in one pass and appear together. Rows keep their raw fields beside the typed times.
    """
    outcome = F.when(F.col("status") == "ok", "valid").otherwise("quarantine")
    written = output.replace(
        check_encounters(encounters, patients).withColumn("outcome", outcome),
        ["outcome"],
    )
    return written.select(
        F.col("id").alias("encounter_id"),
        "status",
        "started_at",
        "stopped_at",
        "copies",
    )


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null, matched and orphaned rows for each foreign key in `FOREIGN_KEYS`.

    Foreign key values and referenced ids are unioned and aggregated instead of joined, so hot keys are
    pre-aggregated before the shuffle and duplicate referenced ids cannot inflate the counts.
    """

    def unpivot_keys(
        table: str, key_columns: list[tuple[str, str]], ref_count: int
    ) -> DataFrame:
        pairs = [
            F.struct(F.lit(fk_name).alias("link"), F.col(column).alias("value"))
            for fk_name, column in key_columns
        ]
        return tables[table].select(
            F.inline(F.array(*pairs)), F.lit(ref_count).alias("uses")
        )

    child_keys, parent_keys = {}, {}
    for table, foreign_keys in FOREIGN_KEYS.items():
        for column, parent_table in foreign_keys.items():
            child_keys.setdefault(table, []).append((f"{table}.{column}", column))
            parent_keys.setdefault(parent_table, []).append((f"{table}.{column}", "id"))
    key_dfs = [
        unpivot_keys(table, key_columns, 1) for table, key_columns in child_keys.items()
    ]
    key_dfs += [
        unpivot_keys(table, key_columns, 0)
        for table, key_columns in parent_keys.items()
    ]
    # A null placeholder row with zero references keeps each foreign key in the result when its tables are empty.
    fk_names = F.lit(
        [fk_name for key_columns in child_keys.values() for fk_name, _ in key_columns]
    )
    key_dfs.append(
        key_dfs[0]
        .sparkSession.range(0, 1, 1, 1)
        .select(F.explode(fk_names), F.lit(None), F.lit(0))
    )

    key_counts = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("link", "value")
        .agg(F.sum("uses").alias("rows"), (F.min("uses") == 0).alias("in_target"))
    )
    has_value = key_counts.value.isNotNull()
    return key_counts.groupBy("link").agg(
        F.sum("rows").alias("total_rows"),
        sum_or_zero(F.when(~has_value, key_counts.rows)).alias("null_rows"),
        sum_or_zero(F.when(has_value & key_counts.in_target, key_counts.rows)).alias(
            "matched_rows"
        ),
        sum_or_zero(F.when(has_value & ~key_counts.in_target, key_counts.rows)).alias(
            "orphan_rows"
        ),
        F.count_if(has_value & ~key_counts.in_target).alias("orphan_values"),
    )


def overlapping_stays(encounters: DataFrame) -> DataFrame:
    """Find encounters that overlap an earlier one for the same patient, indicating double billing or bad timestamps.

    ``previous_encounter_id`` is the earlier encounter with the latest stop time, and ``overlap_sec`` is the length
    of the overlap. An encounter without a valid stop time overlaps until that earlier encounter stops, and is
    never reported as a previous encounter itself.
    """
    deduplicated = with_gaps(build_timelines(encounters, "organization"))
    stays = TIMELINE_WINDOW.with_greatest_earlier(
        deduplicated, "longest", ["stop_sec", "encounter_id", "organization"]
    )
    start = F.col("start_sec")
    max_previous_stop = F.col("longest.stop_sec")
    return stays.filter(start < max_previous_stop).select(
        "encounter_id",
        "patient_id",
        F.col("longest.encounter_id").alias("previous_encounter_id"),
        (F.greatest(F.least("stop_sec", max_previous_stop), start) - start).alias(
            "overlap_sec"
        ),
        (F.col("organization") == F.col("longest.organization")).alias(
            "same_organization"
        ),
    )


def audit_procedures(procedures: DataFrame, encounters: DataFrame) -> DataFrame:
    """Count procedures whose patient or start time is inconsistent with their encounter, per organization."""
    procedure_starts = procedures.select(
        *ids("encounter", "patient"), parse_timestamp("start_time").alias("performed")
    )
    timestamp_cols = [
        parse_timestamp(name).alias(name) for name in ("start_time", "stop_time")
    ]
    encounter_details = each_once(
        encounters, *ids("organization"), "patient", *timestamp_cols
    )
    joined = salted_join(procedure_starts, encounter_details, "encounter_id", "inner")
    return joined.groupBy("organization_id").agg(
        F.count("*").alias("procedure_count"),
        F.count_if(joined.patient_id != joined.patient).alias("other_patient"),
        F.count_if(joined.performed < joined.start_time).alias("before_encounter"),
        F.count_if(joined.performed > joined.stop_time).alias("after_encounter"),
    )
