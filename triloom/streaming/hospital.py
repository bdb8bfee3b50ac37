"""Streaming jobs over hospital encounters and procedures, whose input may include duplicates and late data."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from triloom.functions.numbers import finite_or_null, sum_or_zero
from triloom.functions.times import normalize_timestamp, parse_timestamp
from triloom.operators.joins import lookup_join
from triloom.operators.merge import latest_per_key
from triloom.operators.ranking import top_k_per_group
from triloom.plans.hospital.activity import class_summary
from triloom.plans.hospital.common import ids, payer_names
from triloom.plans.hospital.deliveries import (
    parse_encounter_lines,
    validate_encounter_lines,
)
from triloom.plans.hospital.readmissions import (
    TIMELINE_WINDOW,
    is_readmission_gap,
    select_stays,
    with_gaps,
)
from triloom.sources.ledger import AppendOnlyTable
from triloom.sources.storage import checkpoint, exists, make_folder
from triloom.streaming.combine import pre_aggregate
from triloom.streaming.runner import (
    StreamJob,
    make_idempotent_batch_appender,
    make_idempotent_batch_writer,
)

_STAY_COLUMNS = ["encounter_id", "patient_id", "start_sec", "stop_sec"]
_ALERT_COLUMNS = ["encounter_id", "patient_id", "previous_encounter_id", "gap_sec"]
_LINK_SCHEMA = """
    encounter_id string, patient_id string, start_sec bigint, stop_sec bigint,
    previous_encounter_id string, gap_sec bigint, is_new boolean, revision bigint
"""
# Adding this to the epoch seconds of any four-digit year gives a positive 13-digit number.
_SORT_KEY_OFFSET = 2 * 10**12
_COST_SCHEMA = "payer_id string, payer_name string, procedure_count bigint, total_cost double, max_cost double"
_COST_AGGREGATIONS = {"procedure_count": "sum", "total_cost": "sum", "max_cost": "max"}
_ARRIVAL_SCHEMA = """
    encounter_id string, has_encounter boolean, payer_id string,
    procedure_count bigint, total_cost double, max_cost double, batch bigint
"""


def ingest_encounters(export_lines: DataFrame, job: StreamJob) -> DataFrame:
    """Append incoming lines to the ``encounters`` or ``quarantine`` table and return a per-file summary.

    Spark's file sink commits each micro-batch's files in a manifest, so readers see every line exactly once.
    """
    accepted, rejected = validate_encounter_lines(export_lines)
    tables = {
        "encounters": parse_encounter_lines(accepted, "file_name"),
        "quarantine": rejected,
    }
    paths = {name: f"{job.work_dir}/{name}" for name in tables}
    job.run(
        **{
            name: tables[name].writeStream.format("parquet").option("path", paths[name])
            for name in tables
        }
    )

    accepted, rejected = (
        job.spark.read.schema(tables[name].schema).parquet(paths[name])
        for name in tables
    )
    lines = accepted.select(
        "file_name", F.lit(True).alias("accepted"), "total_claim_cost"
    ).union(rejected.select("file_name", F.lit(False), F.lit(None)))
    return lines.groupBy("file_name").agg(
        F.count_if("accepted").alias("accepted_lines"),
        F.count_if(~F.col("accepted")).alias("quarantined_lines"),
        sum_or_zero("total_claim_cost").alias("claim_cost"),
    )


def summarize_encounter_classes(encounters: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain the row count and average claim cost per encounter class."""
    return job.keep_current("summary", class_summary(encounters))


def _deduplicate_encounters(encounters: DataFrame, *columns) -> DataFrame:
    projected = encounters.select(F.col("id").alias("encounter_id"), *columns)
    return pre_aggregate(projected, projected.columns).dropDuplicates(["encounter_id"])


def aggregate_monthly_claims(
    encounters: DataFrame, payers: DataFrame, job: StreamJob
) -> DataFrame:
    """Maintain claim totals per month and payer. Late rows update their month; duplicates are ignored."""
    claims = _deduplicate_encounters(
        encounters.filter(parse_timestamp("start_time").isNotNull()),
        F.substring(normalize_timestamp("start_time"), 1, len("yyyy-MM")).alias(
            "start_month"
        ),
        *ids("payer"),
        finite_or_null("total_claim_cost").alias("claim"),
        finite_or_null("payer_coverage").alias("covered"),
    )
    totals = claims.groupBy("start_month", "payer_id").agg(
        F.count("*").alias("encounter_count"),
        sum_or_zero("claim").alias("claim_cost"),
        sum_or_zero("covered").alias("covered_cost"),
    )

    def add_payer_names(df: DataFrame) -> DataFrame:
        joined = df.join(payer_names(payers), "payer_id", "left")
        return joined.select(
            "start_month", "payer_id", "payer_name", *totals.columns[2:]
        )

    return job.keep_current("totals", totals, add_payer_names)


def aggregate_procedure_costs(
    procedures: DataFrame, encounters: DataFrame, payers: DataFrame, job: StreamJob
) -> DataFrame:
    """Maintain procedure costs per payer, regardless of whether a procedure or its encounter arrives first.

    Each match is emitted once, and every micro-batch adds its matches to the stored totals. A stream-stream join
    suits the small batches of a long-running job, but it needs several state reads and writes per row and restores
    all its state on every start. Jobs without an ``interval`` therefore join incrementally through the ``arrivals``
    table. A work directory keeps the join strategy chosen on its first run.
    """
    cost = finite_or_null("base_cost")
    line_items = procedures.filter(F.col("encounter").isNotNull()).select(
        *ids("encounter"),
        F.lit(1).cast("long").alias("procedure_count"),
        cost.alias("total_cost"),
        cost.alias("max_cost"),
    )
    costs = pre_aggregate(line_items, ["encounter_id"], _COST_AGGREGATIONS)
    encounter_payers = _deduplicate_encounters(encounters, *ids("payer"))
    output = job.output("totals")
    schema = StructType.fromDDL(_COST_SCHEMA)

    def add_to_totals(batch_df: DataFrame, output_dir: str) -> None:
        (
            batch_df.union(output.read_or_empty(schema).drop("payer_name"))
            .groupBy("payer_id")
            .agg(*_build_cost_agg_exprs())
            .join(payer_names(payers), "payer_id", "left")
            .select(*schema.names)
            .write.parquet(output_dir)
        )

    on_matches = make_idempotent_batch_writer(output, add_to_totals)
    arrivals = AppendOnlyTable(
        job.spark, f"{job.work_dir}/arrivals", StructType.fromDDL(_ARRIVAL_SCHEMA)
    )
    if not (job.interval or job.has_progress()):
        make_folder(job.spark, arrivals.root)
    if exists(job.spark, arrivals.root):
        job.run(
            totals=_build_incremental_join_writer(
                arrivals, costs, encounter_payers, on_matches
            )
        )
    else:
        matches = costs.join(encounter_payers, "encounter_id").select(
            "payer_id", *_COST_AGGREGATIONS
        )
        job.run(totals=matches.writeStream.foreachBatch(on_matches))
    return output.read_or_empty(schema)


def _build_cost_agg_exprs() -> list[Column]:
    return [
        F.call_function(agg_func, F.col(name)).alias(name)
        for name, agg_func in _COST_AGGREGATIONS.items()
    ]


def _build_incremental_join_writer(
    arrivals: AppendOnlyTable,
    costs: DataFrame,
    encounter_payers: DataFrame,
    on_matches: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that appends one row per micro-batch and encounter ID to ``arrivals`` and emits new matches."""

    def aggregate_by_encounter(batch_df: DataFrame, batch_id: int) -> DataFrame:
        aggregated = batch_df.groupBy("encounter_id").agg(
            F.bool_or(F.col("procedure_count").isNull()).alias("has_encounter"),
            F.max("payer_id").alias("payer_id"),
            *_build_cost_agg_exprs(),
        )
        return aggregated.withColumn("batch", F.lit(batch_id).cast("long"))

    append_batch = make_idempotent_batch_appender(
        arrivals, aggregate_by_encounter, has_state=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, batch_id)
        on_matches(_get_completed_matches(arrivals.read(), batch_id), batch_id)

    # Encounters are already partitioned by ID. Co-partitioning the costs avoids another shuffle to group the union.
    combined = costs.repartition("encounter_id").unionByName(
        encounter_payers, allowMissingColumns=True
    )
    return combined.writeStream.foreachBatch(process_batch)


def _get_completed_matches(arrivals: DataFrame, batch_id: int) -> DataFrame:
    """Return the payer and costs of each match whose later side arrived in micro-batch ``batch_id``."""
    encounters = arrivals.filter("has_encounter")
    procedures_only = arrivals.filter("NOT has_encounter")
    is_current_batch = F.col("batch") == batch_id
    is_prior_batch = F.col("batch") < batch_id
    payer_cols = ["encounter_id", "payer_id"]
    cost_cols = ["encounter_id", *_COST_AGGREGATIONS]
    matches = [
        encounters.filter(is_current_batch & F.col("procedure_count").isNotNull())
    ]
    if batch_id:
        late_procedures = encounters.filter(is_prior_batch).select(
            *payer_cols
        ), procedures_only.filter(is_current_batch).select(*cost_cols)
        late_encounters = procedures_only.filter(is_prior_batch).select(
            *cost_cols
        ), encounters.filter(is_current_batch).select(*payer_cols)
        matches += [
            lookup_join(existing, new, "encounter_id", "inner")
            for existing, new in (late_procedures, late_encounters)
        ]
    return reduce(
        DataFrame.union, (df.select("payer_id", *_COST_AGGREGATIONS) for df in matches)
    )


def track_readmissions(encounters: DataFrame, job: StreamJob) -> DataFrame:
    """Incrementally track and return 30-day readmissions.

    Each micro-batch appends a link from every new encounter to its predecessor, plus a revised link for every
    existing encounter whose predecessor is now a late arrival. A patient's full history may be too large for a
    single state value, so it is stored in the links table, sorted by patient and time. A batch reads only the
    files adjacent to its own encounters in that order, even when a patient spans many files.
    """
    links = get_readmission_links_table(job)

    def build_links(batch_df: DataFrame, batch_id: int) -> DataFrame:
        timeline = select_stays(batch_df).withColumn("is_new", F.lit(True))
        if batch_id:
            timeline = checkpoint(timeline)
            timeline = checkpoint(
                _with_affected_history(
                    timeline, links.read_around(timeline).select(*_STAY_COLUMNS)
                )
            )
        linked = with_gaps(TIMELINE_WINDOW.slice(timeline), "is_new").filter(
            F.col("is_new") | F.col("previous_is_new")
        )
        return linked.withColumn("revision", F.lit(batch_id).cast("long")).select(
            *links.schema.names
        )

    projected = encounters.select("id", "patient", "start_time", "stop_time")
    job.run(
        links=projected.writeStream.foreachBatch(
            make_idempotent_batch_appender(links, build_links)
        )
    )
    return get_current_readmissions(job)


def get_readmission_links_table(job: StreamJob) -> AppendOnlyTable:
    """Return the `track_readmissions` links table, whose fixed-width string key sorts by patient and start time."""
    sort_key = F.concat(
        F.md5("patient_id"), (F.col("start_sec") + _SORT_KEY_OFFSET).cast("string")
    )
    return AppendOnlyTable(
        job.spark, f"{job.work_dir}/links", StructType.fromDDL(_LINK_SCHEMA), sort_key
    )


def _with_affected_history(
    new_stays: DataFrame, existing_stays: DataFrame
) -> DataFrame:
    """Add each patient's existing stays from their earliest new stay onward, plus the last stay before it."""
    earliest_starts = checkpoint(
        new_stays.groupBy("patient_id").agg(F.min("start_sec").alias("since"))
    )
    patient_stays = lookup_join(existing_stays, earliest_starts, "patient_id", "inner")
    is_affected = F.col("start_sec") >= F.col("since")
    latest_first = [F.desc("start_sec"), F.desc("encounter_id")]
    predecessors = top_k_per_group(
        patient_stays.filter(~is_affected), ["patient_id"], latest_first, 1
    )
    history = (
        patient_stays.filter(is_affected)
        .select(*_STAY_COLUMNS)
        .union(predecessors.select(*_STAY_COLUMNS))
    )
    merged = new_stays.unionByName(history.withColumn("is_new", F.lit(False)))
    return merged.groupBy(*_STAY_COLUMNS).agg(F.bool_and("is_new").alias("is_new"))


def get_current_readmissions(job: StreamJob) -> DataFrame:
    """Return readmissions as of the latest `track_readmissions` micro-batch. Safe to call while it is running."""
    links = get_readmission_links_table(job).read()
    revised = latest_per_key(
        links.filter(~links.is_new).select(*_ALERT_COLUMNS, "revision"),
        "encounter_id",
        "revision",
    )
    unrevised = (
        links.filter(links.is_new)
        .select(*_ALERT_COLUMNS)
        .join(revised, "encounter_id", "left_anti")
    )
    return unrevised.union(revised).filter(is_readmission_gap(F.col("gap_sec")))
