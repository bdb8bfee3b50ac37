"""Profile, validate and upsert a delivery: CSV files of the hospital tables, loaded as one row per line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triloom.functions.csv_fields import (
    fields_by_position,
    count_unquoted_fields,
    split_quoted_fields,
    unquote,
)
from triloom.functions.numbers import finite_or_null, parse_decimal
from triloom.functions.text import (
    BYTE_ORDER_MARK,
    strip_byte_order_mark,
    strip_carriage_return,
)
from triloom.operators.filters import filter_without_pushdown
from triloom.operators.joins import fits_broadcast, lookup_join
from triloom.operators.merge import latest_per_key, upsert, with_merge_status
from triloom.operators.ordering import number_rows
from triloom.operators.ranking import top_k_per_group
from triloom.plans.hospital.activity import class_summary
from triloom.sources.delimited import read_by_name, text_column
from triloom.sources.landing import extract_data_lines
from triloom.sources.outputs import VersionedOutput
from triloom.sources.records import read_records
from triloom.sources.schemas import ENCOUNTERS, HOSPITAL_TABLES, PATIENTS
from triloom.sources.storage import checkpoint

# Map CSV header names to schema fields for the columns that are read by name.
PATIENT_HEADERS = {
    "Id": PATIENTS["id"],
    "FIRST": PATIENTS["first_name"],
    "MIDDLE": text_column("middle_name"),
    "LAST": PATIENTS["last_name"],
    "ADDRESS": PATIENTS["address"],
    "FIPS": text_column("fips"),
    "ZIP": PATIENTS["zip"],
    "LAT": PATIENTS["lat"],
    "LON": PATIENTS["lon"],
}
CLASS_HEADERS = {
    "ENCOUNTERCLASS": ENCOUNTERS["encounterclass"],
    "TOTAL_CLAIM_COST": ENCOUNTERS["total_claim_cost"],
}
ENCOUNTER_AMOUNTS = ("base_encounter_cost", "total_claim_cost", "payer_coverage")


def read_patient_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Read names and addresses from patient files in any of the supported layouts."""
    return read_by_name(spark, folder, PATIENT_HEADERS).drop("has_all_columns")


def summarize_encounter_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rank encounter classes by line count, using only files that have both the class and claim cost columns."""
    return _rank_classes(
        read_by_name(spark, folder, CLASS_HEADERS).filter("has_all_columns")
    )


def summarize_encounter_export(spark: SparkSession, path: str) -> DataFrame:
    """Rank encounter classes by record count in any CSV file or folder. Requires the class and claim cost columns."""
    return _rank_classes(read_records(spark, path, CLASS_HEADERS))


def _rank_classes(encounters: DataFrame) -> DataFrame:
    """Rank classes by count, in one partition only if small: a misaligned column can yield one class per line."""
    summary = checkpoint(class_summary(encounters))
    order_by = [F.desc("encounter_count"), "encounterclass"]
    if fits_broadcast(summary):
        return summary.coalesce(1).withColumn(
            "place", F.row_number().over(Window.orderBy(*order_by))
        )
    return number_rows(summary, order_by).select(
        *summary.columns, F.col("place").cast("int")
    )


def audit_files(delivery: DataFrame) -> DataFrame:
    """Report each file's BOM flag, header field count, and counts of empty, header, short, long and good lines."""
    lines = delivery.filter(F.col("folder").isin(list(HOSPITAL_TABLES))).select(
        F.struct("folder", "file_name").alias("file"),
        "line_no",
        strip_carriage_return(F.col("line")).alias("line"),
    )
    first_lines = lines.filter(lines.line_no == 1)
    headers = checkpoint(
        first_lines.select("file", strip_byte_order_mark(lines.line).alias("header"))
    )

    line, field_count = F.col("line"), F.col("fields")
    schema_widths = F.map_from_arrays(
        F.lit(list(HOSPITAL_TABLES)), F.lit(list(map(len, HOSPITAL_TABLES.values())))
    )
    expected_count = schema_widths[F.col("file.folder")]
    line_kind = (
        F.when(F.col("line_no") == 1, "first")
        .when(line == "", "empty")
        .when(line == F.col("header"), "header")
        .when(field_count < expected_count, "short")
        .when(field_count > expected_count, "long")
        .otherwise("good")
    )
    with_field_counts = lookup_join(lines, headers, "file").withColumn(
        "fields", count_unquoted_fields(line)
    )
    is_first_line = F.col("kind") == "first"
    by_file = with_field_counts.withColumn("kind", line_kind).groupBy(
        "file.folder", "file.file_name"
    )
    return by_file.agg(
        F.max(F.when(is_first_line, line.startswith(BYTE_ORDER_MARK))).alias("has_bom"),
        F.max(F.when(is_first_line, field_count)).alias("header_fields"),
        *[
            F.count_if(F.col("kind") == kind).alias(f"{kind}_lines")
            for kind in ("empty", "header", "short", "long", "good")
        ],
    )


def infer_column_types(delivery: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column in a file's header, using all values rather than a sample."""
    column_key = ["folder", "file_name", "column_position"]

    def explode_fields(lines: DataFrame) -> DataFrame:
        fields = lines.withColumn("line", strip_carriage_return(lines.line)).select(
            "folder", "file_name", F.posexplode(split_quoted_fields(F.col("line")))
        )
        position = (fields.pos + 1).alias("column_position")
        return fields.select(
            "folder", "file_name", position, unquote(fields.col).alias("value")
        )

    value = F.col("value")
    type_counts = (
        explode_fields(delivery.filter(delivery.line_no > 1))
        .groupBy(*column_key)
        .agg(
            F.count_if(value != "").alias("value_count"),
            F.count(parse_decimal(value)).alias("number_count"),
            F.count_if(value.rlike(r"\A *+[+-]?[0-9]{1,18} *+\z")).alias(
                "integer_count"
            ),
            F.count_if(value.isin("True", "False")).alias("boolean_count"),
        )
    )
    inferred_type = (
        F.when(F.col("value_count") == 0, "empty")
        .when(F.col("integer_count") == F.col("value_count"), "bigint")
        .when(F.col("number_count") == F.col("value_count"), "double")
        .when(F.col("boolean_count") == F.col("value_count"), "boolean")
        .otherwise("string")
    )
    column_names = explode_fields(
        delivery.filter(delivery.line_no == 1)
    ).withColumnRenamed("value", "column_name")
    return (
        column_names.join(type_counts, column_key, "left")
        .fillna(0)
        .select(
            *column_key,
            "column_name",
            "value_count",
            "number_count",
            inferred_type.alias("inferred_type"),
        )
    )


def _encounter_id() -> Column:
    return F.substring_index("line", ",", 1).alias("id")


def validate_encounter_lines(delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split encounter lines into accepted (exactly 14 fields and an id) and rejected. Supports streaming input."""
    lines = extract_data_lines(delivery.filter(F.col("folder") == "encounters")).drop(
        "folder"
    )
    is_valid = (
        count_unquoted_fields(lines.line) == len(ENCOUNTERS)
    ) & ~_encounter_id().isin("", "Id")
    return filter_without_pushdown(lines, is_valid), filter_without_pushdown(
        lines, ~is_valid
    )


def parse_encounter_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse accepted lines into typed encounter columns, followed by ``passthrough_cols``."""
    split_lines = lines.withColumn("fields", F.split("line", ","))
    return split_lines.select(
        *fields_by_position(split_lines.fields, ENCOUNTERS), *passthrough_cols
    )


def apply_encounter_delivery(
    stored: DataFrame,
    delivery: DataFrame,
    target: VersionedOutput,
    quarantine: VersionedOutput,
) -> DataFrame:
    """Upsert the latest accepted line per id into the target, which is initialized from the ``stored`` encounters.

    Each step is atomic and idempotent, so a restart produces the same table. Returns the merged
    table with an ``origin`` column holding each row's merge status.
    """
    if not target.exists():
        deduplicated = top_k_per_group(stored, ["id"], ["id"], 1).drop("place")
        target.replace(
            deduplicated.withColumns(
                {name: finite_or_null(name) for name in ENCOUNTER_AMOUNTS}
            )
        )
    accepted, rejected = validate_encounter_lines(delivery)
    quarantine.replace(rejected)
    latest = checkpoint(
        latest_per_key(
            accepted.select(_encounter_id(), "line_id", "line"), "id", "line_id"
        )
    )
    merged = target.replace(
        upsert(target.read(ENCOUNTERS), parse_encounter_lines(latest), "id")
    )
    return with_merge_status(merged, stored, latest.select("id"), "id")
