"""The hospital database: five external tables over delivered CSV files, and the jobs that query them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from triloom.functions.numbers import parse_decimal
from triloom.plans.hospital.reports import CLAIMS_YEAR, all_reports
from triloom.sources import storage
from triloom.sources.catalog import create_external_tables, run_script
from triloom.sources.landing import (
    extract_data_lines,
    compute_fingerprint,
    get_table_folder,
)
from triloom.sources.outputs import VersionedOutput
from triloom.sources.schemas import HOSPITAL_TABLES

DELIVERY_DATABASE = "hospital_delivery"
# Disable quote handling by setting the quote character to LF, which never occurs within a line.
_PLAIN_CSV_OPTIONS = {"quote": "\n", "lineSep": "\n"}

# Default script when the analyst provides none: billing totals per organization and payer.
BILLING_SCRIPT = """
CREATE OR REPLACE TEMPORARY VIEW organization_billing AS
SELECT organization, payer, count(*) AS encounter_count, count(DISTINCT patient) AS patient_count,
       sum(if(abs(total_claim_cost) < double('Infinity'), total_claim_cost, 0)) AS claim_cost
FROM (SELECT DISTINCT id, organization, payer, patient, total_claim_cost FROM encounters)
GROUP BY organization, payer;

SELECT billing.organization AS organization_id, organizations.name AS organization_name,
       billing.payer AS payer_id, payers.name AS payer_name, encounter_count, patient_count, claim_cost
FROM organization_billing AS billing
LEFT JOIN organizations ON organizations.id = billing.organization
LEFT JOIN payers ON payers.id = billing.payer;
"""


def set_up_database(
    delivery: DataFrame, root: str, database: str = DELIVERY_DATABASE
) -> dict[str, DataFrame]:
    """Land a delivery under ``root``, create five external tables over it, and set the current database.

    Idempotent for the same delivery. A different one is written as a new version and the tables are repointed to it.
    """
    spark = delivery.sparkSession
    marker = f"_DELIVERY-{compute_fingerprint(delivery)}"
    output = VersionedOutput(spark, f"{root}/files")
    if not (output.exists() and storage.exists(spark, f"{output.path()}/{marker}")):
        with output.replacing() as folder:
            _land_clean_copy(spark, delivery, folder)
            storage.make_marker(spark, f"{folder}/{marker}")
    landing_path = output.path()
    tables = {
        name: (get_table_folder(landing_path, name), schema)
        for name, schema in HOSPITAL_TABLES.items()
    }
    return create_external_tables(
        spark, database, f"{root}/database", tables, "csv", _PLAIN_CSV_OPTIONS
    )


def _land_clean_copy(spark: SparkSession, delivery: DataFrame, folder: str) -> None:
    """Write headerless CSV with exactly the fields in each table's schema, so typed tables parse it correctly.

    Invalid doubles are blanked, since Spark's CSV source would accept ``NaN``, ``Infinity`` and ``12d``.
    """

    def build_clean_line(schema: StructType) -> Column:
        raw_values = [F.get("fields", i) for i in range(len(schema))]
        clean_values = (
            (
                F.when(parse_decimal(value).isNotNull(), F.trim(value))
                if isinstance(field.dataType, DoubleType)
                else value
            )
            for value, field in zip(raw_values, schema, strict=True)
        )
        return F.array_join(F.array(*clean_values), ",", "")

    df = extract_data_lines(
        delivery.filter(F.col("folder").isin(list(HOSPITAL_TABLES)))
    )
    line = F.coalesce(
        *[
            F.when(df.folder == name, build_clean_line(schema))
            for name, schema in HOSPITAL_TABLES.items()
        ]
    )
    df.withColumn("fields", F.split("line", ",")).select(
        "folder", line
    ).write.partitionBy("folder").text(folder)
    for name in HOSPITAL_TABLES:
        storage.make_folder(spark, get_table_folder(folder, name))


def publish_reports(
    tables: Mapping[str, DataFrame], output_path: str, year: int = CLAIMS_YEAR
) -> DataFrame:
    """Run the three reports and publish them atomically as a single output."""
    inputs = [
        tables[name]
        for name in ("patient_procedures", "encounters", "payers", "patients")
    ]
    return VersionedOutput(inputs[0].sparkSession, output_path).replace(
        all_reports(*inputs, year=year)
    )


def run_sql(tables: Mapping[str, DataFrame], script: str) -> DataFrame:
    """Run a SQL statement or script on the hospital tables; ``procedures`` is an alias for ``patient_procedures``.

    The temporary views are dropped afterwards so they do not shadow tables in the current database.
    """
    spark = tables["encounters"].sparkSession
    views = {**tables, "procedures": tables["patient_procedures"]}
    for name, table in views.items():
        table.createOrReplaceTempView(name)
    try:
        return run_script(spark, script)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
