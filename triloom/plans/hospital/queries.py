"""Entry points for the hospital jobs, which read the Parquet tables in ``data_dir``.

Jobs that write output take a ``work_dir``. Rerunning a job with the same directory resumes it or overwrites
its outputs. If ``work_dir`` is omitted, the job uses a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from triloom.operators.profile import profile_columns
from triloom.plans.hospital import (
    activity,
    bundles,
    claims,
    database,
    deliveries,
    models,
    patients,
    populations,
    procedures,
    quality,
    readmissions,
    refresh,
    reports,
)
from triloom.sources.delimited import read_by_position
from triloom.sources.landing import land_delivery, get_table_folder
from triloom.sources.outputs import VersionedOutput
from triloom.sources.schemas import HOSPITAL_TABLES, PATIENT_PROCEDURES
from triloom.sources.storage import generate_temp_path
from triloom.sources.tables import read_table, read_tables


def _read_hospital_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in HOSPITAL_TABLES}


def _land_table_folder(
    spark: SparkSession, data_dir: str, table: str, work_dir: str | None
) -> str:
    with VersionedOutput(
        spark, work_dir or generate_temp_path(spark, "delivery")
    ).replacing() as root:
        land_delivery(read_table(spark, data_dir, "export_lines"), root, [table])
    return get_table_folder(root, table)


def hospital_database_setup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register the delivered CSV files as a database of five tables, and profile every column."""
    work_dir = work_dir or generate_temp_path(spark, "database")
    return profile_columns(
        database.set_up_database(read_table(spark, data_dir, "export_lines"), work_dir)
    )


def hospital_db_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Idempotently apply a delivery to all five hospital_db tables, and profile the refreshed tables."""
    work_dir = work_dir or generate_temp_path(spark, "hospital-db")
    delivery = read_table(spark, data_dir, "export_lines")
    tables = refresh.refresh_database(
        _read_hospital_tables(spark, data_dir), delivery, work_dir
    )
    return profile_columns(tables).drop("column_position", "data_type")


def hospital_report_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the delivered files and publish the three standard reports. Safe to restart after an interruption."""
    work_dir = work_dir or generate_temp_path(spark, "reports")
    tables = database.set_up_database(
        read_table(spark, data_dir, "export_lines"), work_dir
    )
    return database.publish_reports(tables, f"{work_dir}/reports")


def hospital_sql_entry(
    spark: SparkSession, data_dir: str, script: str = database.BILLING_SCRIPT
) -> DataFrame:
    """Run a SQL script against the five hospital tables; by default, billing per organization and payer."""
    return database.run_sql(_read_hospital_tables(spark, data_dir), script)


def delimited_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the delivered procedure files by column position, tolerating missing, extra and mistyped fields."""
    folder = _land_table_folder(spark, data_dir, "patient_procedures", work_dir)
    return read_by_position(spark, folder, PATIENT_PROCEDURES)


def headered_csv_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read names and addresses by header name from delivered patient files with differing column layouts."""
    return deliveries.read_patient_contacts(
        spark, _land_table_folder(spark, data_dir, "patients", work_dir)
    )


def encounter_class_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the encounter count and average claim cost per class from the delivered encounter files."""
    folder = _land_table_folder(spark, data_dir, "encounters", work_dir)
    return deliveries.summarize_encounter_files(spark, folder)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every delivered file from all of its values."""
    return deliveries.infer_column_types(read_table(spark, data_dir, "export_lines"))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against its declared schema before it is read by column position."""
    return deliveries.audit_files(read_table(spark, data_dir, "export_lines"))


def encounter_delivery_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected encounters from a delivery into the stored table, quarantining invalid lines."""
    work_dir = work_dir or generate_temp_path(spark, "encounter-merge")
    target = VersionedOutput(spark, f"{work_dir}/encounters")
    quarantine = VersionedOutput(spark, f"{work_dir}/quarantine")
    stored, delivery = read_tables(spark, data_dir, "encounters", "export_lines")
    return deliveries.apply_encounter_delivery(
        stored, delivery, target, quarantine
    ).select(
        "id",
        "start_time",
        "stop_time",
        "patient",
        "payer",
        "encounterclass",
        "total_claim_cost",
        "payer_coverage",
        "origin",
    )


def encounter_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write valid encounters to a typed table, and quarantine invalid ones with a reason."""
    output = VersionedOutput(spark, work_dir or generate_temp_path(spark, "validation"))
    return quality.validate_encounters(
        *read_tables(spark, data_dir, "encounters", "patients"), output
    )


def hospital_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the referential integrity of the five unenforced foreign keys between the hospital tables."""
    return quality.audit_foreign_keys(_read_hospital_tables(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List encounters that overlap an earlier encounter for the same patient."""
    return quality.overlapping_stays(read_table(spark, data_dir, "encounters"))


def procedure_encounter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count procedures whose patient or start time is inconsistent with their encounter, per organization."""
    return quality.audit_procedures(
        *read_tables(spark, data_dir, "patient_procedures", "encounters")
    )


def longest_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five longest procedures with their patient and encounter."""
    return reports.longest_procedures(
        *read_tables(spark, data_dir, "patient_procedures", "patients")
    )


def longest_procedures_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five longest procedures after filtering out header and malformed rows by pattern."""
    tables = read_tables(spark, data_dir, "patient_procedures", "patients")
    return reports.longest_procedures_screened(*tables)


def costliest_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five costliest procedures with their payer and patient."""
    tables = read_tables(
        spark, data_dir, "patient_procedures", "encounters", "payers", "patients"
    )
    return reports.costliest_procedures(*tables)


def costliest_procedures_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five costliest procedures after filtering all four inputs by pattern."""
    tables = read_tables(
        spark, data_dir, "patient_procedures", "encounters", "payers", "patients"
    )
    return reports.costliest_procedures_screened(*tables)


def payer_claims_for_year(
    spark: SparkSession, data_dir: str, year: int = reports.CLAIMS_YEAR
) -> DataFrame:
    """List encounters that started in ``year`` with their payer and coverage, ordered by claim cost."""
    return reports.claims_for_year(
        *read_tables(spark, data_dir, "encounters", "payers"), year
    )


def payer_claims_screened(
    spark: SparkSession, data_dir: str, year: int = reports.CLAIMS_YEAR
) -> DataFrame:
    """List the claims for ``year`` after filtering encounter and payer ids by pattern."""
    return reports.claims_for_year_screened(
        *read_tables(spark, data_dir, "encounters", "payers"), year
    )


def report_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the filtered and unfiltered claims reports, showing what the pattern filters drop per year."""
    return reports.screening_losses(
        *read_tables(spark, data_dir, "encounters", "payers")
    )


def encounters_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by start year."""
    return activity.encounters_per_year(read_table(spark, data_dir, "encounters"))


def class_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each year's encounters in each encounter class."""
    return activity.class_share_by_year(read_table(spark, data_dir, "encounters"))


def long_stay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of encounters lasting over 24 hours versus the rest."""
    return activity.long_stay_share(read_table(spark, data_dir, "encounters"))


def length_of_stay_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and the 95th percentile of the length of stay per encounter class."""
    return activity.length_of_stay(read_table(spark, data_dir, "encounters"))


def midnight_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions, discharges and the stays still open at midnight, per organization and day."""
    return activity.midnight_census(read_table(spark, data_dir, "encounters"))


def patients_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct patients admitted in each calendar quarter."""
    return activity.patients_per_quarter(read_table(spark, data_dir, "encounters"))


def approx_patients_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per quarter, per year and overall."""
    return activity.estimated_patients_per_period(
        read_table(spark, data_dir, "encounters")
    )


def patient_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly retention for cohorts defined by the quarter of each patient's first encounter."""
    return populations.cohort_retention(read_table(spark, data_dir, "encounters"))


def diagnosis_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounters, patients, claims and coverage by diagnosis, age band and gender."""
    return populations.diagnosis_burden(
        *read_tables(spark, data_dir, "encounters", "patients")
    )


def zero_coverage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of encounters with zero payer coverage."""
    return claims.zero_coverage_share(read_table(spark, data_dir, "encounters"))


def avg_claim_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average claim cost per payer."""
    return claims.avg_claim_by_payer(
        *read_tables(spark, data_dir, "encounters", "payers")
    )


def payer_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up claims and coverage by payer and year, with subtotals and a grand total."""
    return claims.coverage_rollup(*read_tables(spark, data_dir, "encounters", "payers"))


def claim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters whose claim is less than their base cost plus their line items."""
    return claims.underbilled_claims(
        *read_tables(spark, data_dir, "encounters", "patient_procedures")
    )


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the claim cost per encounter class."""
    return claims.estimated_claim_quantiles(read_table(spark, data_dir, "encounters"))


def procedure_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each procedure's timestamps and compute its duration in seconds."""
    return procedures.with_durations(read_table(spark, data_dir, "patient_procedures"))


def most_frequent_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent procedures with their average base cost."""
    return procedures.most_frequent(read_table(spark, data_dir, "patient_procedures"))


def highest_avg_cost_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten procedures with the highest average base cost, and how often each was performed."""
    return procedures.highest_average_cost(
        read_table(spark, data_dir, "patient_procedures")
    )


def costliest_procedures_per_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five costliest procedures per payer and year."""
    tables = read_tables(spark, data_dir, "patient_procedures", "encounters", "payers")
    return procedures.costliest_per_payer(*tables)


def procedure_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of procedures performed together, with their lift."""
    return bundles.frequent_bundles(read_table(spark, data_dir, "patient_procedures"))


def procedure_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List procedures whose cost is outside the interquartile range (IQR) fences for their code."""
    return procedures.cost_outliers(read_table(spark, data_dir, "patient_procedures"))


def approx_frequent_procedure_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the codes and patients that account for approximately 1% or more of all procedures."""
    return procedures.find_heavy_hitter_keys(
        read_table(spark, data_dir, "patient_procedures")
    )


def procedure_detail_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a denormalized procedure table, partitioned by year to allow partition pruning."""
    table_names = (
        "patient_procedures",
        "encounters",
        "payers",
        "organizations",
        "patients",
    )
    output = VersionedOutput(
        spark, work_dir or generate_temp_path(spark, "procedure-details")
    )
    return output.replace(
        procedures.enrich_procedures(*read_tables(spark, data_dir, *table_names)),
        ["start_year"],
    )


def readmitted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients readmitted within 30 days of their previous encounter."""
    return readmissions.readmitted_patients(read_table(spark, data_dir, "encounters"))


def top_readmitted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten patients with the most readmissions, including their names."""
    return readmissions.top_readmitted_patients(
        *read_tables(spark, data_dir, "encounters", "patients")
    )


def readmission_rate_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate per organization and class, attributed to the earlier encounter."""
    return readmissions.rate_by_organization(
        *read_tables(spark, data_dir, "encounters", "organizations")
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group encounters and their 30-day readmissions into episodes of care, with length and cost."""
    return readmissions.care_episodes(read_table(spark, data_dir, "encounters"))


def patient_care_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each patient's encounters, payers, claims, coverage and procedures."""
    tables = read_tables(
        spark, data_dir, "patients", "encounters", "patient_procedures"
    )
    return patients.care_summary(*tables)


def payer_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payer changes between a patient's consecutive encounters, per (from, to) payer pair."""
    return patients.payer_switches(read_table(spark, data_dir, "encounters"))


def nearest_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each patient's three nearest organizations, with the patient's encounter count at each."""
    tables = read_tables(spark, data_dir, "patients", "organizations", "encounters")
    return patients.nearest_organizations(*tables)


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a readmission risk model on discharges before 2022, and score the later ones."""
    return models.score_readmission_risk(
        *read_tables(spark, data_dir, "encounters", "patients")
    )


def claim_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a claim cost model on encounters before 2022, and predict costs for the later ones."""
    return models.predict_claim_costs(
        *read_tables(spark, data_dir, "encounters", "patient_procedures")
    )
