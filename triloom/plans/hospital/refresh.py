"""Incremental refresh of the five hospital database tables from deliveries.

Tables with ids are overwritten with the result of an idempotent upsert. The procedures table has no ids and is
the largest, so it is append-only: each delivery adds one folder, named after its fingerprint. Every step is
therefore safe to retry after an interruption, and a delivery is marked as applied only once all steps finish.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from triloom.functions.csv_fields import as_declared, split_quoted_fields, unquote
from triloom.functions.numbers import finite_or_null
from triloom.functions.text import strip_byte_order_mark, strip_carriage_return
from triloom.operators.joins import lookup_join
from triloom.operators.merge import latest_per_key, upsert
from triloom.operators.ranking import top_k_per_group
from triloom.session import run_concurrently
from triloom.sources import storage
from triloom.sources.catalog import create_external_tables
from triloom.sources.landing import extract_data_lines, compute_fingerprint
from triloom.sources.outputs import VersionedOutput
from triloom.sources.schemas import DATABASE_TABLES, STORED_TABLE_NAMES

HOSPITAL_DATABASE = "hospital_db"

_APPEND_ONLY_TABLE = "procedures"
_HEADER_ALIASES = {"start": "start_time", "stop": "stop_time"}


def refresh_database(
    stored: Mapping[str, DataFrame],
    delivery: DataFrame,
    root: str,
    database: str = HOSPITAL_DATABASE,
) -> dict[str, DataFrame]:
    """Apply a delivery to the tables under ``root``, skipping it if already applied.

    Tables are initialized from ``stored``. Rejected lines are written to the ``outcome=quarantine`` partition
    of ``deliveries/<fingerprint>``.
    """
    spark = delivery.sparkSession
    fingerprint = compute_fingerprint(delivery)
    marker_path = f"{root}/deliveries/{fingerprint}/_APPLIED"
    if not storage.exists(spark, marker_path):
        lines = VersionedOutput(spark, f"{root}/deliveries/{fingerprint}").replace(
            _route_lines(delivery), ["outcome"]
        )
        steps = [
            partial(
                _refresh_table,
                table,
                stored[STORED_TABLE_NAMES[table]],
                lines,
                root,
                fingerprint,
            )
            for table in DATABASE_TABLES
        ]
        run_concurrently(spark, *steps)
        storage.make_marker(spark, marker_path)
    return open_database(spark, root, database)


def open_database(
    spark: SparkSession, root: str, database: str = HOSPITAL_DATABASE
) -> dict[str, DataFrame]:
    """Register the current files under ``root`` as external tables and set ``database`` as the current database."""
    folders = {table: f"{root}/{table}" for table in DATABASE_TABLES}
    table_specs = {
        table: (
            (
                folder
                if table == _APPEND_ONLY_TABLE
                else VersionedOutput(spark, folder).path()
            ),
            DATABASE_TABLES[table],
        )
        for table, folder in folders.items()
    }
    return create_external_tables(
        spark, database, f"{root}/database", table_specs, "parquet"
    )


def _route_lines(delivery: DataFrame) -> DataFrame:
    """Tag each data line with its ``outcome`` (target table or ``quarantine``) and its file's column ``positions``."""

    def case_by_table(build_expr: Callable[[str], Column]) -> Column:
        folder = F.col("file.folder")
        return F.coalesce(
            *[
                F.when(folder == name, build_expr(table))
                for table, name in STORED_TABLE_NAMES.items()
            ]
        )

    def normalize_name(field: Column) -> Column:
        name = F.lower(unquote(field))
        return F.coalesce(
            *[
                F.when(name == alias, column)
                for alias, column in _HEADER_ALIASES.items()
            ],
            name,
        )

    def find_column_positions(table: str) -> Column:
        return F.array(
            *[
                F.array_position("names", name).cast("int") - 1
                for name in DATABASE_TABLES[table].names
            ]
        )

    known_table_lines = delivery.filter(
        F.col("folder").isin(list(STORED_TABLE_NAMES.values()))
    )
    lines = known_table_lines.withColumn("file", F.struct("folder", "file_name"))
    header = strip_carriage_return(F.col("line"))
    headers = lines.filter("line_no = 1").withColumn(
        "names", F.transform(split_quoted_fields(header), normalize_name)
    )
    layouts = headers.select(
        "file",
        strip_byte_order_mark(header).alias("header"),
        F.array_size("names").alias("width"),
        case_by_table(find_column_positions).alias("positions"),
    )
    parsed = lookup_join(
        extract_data_lines(lines), storage.checkpoint(layouts), "file"
    ).withColumns(
        {"fields": split_quoted_fields(F.col("line")), "table": case_by_table(F.lit)}
    )
    has_id = unquote(F.get("fields", F.col("positions")[0])) != ""
    is_well_formed = (F.array_size("fields") == F.col("width")) & (
        strip_byte_order_mark(F.col("line")) != F.col("header")
    )
    outcome = F.when(
        is_well_formed & ((F.col("table") == _APPEND_ONLY_TABLE) | has_id),
        F.col("table"),
    ).otherwise("quarantine")
    return parsed.select(*delivery.columns, "positions", outcome.alias("outcome"))


def _refresh_table(
    table: str, stored: DataFrame, lines: DataFrame, root: str, delivery_name: str
) -> None:
    spark = stored.sparkSession
    schema = DATABASE_TABLES[table]
    finite_cols = {
        field.name: finite_or_null(field.name)
        for field in schema
        if isinstance(field.dataType, DoubleType)
    }
    initial = stored.toDF(*schema.names).withColumns(finite_cols)
    accepted = lines.filter(F.col("outcome") == table).withColumn(
        "fields", split_quoted_fields(F.col("line"))
    )
    raw_values = [
        unquote(F.get("fields", F.col("positions")[i])) for i in range(len(schema))
    ]
    incoming = accepted.select(*map(as_declared, raw_values, schema), "line_id")

    if table == _APPEND_ONLY_TABLE:
        for batch_name, batch in {
            "stored": initial,
            delivery_name: incoming.drop("line_id"),
        }.items():
            if not storage.exists(spark, f"{root}/{table}/{batch_name}"):
                with storage.appearing_at_once(
                    spark, f"{root}/{table}/{batch_name}", f"{root}/staging"
                ) as staging_dir:
                    batch.write.parquet(staging_dir)
        return
    target = VersionedOutput(spark, f"{root}/{table}")
    current = (
        target.read(schema)
        if target.exists()
        else top_k_per_group(initial, ["id"], ["id"], 1).drop("place")
    )
    target.replace(upsert(current, latest_per_key(incoming, "id", "line_id"), "id"))
