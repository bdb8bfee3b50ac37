"""Schemas for all input tables. Columns are in file order."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PAYERS = _build_schema(
    id=_TEXT,
    name=_TEXT,
    address=_TEXT,
    city=_TEXT,
    state_headquartered=_TEXT,
    zip=_TEXT,
    phone=_TEXT,
)
PATIENTS = _build_schema(
    id=_TEXT,
    birthdate=_TEXT,
    deathdate=_TEXT,
    prefix=_TEXT,
    first_name=_TEXT,
    last_name=_TEXT,
    suffix=_TEXT,
    maiden=_TEXT,
    marital=_TEXT,
    race=_TEXT,
    ethnicity=_TEXT,
    gender=_TEXT,
    birthplace=_TEXT,
    address=_TEXT,
    city=_TEXT,
    state=_TEXT,
    county=_TEXT,
    zip=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
)
ORGANIZATIONS = _build_schema(
    id=_TEXT,
    name=_TEXT,
    address=_TEXT,
    city=_TEXT,
    state=_TEXT,
    zip=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
)
ENCOUNTERS = _build_schema(
    id=_TEXT,
    start_time=_TEXT,
    stop_time=_TEXT,
    patient=_TEXT,
    organization=_TEXT,
    payer=_TEXT,
    encounterclass=_TEXT,
    code=_TEXT,
    description=_TEXT,
    base_encounter_cost=_DOUBLE,
    total_claim_cost=_DOUBLE,
    payer_coverage=_DOUBLE,
    reasoncode=_TEXT,
    reasondescription=_TEXT,
)
PATIENT_PROCEDURES = _build_schema(
    start_time=_TEXT,
    stop_time=_TEXT,
    patient=_TEXT,
    encounter=_TEXT,
    code=_TEXT,
    description=_TEXT,
    base_cost=_DOUBLE,
    reasoncode=_TEXT,
    reasondescription=_TEXT,
)
EXPORT_LINES = _build_schema(
    line_id=_LONG, folder=_TEXT, file_name=_TEXT, line_no=_LONG, line=_TEXT
)

TRAINING_LINES = _build_schema(line_id=_LONG, data_file=_TEXT, line=_TEXT)
PARAMETER_FILES = _build_schema(file_id=_LONG, content=_TEXT)
TRAINING_POINTS = _build_schema(
    point_id=_LONG, features=ArrayType(_DOUBLE), label=_TEXT
)
QUERY_POINTS = _build_schema(query_id=_LONG, k=_INT, features=ArrayType(_DOUBLE))
EMBEDDINGS = _build_schema(vec_id=_LONG, embedding=ArrayType(FloatType()), label=_INT)

SWEEP_RUNS = _build_schema(
    test_id=_LONG,
    data_file=_TEXT,
    data_size=_LONG,
    block_size=_TEXT,
    block_size_bytes=_LONG,
    num_mappers=_INT,
    num_reducers=_INT,
    success=_FLAG,
    execution_time_sec=_DOUBLE,
    map_time_ms=_LONG,
    reduce_time_ms=_LONG,
    error=_TEXT,
)
JOB_LOGS = _build_schema(
    log_id=_LONG,
    test_id=_LONG,
    data_file=_TEXT,
    data_size=_LONG,
    file_size=_LONG,
    block_size_bytes=_LONG,
    num_mappers=_INT,
    num_reducers=_INT,
    exit_code=_INT,
    marker_found=_FLAG,
    elapsed_sec=_DOUBLE,
    output_text=_TEXT,
    stderr=_TEXT,
)

HOSPITAL_TABLES = {
    "payers": PAYERS,
    "patients": PATIENTS,
    "organizations": ORGANIZATIONS,
    "encounters": ENCOUNTERS,
    "patient_procedures": PATIENT_PROCEDURES,
}
# The hospital database uses shorter names for one table and two columns.
STORED_TABLE_NAMES = {name.removeprefix("patient_"): name for name in HOSPITAL_TABLES}
DATABASE_TABLES = {
    name: _build_schema(
        **{
            field.name.removesuffix("_name"): field.dataType
            for field in HOSPITAL_TABLES[stored_name]
        }
    )
    for name, stored_name in STORED_TABLE_NAMES.items()
}
TABLES = {
    **HOSPITAL_TABLES,
    "export_lines": EXPORT_LINES,
    "training_lines": TRAINING_LINES,
    "parameter_files": PARAMETER_FILES,
    "training_points": TRAINING_POINTS,
    "query_points": QUERY_POINTS,
    "embeddings": EMBEDDINGS,
    "sweep_runs": SWEEP_RUNS,
    "job_logs": JOB_LOGS,
}
