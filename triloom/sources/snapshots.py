"""Publish results as both an immutable timestamped snapshot and a latest copy."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from triloom.sources import storage
from triloom.sources.outputs import VersionedOutput

TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

# Doubled quotes, untrimmed fields and a fixed line separator let any string round-trip, including line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write spreadsheet- and pandas-compatible CSV with a header and booleans as ``True`` and ``False``."""
    boolean_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, BooleanType)
    ]
    formatted = rows.withColumns(
        {name: F.initcap(F.col(name).cast("string")) for name in boolean_columns}
    )
    formatted.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files in the `write_csv` format, selecting the schema's columns by header name.

    All files must have the same header; a mismatch fails the read.
    """
    storage.require_path(spark, path, "results file")
    # With a nullValue that never occurs, an unquoted empty field is null but a quoted one is an empty string.
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue="\uffff"
    ).csv(path)
    return raw_df.select(
        *[F.col(field.name).try_cast(field.dataType) for field in schema]
    )


class SnapshotStore:
    """Snapshots of a named result, stored as ``<name>_<timestamp>.<format>`` and ``<name>_latest.<format>``."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark = spark
        self._folder = folder
        self._name = name

    def next_timestamp(self) -> str:
        """Return the current UTC timestamp, advanced to the first second not used by an existing snapshot."""
        existing_names = {
            name.rpartition(".")[0]
            for name in storage.list_names(self._spark, self._folder)
        }
        timestamp = datetime.now(UTC)
        while f"{self._name}_{timestamp:{TIMESTAMP_FORMAT}}" in existing_names:
            timestamp += timedelta(seconds=1)
        return f"{timestamp:{TIMESTAMP_FORMAT}}"

    def latest(self, file_format: str) -> VersionedOutput:
        """Return the latest copy in the given format."""
        return VersionedOutput(
            self._spark, f"{self._folder}/{self._name}_latest.{file_format}"
        )

    def publish(
        self, writers: Mapping[str, Callable[[str], None]], timestamp: str | None = None
    ) -> None:
        """Call each format's writer with the snapshot directory, then with the directory for a new latest copy."""
        timestamp = timestamp or self.next_timestamp()
        for file_format, write in writers.items():
            write(f"{self._folder}/{self._name}_{timestamp}.{file_format}")
        for file_format, write in writers.items():
            with self.latest(file_format).replacing() as folder:
                write(folder)
