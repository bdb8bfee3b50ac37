"""Versioned outputs that later runs replace atomically.

Overwriting a folder in place deletes the old data before the new data is written, so an interrupted write
loses both and a job can't read the table it is replacing. Instead, each run writes a new version and then
commits it with a completion marker. Readers use the latest committed version. Nothing is ever deleted;
`VersionedOutput.superseded` lists the versions that a retention policy may remove.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from triloom.sources import storage

COMPLETE_MARKER = "_COMPLETE"

_VERSION_PATTERN = re.compile(r"v([0-9]{10})-[0-9a-f]{8}")


@dataclass(frozen=True)
class VersionedOutput:
    """A folder of numbered versions in which the latest committed version is the current output."""

    spark: SparkSession
    root: str

    def _newest_first(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_PATTERN.fullmatch,
            reversed(storage.list_names(self.spark, self.root)),
        )
        return [
            (int(match[1]), f"{self.root}/{match[0]}") for match in matches if match
        ]

    def _complete(self) -> Iterator[tuple[int, str]]:
        for version, folder in self._newest_first():
            if storage.exists(self.spark, f"{folder}/{COMPLETE_MARKER}"):
                yield version, folder

    def version(self) -> int | None:
        """Return the current version number, or None if no version has been committed."""
        return next((version for version, _ in self._complete()), None)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() is not None

    def path(self) -> str:
        """Return the folder of the current version."""
        for _, folder in self._complete():
            return folder
        raise FileNotFoundError(f"No complete output in {self.root!r}")

    def superseded(self) -> list[str]:
        """List the folders older than the current version, whether committed or abandoned."""
        current_version = self.version() or 0
        return [
            folder
            for version, folder in self._newest_first()
            if version < current_version
        ]

    @contextmanager
    def replacing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version folder and commit it if the block exits without an exception."""
        if version is None:
            version = max(
                (existing_version + 1 for existing_version, _ in self._newest_first()),
                default=0,
            )
        folder = f"{self.root}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield folder
        storage.make_marker(self.spark, f"{folder}/{COMPLETE_MARKER}")

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write the DataFrame as a new Parquet version and read it back."""
        with self.replacing() as folder:
            df.write.partitionBy(list(partition_by)).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read(self, schema: StructType | None = None, part: str = "") -> DataFrame:
        """Read the current version of a Parquet output, or the table in its ``part`` subfolder."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path()}/{part}")

    def read_or_empty(self, schema: StructType, part: str = "") -> DataFrame:
        """Like `read`, but return an empty DataFrame if no version has been committed."""
        return (
            self.read(schema, part)
            if self.exists()
            else self.spark.read.schema(schema).parquet()
        )
