"""An append-only table that compacts numbered appends, such as streaming micro-batches, to keep reads fast.

Appends are compacted into LSM-style *runs* following binary counter carries: run 12 holds appends 9 to 12 and,
together with run 8, makes up the whole table. After n appends there are O(log n) runs and each row has been
rewritten O(log n) times. Active runs are found with a fixed number of lookups instead of listing the full history.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triloom.sources import storage

ROWS_PER_FILE = 100_000
# Approximate cap on files per run, which bounds the manifest size. Larger runs write larger files instead.
FILES_PER_RUN = 2**17

_COUNT_BITS = 30
_COMPLETE = "_COMPLETE-"


@dataclass(frozen=True, eq=False)
class AppendOnlyTable:
    """A table under ``root``. With an ASCII string ``key``, runs are sorted by it and record per-file key ranges."""

    spark: SparkSession
    root: str
    schema: StructType
    key: Column | None = None

    def runs(self) -> dict[int, str]:
        """Return the active run folders by run number. A retention policy may delete all others."""
        runs, append_count = {}, 0
        for bit in reversed(range(_COUNT_BITS)):
            run_id = append_count | 1 << bit
            for name in storage.list_names(self.spark, self._place(run_id)):
                if name.startswith(_COMPLETE):
                    runs[run_id], append_count = (
                        f"{self._place(run_id)}/{name.removeprefix(_COMPLETE)}",
                        run_id,
                    )
        return runs

    def appends(self) -> int:
        """Return the number of committed appends."""
        return max(self.runs(), default=0)

    def append(self, rows: DataFrame) -> None:
        """Append the rows atomically. An interrupted write leaves the table unchanged."""
        runs = self.runs()
        next_id = max(runs, default=0) + 1
        rows_to_compact = self._read(
            [
                f"{folder}/rows"
                for run_id, folder in runs.items()
                if run_id > next_id & next_id - 1
            ]
        )
        attempt_id = uuid.uuid4().hex
        folder = f"{self._place(next_id)}/{attempt_id}"
        if self.key is None:
            rows_to_compact.unionByName(rows).write.parquet(f"{folder}/rows")
        else:
            self._write_sorted(
                rows_to_compact.unionByName(storage.checkpoint(rows)), folder
            )
        storage.make_marker(
            self.spark, f"{self._place(next_id)}/{_COMPLETE}{attempt_id}"
        )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read([f"{folder}/rows" for folder in self.runs().values()])

    def read_around(self, lookup_rows: DataFrame) -> DataFrame:
        """Read the files containing each lookup key's rows and the nearest row on either side, pruning by key range."""
        manifests = [
            self.spark.read.schema("file string, low string, high string")
            .parquet(f"{folder}/files")
            .toArrow()
            for folder in self.runs().values()
        ]
        manifests = [
            manifest.sort_by([("low", "ascending"), ("high", "ascending")])
            for manifest in manifests
        ]
        manifests_bc = self.spark.sparkContext.broadcast(
            [manifest for manifest in manifests if len(manifest)]
        )

        def prune_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key_ranges = [
                [
                    np.array(manifest[bound].to_pylist(), bytes)
                    for bound in ("low", "high")
                ]
                for manifest in manifests_bc.value
            ]
            diff_arrays = [
                np.zeros(len(manifest) + 1, int) for manifest in manifests_bc.value
            ]
            for batch in batches:
                keys = np.array(batch["key"].to_pylist(), bytes)
                for (min_keys, max_keys), diffs in zip(
                    key_ranges, diff_arrays, strict=True
                ):
                    np.add.at(
                        diffs, np.maximum(np.searchsorted(min_keys, keys) - 1, 0), 1
                    )
                    np.add.at(
                        diffs,
                        np.minimum(
                            np.searchsorted(max_keys, keys, "right") + 1, len(max_keys)
                        ),
                        -1,
                    )
            for manifest, diffs in zip(manifests_bc.value, diff_arrays, strict=True):
                yield from manifest.select(["file"]).filter(
                    diffs.cumsum()[:-1] > 0
                ).to_batches()

        candidate_files = (
            lookup_rows.select(self.key.alias("key"))
            .mapInArrow(prune_files, "file string")
            .distinct()
        )
        return self._read(
            [f"{self.root}/{row.file}" for row in candidate_files.collect()]
        )

    def _place(self, number: int) -> str:
        return f"{self.root}/r{number:010d}"

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write_sorted(self, rows: DataFrame, folder: str) -> None:
        rows_per_file = max(ROWS_PER_FILE, rows.count() // FILES_PER_RUN)
        sorted_rows = (
            rows.withColumn("_key", self.key)
            .repartitionByRange("_key")
            .sortWithinPartitions("_key")
        )
        sorted_rows.drop("_key").write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(f"{folder}/rows")
        file_path = F.concat(
            F.lit(f"{folder.removeprefix(self.root + '/')}/rows/"),
            "_metadata.file_name",
        ).alias("file")
        keys_by_file = (
            self._read([f"{folder}/rows"])
            .select(file_path, self.key.alias("key"))
            .groupBy("file")
        )
        keys_by_file.agg(
            F.min("key").alias("low"), F.max("key").alias("high")
        ).write.parquet(f"{folder}/files")
