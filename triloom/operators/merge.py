"""Upserts of changed and new rows into an existing table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, sequence_column: str, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Return the row with the highest ``sequence_column`` per key, plus any ``aggregates`` over all the key's rows."""
    value_columns = [name for name in df.columns if name not in (key, sequence_column)]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*value_columns), sequence_column).alias("_row"), *aggregates
    )
    return latest.select(key, "_row.*", *latest.columns[2:])


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace matching ``target`` rows in full with those of ``changes`` and insert the rest. Keys must be unique.

    The anti join uses only the keys of ``changes``, so when Spark finds them small enough to broadcast, the
    target is rewritten without a shuffle.
    """
    return target.join(changes.select(key), key, "left_anti").unionByName(
        changes.select(*target.columns)
    )


def with_merge_status(
    merged: DataFrame, original: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Add ``origin`` (``kept``, ``updated`` or ``inserted``) and the non-key columns of ``changes`` to each row.

    The status is relative to the ``original`` table, not the previous merge, so rerunning a merge reports the same.
    """
    existing_keys = original.select(key, F.lit("updated").alias("origin")).distinct()
    labelled_changes = changes.join(existing_keys, key, "left").fillna(
        "inserted", "origin"
    )
    with_status = merged.join(labelled_changes, key, "left").fillna("kept", "origin")
    return with_status.select(*merged.columns, "origin", *changes.drop(key).columns)
