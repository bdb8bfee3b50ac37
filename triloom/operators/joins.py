"""Skew-tolerant joins of a large table to one with few rows per key, where one key may have a third of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.operators.hot_keys import find_hot_keys, key_hash
from triloom.session import shuffle_partitions
from triloom.sources.tables import create_literal_table

BROADCAST_BYTES = 64 * 2**20

_SLOT_BYTES = 64


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table fits within `BROADCAST_BYTES`, scanning little more than that amount.

    Each row is exploded into one placeholder row per full or partial slot of its string representation, so
    a row limit, at which Spark stops scanning, acts as a byte limit.
    """
    slots = (F.octet_length(F.struct("*").cast("string")) / _SLOT_BYTES).cast("int") + 1
    return (
        table.select(F.explode(F.array_repeat(F.lit(0), slots)))
        .offset(BROADCAST_BYTES // _SLOT_BYTES)
        .isEmpty()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a left or inner join, broadcasting the dimension if it is small enough and using `salted_join` otherwise."""
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    return salted_join(facts, dimension, key, how, keys_from)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a left or inner shuffle join, salting hot keys (including null) to spread their rows across tasks.

    Only the dimension rows of hot keys are replicated. If ``facts`` is expensive to compute, pass the source
    table of its join keys as ``keys_from`` to sample that instead.
    """
    hot_keys = find_hot_keys(facts if keys_from is None else keys_from, [key])
    if not hot_keys:
        return facts.join(dimension, key, how)
    spark = facts.sparkSession
    max_salts = 4 * shuffle_partitions(spark)
    salt_counts = [
        (hash_value, min(n_tasks, max_salts))
        for hash_value, n_tasks in hot_keys.items()
    ]
    salt_lookup = F.broadcast(
        create_literal_table(spark, salt_counts, "_key_hash long, _salts int")
    )
    salt_count = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key_hash", key_hash([key])).join(
            salt_lookup, "_key_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_salts")

    # Salt by partition id because, unlike a random salt, it is stable across task retries.
    salted_facts = add_salt(facts, F.spark_partition_id() % salt_count)
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_facts.join(replicated_dimension, [key, "_salt"], how).drop("_salt")
