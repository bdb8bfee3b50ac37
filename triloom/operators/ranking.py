"""Global and per-group top-k selection without a full sort."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triloom.operators.joins import salted_join
from triloom.sources.storage import checkpoint

Order = Sequence[Column | str]

SHORTLIST_FACTORS = (20, 400)


class Join(NamedTuple):
    """A left or inner join to ``table`` on the column ``key``."""

    table: DataFrame
    key: str
    how: str


def nulls_last(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last; Spark's default puts them first."""
    return [F.asc_nulls_last(name) for name in names]


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in a leading ``place`` column. Each task emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def _broadcast_semi_join(df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    return df.join(F.broadcast(small_df.select(key)), key, "left_semi")


def top_k_with_lookup(
    df: DataFrame, order: Order, k: int, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left-join the `top_k` rows to a large lookup table with a unique key. The lookup is scanned but not shuffled."""
    top_df = checkpoint(top_k(df, order, k))
    return top_df.join(
        F.broadcast(_broadcast_semi_join(lookup_df, top_df, key)), key, "left"
    )


def top_k_after_joins(
    df: DataFrame, order: Order, k: int, joins: Sequence[Join]
) -> DataFrame:
    """Return the `top_k` rows after applying joins that may drop or fan out rows.

    ``order`` must use only columns of ``df``; the joined columns break ties, in the order listed. Increasingly
    large sets of top rows are joined first: once they yield ``k`` results, no later row can displace one and
    no large table is shuffled. Otherwise this falls back to joining all rows. Either way, each row joins only its
    first ``k`` matches per table, since any later match is outranked by ``k`` results.
    """
    tie_breaks = [nulls_last(*join.table.drop(join.key).columns) for join in joins]
    full_order = [*order, *(column for columns in tie_breaks for column in columns)]

    for size in (factor * k for factor in SHORTLIST_FACTORS):
        # The default frame includes a row's ties. Drop the last row and its ties, as they may extend past the limit.
        top_df = (
            df.orderBy(*order)
            .limit(size)
            .withColumn("_reach", F.count("*").over(Window.orderBy(*order)))
        )
        joined = candidates = checkpoint(
            top_df.filter(F.col("_reach") < size).drop("_reach")
        )
        for (table, key, how), tie_break in zip(joins, tie_breaks, strict=True):
            matches = top_k_per_group(
                _broadcast_semi_join(table, candidates, key), [key], tie_break, k
            ).drop("place")
            joined = joined.join(F.broadcast(matches), key, how)
        result = checkpoint(top_k(joined, full_order, k))
        if not result.filter(F.col("place") == k).isEmpty():
            return result

    joined = df
    for (table, key, how), tie_break in zip(joins, tie_breaks, strict=True):
        matches = top_k_per_group(table, [key], tie_break, k).drop("place")
        joined = salted_join(joined, matches, key, how, keys_from=df)
    return top_k(joined, full_order, k)
