"""Frequent itemset mining of procedures performed in the same encounter."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.operators.joins import lookup_join
from triloom.operators.ordering import number_rows
from triloom.session import shuffle_partitions
from triloom.sources.storage import checkpoint

MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_DENOMINATOR = 1000


def frequent_bundles(
    procedures: DataFrame,
    min_count: int = MIN_SUPPORT_COUNT,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Return frequent itemsets of two or more procedure codes, ranked by frequency.

    An itemset must occur in at least ``min_count`` encounters and at least ``1 / support_denominator`` of them all.
    ``lift`` is the ratio of observed co-occurrence to that expected under independence. Infrequent codes are filtered
    out before baskets are collected, so even an encounter with a third of all rows has a small basket. Mining uses
    FP-growth, which avoids candidate generation.
    """
    items = checkpoint(procedures.select("encounter", "code").dropna().distinct())
    num_encounters = max(items.select("encounter").distinct().count(), 1)
    count_threshold = max(min_count, math.ceil(num_encounters / support_denominator))
    frequent_codes = checkpoint(
        items.groupBy("code").count().filter(F.col("count") >= count_threshold)
    )
    baskets = (
        lookup_join(items, frequent_codes, "code", "inner")
        .groupBy("encounter")
        .agg(F.collect_list("code").alias("items"))
    )
    baskets = checkpoint(baskets.filter(F.size("items") > 1).select("items"))

    # FP-growth takes support as a fraction and rounds the count up; subtract 0.5 to avoid overshooting the threshold.
    min_support = min(1.0, (count_threshold - 0.5) / max(baskets.count(), 1))
    fp_growth = FPGrowth(
        minSupport=min_support,
        numPartitions=shuffle_partitions(procedures.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        (F.size("items") > 1) & (F.col("freq") >= count_threshold)
    )
    bundles = checkpoint(
        itemsets.select(
            F.sort_array("items").alias("codes"), F.col("freq").alias("encounter_count")
        )
    )

    bundle_items = lookup_join(
        bundles.withColumn("code", F.explode("codes")), frequent_codes, "code", "inner"
    )
    lift = (
        F.col("encounter_count")
        / num_encounters
        * F.product(num_encounters / F.col("count"))
    )
    scored = bundle_items.groupBy("codes", "encounter_count").agg(lift.alias("lift"))
    return number_rows(scored, [F.desc("encounter_count"), "codes"])
