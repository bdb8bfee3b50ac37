"""Detection of hot keys, which have too many rows for one task.

Hot keys are estimated from a sample. Sampling affects only load balancing, never results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000
MOST_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_TASK = 100


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash used to identify a key, including a null key."""
    return F.xxhash64(*keys)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the `key_hash` of each of the hottest keys to the estimated number of tasks its rows need."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK)
    samples_per_task = fraction * ROWS_PER_TASK
    counts = rows.select(*keys).sample(fraction, seed=0).groupBy(key_hash(keys)).count()
    hot_keys = (
        counts.filter(F.col("count") > samples_per_task)
        .orderBy(F.desc("count"))
        .take(MOST_HOT_KEYS)
    )
    return {
        hash_value: math.ceil(count / samples_per_task)
        for hash_value, count in hot_keys
    }
