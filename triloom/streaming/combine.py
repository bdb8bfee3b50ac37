"""Map-side pre-aggregation for stateful streaming operators."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def pre_aggregate(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate by key within each Arrow batch; ``aggregations`` maps a column to ``sum`` or ``max``.

    Unlike aggregations, streaming joins and ``dropDuplicates`` shuffle every row. This stateless step reduces
    a hot key to one row per Arrow batch before the shuffle.
    """
    keys, aggregations = list(keys), dict(aggregations or {})

    def aggregate_batches(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            aggregated = groups.aggregate(list(aggregations.items()))
            yield from aggregated.rename_columns([*keys, *aggregations]).to_batches()

    projected = df.select(*keys, *aggregations)
    return projected.mapInArrow(aggregate_batches, projected.schema.toNullable())
