"""Executor-side functions for nearest-neighbour search, operating on Arrow tables."""

import itertools
import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

from triloom.operators.neighbours import split_tree
from triloom.operators.neighbours.rule import Rule, passthrough_columns
from triloom.operators.neighbours.shortlist import Shortlist, group_indices_by_value

CELL = "_cell"
SHARD = "_shard"
SLOT = "_slot"
BLOCK = "_block"
TIE, RADIUS, ONWARD = "_tie", "_radius", "_onward"
ASIDE, SCANNED = "_aside", "_scanned"

SCAN_BLOCK_BYTES = 16 * 2**20
# Maximum number of candidates a scan buffers before flushing early.
MOST_HELD = 2**20

# Pickle these modules by value, so executors need NumPy and Arrow but not this package.
for _module in (__name__, split_tree.__name__, Rule.__module__, Shortlist.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[_module])


def _group_by_vector_length(
    table: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector length to its row indices and feature matrix. The matrix may be a read-only view."""
    features, groups = table["features"], {}
    for length, indices in group_indices_by_value(
        pc.list_value_length(features).to_numpy()
    ).items():
        vectors = features if len(indices) == len(table) else features.take(indices)
        groups[length] = indices, pc.list_flatten(vectors).to_numpy().reshape(
            -1, length
        )
    return groups


def _sort_by_tie_break(points: pa.Table, rule: Rule) -> pa.Table:
    """Sort the points in tie-break order, avoiding a copy if they are already sorted."""
    order = pc.sort_indices(
        points, [("point_id", "descending" if rule.ties == "collapse" else "ascending")]
    )
    return (
        points if np.array_equal(order, np.arange(len(points))) else points.take(order)
    )


def _find_neighbours(queries: pa.Table, points: pa.Table, rule: Rule, radius=None):
    """Return the neighbour rows, each query's k-th distance (or infinity) and a mask of the selected points.

    The mask follows the order of `_sort_by_tie_break`.
    """
    points = _sort_by_tie_break(points, rule)
    k = queries["k"].to_numpy().astype(np.int64)
    radius = np.full(len(queries), np.inf) if radius is None else radius.copy()
    query_key, point_key = (
        ("fold", "fold") if rule.exclude == "fold" else ("query_id", "point_id")
    )

    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, np.int32))]
    point_groups = _group_by_vector_length(points)
    for length, (query_idx, vectors) in _group_by_vector_length(queries).items():
        if length not in point_groups:
            continue
        point_idx, candidates = point_groups[length]
        folds = rule.exclude and (
            queries[query_key].to_numpy()[query_idx],
            points[point_key].to_numpy()[point_idx],
        )
        shortlist = Shortlist(
            vectors, candidates, k[query_idx], radius[query_idx], rule, folds
        )
        with np.errstate(all="ignore"):
            local_query_idx, local_point_idx, distance, rank = shortlist.search()
        radius[query_idx] = shortlist.radius
        matches.append(
            (query_idx[local_query_idx], point_idx[local_point_idx], distance, rank)
        )

    query_idx, point_idx, distance, rank = map(
        np.concatenate, zip(*matches, strict=True)
    )
    result = {
        name: queries[name].take(query_idx)
        for name in passthrough_columns(queries.column_names)
    }
    result |= {
        name: points[name].take(point_idx)
        for name in passthrough_columns(points.column_names)
    }
    result |= {"distance": distance, "place": rank}
    return pa.table(result), radius, np.bincount(point_idx, minlength=len(points)) > 0


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if size >= SCAN_BLOCK_BYTES:
            yield pa.Table.from_batches(block)
            block, size = [], 0
    if block:
        yield pa.Table.from_batches(block)


class _TopKAccumulator:
    """Running top-k candidates per query and point group, across the blocks a task has processed."""

    def __init__(self, queries: pa.Table, rule: Rule, per: str | None):
        self._queries = queries
        self._rule = rule
        self._per = per
        self._best, self._held = {}, 0

    def add(self, block: pa.Table) -> Iterator[pa.Table]:
        """Merge a block into the running top-k, yielding candidates early if they would overflow the buffer."""
        for group_key, points in self._sets(block).items():
            _, radius, retained_points = self._best.get(
                group_key, (None, None, points.slice(0, 0))
            )
            points = _sort_by_tie_break(
                pa.concat_tables([retained_points, points]), self._rule
            )
            self._held -= len(self._best.pop(group_key, [()])[0])
            cumulative_k = np.minimum(
                self._queries["k"].to_numpy(), len(points)
            ).cumsum()
            if len(cumulative_k) and cumulative_k[-1] > MOST_HELD:
                for query_idx in group_indices_by_value(
                    cumulative_k // MOST_HELD
                ).values():
                    yield _find_neighbours(
                        self._queries.take(query_idx), points, self._rule
                    )[0]
                continue
            neighbours, radius, is_selected = _find_neighbours(
                self._queries, points, self._rule, radius
            )
            self._best[group_key] = neighbours, radius, points.filter(is_selected)
            self._held += len(neighbours)
            if self._held > MOST_HELD:
                yield from self.release()

    def release(self) -> Iterator[pa.Table]:
        """Yield all buffered candidates and reset the accumulator."""
        yield from (neighbours for neighbours, _, _ in self._best.values())
        self._best, self._held = {}, 0

    def _sets(self, block: pa.Table) -> dict:
        if not self._per:
            return {None: block}
        group_keys = (
            block[self._per].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        groups = group_indices_by_value(group_keys.indices.to_numpy())
        return {
            group_keys.dictionary[code].as_py(): block.take(indices)
            for code, indices in groups.items()
        }


def scan_points(
    batches: Iterable[pa.RecordBatch], queries: Broadcast, rule: Rule, per: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of the broadcast queries' nearest neighbours within one partition."""
    accumulator = _TopKAccumulator(queries.value, rule, per)
    results = itertools.chain(
        itertools.chain.from_iterable(map(accumulator.add, _coalesce_batches(batches))),
        accumulator.release(),
    )
    return (batch for candidates in results for batch in candidates.to_batches())


def scan_parsed(
    batches: Iterable[pa.RecordBatch],
    queries: Broadcast,
    rule: Rule,
    per: str | None,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Scan like `scan_points`, also emitting rows for non-null `ASIDE` values and `SCANNED` point counts per group."""
    accumulator = _TopKAccumulator(queries.value, rule, per)

    def iter_results() -> Iterator[pa.Table]:
        for block in _coalesce_batches(batches):
            points = block.drop_columns(ASIDE).filter(block["features"].is_valid())
            yield block.select([ASIDE]).drop_null()
            if per:
                yield pa.table(points[per].value_counts().flatten(), [per, SCANNED])
            else:
                yield pa.table({SCANNED: [len(points)]})
            yield from accumulator.add(points)
        yield from accumulator.release()

    for table in iter_results():
        columns = [
            (
                table[f.name]
                if f.name in table.column_names
                else pa.nulls(len(table), f.type)
            )
            for f in schema
        ]
        yield from pa.table(columns, schema=schema).to_batches()


def count_near(
    batches: Iterable[pa.RecordBatch], queries: Broadcast, limit: float
) -> Iterator[pa.RecordBatch]:
    """Count the points within squared distance ``limit`` of each query, per batch and label."""
    query_groups = _group_by_vector_length(queries.value)
    for batch in batches:
        labels = batch["label"].dictionary_encode(null_encoding="encode")
        for length, (point_idx, vectors) in _group_by_vector_length(
            pa.Table.from_batches([batch])
        ).items():
            axes, codes, label_counts = (
                vectors.T.copy(),
                labels.indices.to_numpy()[point_idx],
                [],
            )
            for query_row, vector in zip(
                *query_groups.get(length, ((), ())), strict=True
            ):
                with np.errstate(over="ignore"):
                    distance = reduce(
                        np.add,
                        (
                            (value - axis) ** 2
                            for value, axis in zip(vector, axes, strict=True)
                        ),
                    )
                unique_codes, counts = np.unique(
                    codes[distance <= limit], return_counts=True
                )
                label_counts.append(
                    (np.full(len(unique_codes), query_row), unique_codes, counts)
                )
            if label_counts:
                query_idx, label_idx, counts = map(
                    np.concatenate, zip(*label_counts, strict=True)
                )
                keys = {
                    "query_id": queries.value["query_id"].take(query_idx),
                    "label": labels.dictionary.take(label_idx),
                }
                yield from pa.table({**keys, "point_count": counts}).to_batches()


def scan_queries(
    batches: Iterable[pa.RecordBatch], points: Broadcast, rule: Rule
) -> Iterator[pa.RecordBatch]:
    """Find the nearest neighbours of each query batch among all broadcast points."""
    for batch in batches:
        yield from _find_neighbours(pa.Table.from_batches([batch]), points.value, rule)[
            0
        ].to_batches()


def fit_tree(sample: pa.Table, depth: int, rule: Rule) -> np.ndarray:
    """Fit a split tree that partitions the sampled points evenly."""
    values = pc.list_flatten(sample["features"])
    lengths = pc.list_value_length(sample["features"])
    with np.errstate(all="ignore"):
        return split_tree.fit(
            values.to_numpy(),
            lengths.to_numpy(),
            sample[TIE].to_numpy(),
            depth,
            rule.scale,
        )


def fit_subtree(sample: pa.Table, depth: int, rule: Rule) -> pa.Table:
    """Run `fit_tree` on one cell's sample and return the serialized tree as a single row."""
    return pa.table(
        {CELL: sample[CELL][:1], "splits": [fit_tree(sample, depth, rule).tobytes()]}
    )


def assign_cells(
    batches: Iterable[pa.RecordBatch], tree: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Add a `CELL` column with the tree cell containing each vector."""
    for batch in batches:
        cells = np.zeros(len(batch), np.int32)
        tie_breaks = batch[TIE].to_numpy()
        for indices, vectors in _group_by_vector_length(
            pa.Table.from_batches([batch])
        ).values():
            cells[indices] = split_tree.locate(tree.value, vectors, tie_breaks[indices])
        yield batch.append_column(CELL, pa.array(cells))


def search_home(
    queries: pa.Table,
    points: pa.Table,
    *,
    tree: Broadcast,
    rule: Rule,
    most_visits: int
) -> pa.Table:
    """Return the neighbours in the queries' own cell, plus a routing row per query that must probe other cells.

    A query with more than ``most_visits`` other cells within its radius gets only its routing row, with no cells listed.
    """
    neighbours, radius, _ = _find_neighbours(queries, points, rule)
    probes = [(np.zeros(0, np.int32), np.zeros(0, np.int32))]
    counts = np.zeros(len(queries), int)
    for query_idx, vectors in _group_by_vector_length(queries).values():
        local_cell = queries[CELL][0].as_py()
        radii = radius[query_idx]
        with np.errstate(all="ignore"):
            for cell, hits in split_tree.find_cells_within_radius(
                tree.value, vectors, radii, rule.reach, rule.scale
            ):
                if cell != local_cell:
                    counts[query_idx[hits]] += 1
                    in_limit = counts[query_idx[hits]] <= most_visits
                    radii[hits[~in_limit]] = -np.inf
                    probes.append(
                        (
                            query_idx[hits[in_limit]].astype(np.int32),
                            np.full(in_limit.sum(), cell, np.int32),
                        )
                    )

    query_idx, cells = map(np.concatenate, zip(*probes, strict=True))
    routed_idx = np.flatnonzero(counts)
    over_limit = counts > most_visits
    if over_limit.any():
        query_idx, cells, counts = (
            query_idx[~over_limit[query_idx]],
            cells[~over_limit[query_idx]],
            counts * ~over_limit,
        )
        neighbours = neighbours.filter(
            pc.invert(
                pc.is_in(neighbours["query_id"], queries["query_id"].filter(over_limit))
            )
        )
    target_cells = pa.ListArray.from_arrays(
        np.r_[0, counts[routed_idx].cumsum()],
        cells[np.argsort(query_idx, kind="stable")],
    )
    routing_rows = queries.drop_columns([CELL, SHARD, SLOT]).take(routed_idx)
    routing_rows = routing_rows.append_column(
        RADIUS, pa.array(radius[routed_idx])
    ).append_column(ONWARD, target_cells)
    return pa.concat_tables([neighbours, routing_rows], promote_options="default")


def search_away(visitors: pa.Table, points: pa.Table, *, rule: Rule) -> pa.Table:
    """Find neighbours among ``points`` for the routed queries in ``visitors``, bounded by `RADIUS` if present."""
    radius = visitors[RADIUS].to_numpy() if RADIUS in visitors.column_names else None
    return _find_neighbours(visitors, points, rule, radius)[0]


def pack_block(rows: pa.Table) -> pa.Table:
    """Serialize one `BLOCK` into a single row of contiguous Arrow IPC data, so it can be searched without copying."""
    sink = pa.BufferOutputStream()
    table = rows.drop_columns(BLOCK).combine_chunks()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    packed = sink.getvalue()
    offsets = pa.py_buffer(np.array([0, packed.size], np.int32))
    return pa.table(
        {
            "block": rows[BLOCK][:1],
            "rows": pa.Array.from_buffers(pa.binary(), 1, [None, offsets, packed]),
        }
    )


def pack_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read a partition in bounded chunks and apply `pack_block` to each `BLOCK` within a chunk."""
    for chunk in _coalesce_batches(batches):
        for indices in group_indices_by_value(chunk[BLOCK].to_numpy()).values():
            yield from pack_block(chunk.take(indices)).to_batches()


def _unpack_block(block: pa.Table) -> pa.Table:
    """Deserialize all chunks of a block into a zero-copy view. Reading the values as scalars would copy them."""
    tables = []
    for values in filter(len, block["rows"].chunks):
        _, offsets, data = values.cast(pa.large_binary()).buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        tables += [
            pa.ipc.open_stream(data[start:end]).read_all()
            for start, end in itertools.pairwise(bounds)
        ]
    return pa.concat_tables(tables)


def search_packed(queries: pa.Table, points: pa.Table, *, rule: Rule) -> pa.Table:
    """Run `search_away` on one packed block of queries and one packed block of points."""
    if not (len(queries) and len(points)):
        return pa.table({})
    return search_away(_unpack_block(queries), _unpack_block(points), rule=rule)
