"""NumPy kernel shared by all searches: compares one task's queries with a block of points of bounded size."""

import numpy as np

from triloom.operators.neighbours import split_tree
from triloom.operators.neighbours.rule import Rule

_LEAF_POINTS = 128
_TILE_POINTS = 1024
_TILE_PAIRS = 2**17
_PENDING_VALUES = 2**22
_MEASURED_VALUES = 2**16
_RANKED_PAIRS = 2**14


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer to the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:]), strict=False))


def _argsort_candidates(
    rows: np.ndarray, distance: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Argsort by row, distance and column. A composite key built from ranks is much faster than ``lexsort``."""
    key = (
        rows.astype(np.int64) * len(rows) + np.unique(distance, return_inverse=True)[1]
    )
    return np.argsort(
        np.unique(key, return_inverse=True)[1] * (columns.max(initial=0) + 1) + columns
    )


def _as_doubles(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Copy the given rows as float64. Vectors may be stored as float32, but all arithmetic uses float64."""
    return vectors.take(rows, axis=0).astype(np.float64, copy=False)


class Shortlist:
    """Finds the nearest points of each query. Ties are broken by the lowest row index in ``points``.

    Pairs are prefiltered with fast but inexact matrix products, allowing for rounding error, and exact
    distances are computed for the few pairs that remain. ``radius`` is an upper bound on each query's k-th
    distance and is tightened during the search.
    """

    def __init__(self, queries, points, k, radius, rule: Rule, folds=None):
        self.queries = queries
        self.points = points
        self.k = k
        self.radius = radius
        self._rule, self._folds = rule, folds
        self._scale = np.array(rule.scale or 1.0)
        self._pending = [(np.zeros(0, np.int32), np.zeros(0, np.int32))]
        self._room = _PENDING_VALUES

    def search(self) -> tuple[np.ndarray, ...]:
        """Return the query index, point index, distance and rank of every neighbour."""
        num_points, num_dims = self.points.shape
        depth = max(
            0, (min(num_points, len(self.queries)) // _LEAF_POINTS).bit_length() - 1
        )
        tie_breakers = np.arange(num_points)
        rule = self._rule
        tree = split_tree.fit(
            self.points.ravel(),
            np.full(num_points, num_dims),
            tie_breakers,
            depth,
            rule.scale,
        )
        points_by_leaf = group_indices_by_value(
            split_tree.locate(tree, self.points, tie_breakers)
        )
        query_leaves = split_tree.locate(tree, self.queries, 0)
        for leaf, rows in group_indices_by_value(query_leaves).items():
            self._screen(rows, points_by_leaf[leaf])
        for leaf, rows in split_tree.find_cells_within_radius(
            tree, self.queries, self.radius, rule.reach, rule.scale
        ):
            self._screen(rows[query_leaves[rows] != leaf], points_by_leaf[leaf])
        return self._settle()

    def _screen(self, rows, columns) -> None:
        rows_per_tile = _TILE_PAIRS // min(len(columns), _TILE_POINTS)
        for column_start in range(0, len(columns), _TILE_POINTS):
            for row_start in range(0, len(rows), rows_per_tile):
                self._screen_tile(
                    rows[row_start : row_start + rows_per_tile],
                    columns[column_start : column_start + _TILE_POINTS],
                )
                if self._room < 0:
                    self._settle()

    def _screen_tile(self, rows, columns) -> None:
        queries = _as_doubles(self.queries, rows)
        points = _as_doubles(self.points, columns)
        for vectors in (queries, points):
            vectors -= self.points[columns[0]]
            if self._rule.scale:
                vectors /= np.sqrt(self._scale)
        query_norms = np.einsum("ij,ij->i", queries, queries)
        point_norms = np.einsum("ij,ij->i", points, points)
        error = (
            1e-14 * (points.shape[1] + 8) * (query_norms + point_norms.max()) + 1e-300
        )
        # Each score is the squared distance minus the query's squared norm.
        scores = queries @ (-2 * points.T)
        scores += point_norms
        is_candidate = ~(scores > (self.radius[rows] - query_norms + error)[:, None])

        to_tighten = np.flatnonzero(
            is_candidate.sum(axis=1, dtype=np.uint16) > 2 * self.k[rows] + 2
        )
        if len(to_tighten):
            kth_bound = (
                self._kth_score(
                    scores[to_tighten], rows[to_tighten], columns, error[to_tighten]
                )
                + error[to_tighten]
            )
            self.radius[rows[to_tighten]] = np.fmin(
                self.radius[rows[to_tighten]], kth_bound + query_norms[to_tighten]
            )
            is_candidate[to_tighten] &= ~(
                scores[to_tighten] > (kth_bound + error[to_tighten])[:, None]
            )
        tile_rows, tile_columns = np.divmod(np.flatnonzero(is_candidate), len(columns))
        self._pending.append(
            (rows[tile_rows].astype(np.int32), columns[tile_columns].astype(np.int32))
        )
        self._room -= len(tile_rows) * points.shape[1]

    def _kth_score(self, scores, rows, columns, error) -> np.ndarray:
        if self._folds:
            scores[self._folds[0][rows, None] == self._folds[1][columns]] = np.inf
        scores.sort(axis=1)
        target_rank = self.k[rows] - 1
        if self._rule.ties == "rows":
            return scores[np.arange(len(rows)), target_rank]
        # Only scores that differ by more than their rounding error are guaranteed to be distinct distances.
        dense_ranks = (np.diff(scores, axis=1) > 2 * error[:, None]).cumsum(
            axis=1, dtype=np.int16
        )
        position = (dense_ranks < target_rank[:, None]).sum(axis=1) + (target_rank > 0)
        found = position < len(columns)
        return np.where(found, scores[np.arange(len(rows)), position * found], np.inf)

    def _measure(self, rows, columns) -> np.ndarray:
        """Compute exact distances in batches to bound memory, since each pair needs a copy of both vectors."""
        distance = np.empty(len(rows))
        batch_size = max(1, _MEASURED_VALUES // self.points.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            differences = _as_doubles(self.queries, rows[batch]) - _as_doubles(
                self.points, columns[batch]
            )
            # Use cumsum because NumPy's sum does not add in index order, and ties depend on bit-exact results.
            distance[batch] = (differences**2 / self._scale).cumsum(axis=1)[:, -1]
        return distance

    def _settle(self) -> tuple[np.ndarray, ...]:
        """Reduce the pending pairs to each query's top k. Queries are batched because ranking allocates many arrays."""
        rows, columns = map(np.concatenate, zip(*self._pending, strict=True))
        self._pending.clear()
        end_offsets = np.bincount(rows).cumsum()
        batch_boundaries = end_offsets[
            np.flatnonzero(np.diff(end_offsets // _RANKED_PAIRS))
        ]
        ranked_batches = [
            self._rank(rows[batch], columns[batch])
            for batch in np.split(np.argsort(rows), batch_boundaries)
        ]

        rows, columns, distance, rank = map(
            np.concatenate, zip(*ranked_batches, strict=True)
        )
        self._pending, self._room = [(rows, columns)], _PENDING_VALUES + len(
            rows
        ) * self.points.shape[1]
        return rows, columns, distance, rank

    def _rank(self, rows, columns) -> tuple[np.ndarray, ...]:
        distance = self._measure(rows, columns)
        is_eligible = distance <= self.radius[rows]
        if self._folds:
            is_eligible &= self._folds[0][rows] != self._folds[1][columns]
        indices = np.flatnonzero(is_eligible)
        indices = indices[
            _argsort_candidates(rows[indices], distance[indices], columns[indices])
        ]
        if self._rule.ties == "collapse":
            is_duplicate = (rows[indices[1:]] == rows[indices[:-1]]) & (
                distance[indices[1:]] == distance[indices[:-1]]
            )
            indices = np.delete(indices, np.flatnonzero(is_duplicate) + 1)
        rank = np.arange(1, len(indices) + 1) - np.searchsorted(
            rows[indices], rows[indices]
        )
        in_top_k = rank <= self.k[rows[indices]]
        indices, rank = indices[in_top_k], rank[in_top_k]

        rows = rows[indices]
        columns = columns[indices]
        distance = distance[indices]
        is_kth = rank == self.k[rows]
        self.radius[rows[is_kth]] = distance[is_kth]
        return rows, columns, distance, rank.astype(np.int32)
