"""A balanced k-d tree that partitions space into cells for the k-NN join.

A tree is an array of splits in heap order; its leaves are the cells, numbered from 0. A split orders vectors
by number of dimensions, then by one coordinate, then by a tie-breaker, so that it halves any set evenly.
"""

from collections.abc import Iterator

import numpy as np

SPLIT_DTYPE = np.dtype(
    [("length", "i4"), ("axis", "i4"), ("value", "f8"), ("tie", "i4")]
)

_SPREAD_SAMPLE_SIZE = 64


def fit(
    values: np.ndarray, lengths: np.ndarray, tie_breakers: np.ndarray, depth: int, scale
) -> np.ndarray:
    """Build ``depth`` levels of median splits on the highest-variance axis, from vectors flattened into ``values``."""
    tree = np.zeros(2**depth - 1, SPLIT_DTYPE)
    offsets = np.cumsum(lengths) - lengths
    rows_by_node = {0: np.arange(len(lengths))}
    for node in range(len(tree)):
        rows = rows_by_node.pop(node, ())
        if len(rows) == 0:
            continue
        median_index = (len(rows) - 1) // 2
        node_lengths = lengths[rows]
        split_length = np.partition(node_lengths, median_index)[median_index]
        matching_offsets = offsets[rows[node_lengths == split_length]]
        variance = values[
            matching_offsets[:: len(matching_offsets) // _SPREAD_SAMPLE_SIZE + 1, None]
            + np.arange(split_length)
        ].var(axis=0)
        axis = np.argmax(variance if scale is None else variance / scale)

        # Complex numbers act as a composite sort key: they sort by real part, then by imaginary part.
        keys = np.where(node_lengths < split_length, -np.inf, np.inf).astype(complex)
        keys.real[node_lengths == split_length] = values[matching_offsets + axis]
        keys.imag = tie_breakers[rows]
        order = np.argpartition(keys, median_index)
        tree[node] = (
            split_length,
            axis,
            keys[order[median_index]].real,
            keys[order[median_index]].imag,
        )
        rows_by_node[2 * node + 1], rows_by_node[2 * node + 2] = np.split(
            rows[order], [median_index + 1]
        )
    return tree


def attach_subtrees(top_tree: np.ndarray, subtrees: np.ndarray) -> np.ndarray:
    """Merge ``top_tree`` and ``subtrees`` into one tree. Row i of ``subtrees`` is the subtree of cell i."""
    levels = range(subtrees.shape[1].bit_length())
    return np.concatenate(
        [top_tree, *(subtrees[:, 2**n - 1 : 2 ** (n + 1) - 1].ravel() for n in levels)]
    )


def locate(tree: np.ndarray, vectors: np.ndarray, tie_breakers) -> np.ndarray:
    """Return the cell id for each row of ``vectors``."""
    num_vectors, length = vectors.shape
    nodes = np.zeros(num_vectors, np.int32)
    rows = np.arange(num_vectors)
    for _ in range(len(tree).bit_length()):
        split_length = tree["length"][nodes]
        split_value = tree["value"][nodes]
        value = vectors[rows, np.minimum(tree["axis"][nodes], length - 1)]
        above_split = (value > split_value) | (
            (value == split_value) & (tie_breakers > tree["tie"][nodes])
        )
        nodes = (
            2 * nodes
            + 1
            + np.where(split_length == length, above_split, length > split_length)
        )
    return nodes - len(tree)


def find_cells_within_radius(
    tree: np.ndarray,
    vectors: np.ndarray,
    radius: np.ndarray,
    radius_fraction: float,
    scale,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell with the indices of the vectors within ``radius_fraction * radius`` of it.

    The caller may shrink ``radius`` in place during iteration. Rounding and overflow err towards false positives.
    """
    num_vectors, length = vectors.shape
    radius_fraction *= 1 + 1e-9
    stack = [(0, np.arange(num_vectors), np.zeros(num_vectors), {})]
    while stack:
        node, rows, min_distance, bounding_box = stack.pop()
        if node >= len(tree):
            yield node - len(tree), rows
            continue
        split_length, axis, split_value, _ = tree[node].item()
        if split_length != length:
            stack.append(
                (
                    2 * node + 1 + (length > split_length),
                    rows,
                    min_distance,
                    bounding_box,
                )
            )
            continue
        value = vectors[rows, axis].astype(np.float64, copy=False)
        divisor = scale[axis] if scale else 1.0
        low, high = bounding_box.get(axis, (-np.inf, np.inf))
        axis_distance = (value - value.clip(low, high)) ** 2 / divisor
        limit = radius_fraction * radius[rows]
        for child, interval in enumerate(
            [(low, split_value), (split_value, high)], start=2 * node + 1
        ):
            child_distance = min_distance + (
                (value - value.clip(*interval)) ** 2 / divisor - axis_distance
            )
            in_range = np.flatnonzero(~(child_distance > limit))
            if len(in_range):
                stack.append(
                    (
                        child,
                        rows[in_range],
                        child_distance[in_range],
                        {**bounding_box, axis: interval},
                    )
                )
