"""Compute one tile of the Jaccard join's matrix product by multiplying two row blocks within a task."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ordermill.llm.hashing import find_run_starts

_PANEL_COLUMNS = 512


def find_links_in_tile(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Return the ``node``, component ``root`` and ``n_links`` of each linked row in the tile.

    If the tile spans two different blocks, only cross-block pairs are compared.
    """
    nodes, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "size", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    overlap = count_overlaps(
        [np.frombuffer(row, np.int64) for row in tile["columns"].to_pylist()],
        left,
        right,
    )

    union = sizes[left, None] + sizes[right] - overlap
    left_idx, right_idx = np.nonzero(
        min_similarity.denominator * overlap >= min_similarity.numerator * union
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[left[left_idx], right[right_idx]] = adjacency[
        right[right_idx], left[left_idx]
    ] = True
    np.fill_diagonal(adjacency, False)
    n_links = adjacency @ copies
    return pa.table(
        {
            "node": nodes,
            "root": nodes[_find_component_roots(adjacency)],
            "n_links": n_links,
        }
    ).filter(n_links > 0)


def count_overlaps(
    rows: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the columns that each ``left`` row shares with each ``right`` row.

    Columns must be distinct within a row. The non-empty columns are mapped to dense indices and
    split into panels, whose products are summed.
    """
    columns = np.concatenate(rows)
    sort_order = np.argsort(columns, kind="stable")
    row_indices = np.repeat(np.arange(len(rows)), [len(row) for row in rows])[
        sort_order
    ]
    starts = find_run_starts(columns[sort_order])
    column_indices = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(columns))
    )

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start, stop in pairwise([*starts[::_PANEL_COLUMNS], len(columns)]):
        panel = np.zeros((len(rows), _PANEL_COLUMNS), np.float32)
        panel[row_indices[start:stop], column_indices[start:stop] % _PANEL_COLUMNS] = 1
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
