"""Computes one tile of the product of a sparse binary matrix and its transpose within a single task."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from playlake.llm.arrays import (
    iter_equal_runs,
    lengths_to_offsets,
    chunk_by_weight,
    element_indices,
)

EDGE_SCHEMA = "node long, parent long, n_links long"

# Dense multiplication is cheaper for columns that contribute to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 256
_PANEL_COLUMNS = 2048
_PAIRS_PER_BATCH = 2**20


class IncidenceMatrix(NamedTuple):
    """A sparse binary matrix with ``height`` rows, in coordinate (COO) format sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def within(self, column_mask: np.ndarray) -> Self:
        """Select the columns in ``column_mask`` and reindex them from zero."""
        entry_mask = column_mask[self.columns]
        return self._replace(
            rows=self.rows[entry_mask],
            columns=(np.cumsum(column_mask) - 1)[self.columns[entry_mask]],
        )


def find_tile_edges(block_pair: tuple, tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link rows across the two blocks in ``block_pair``, which may be the same, by Jaccard similarity.

    Matching pairs are aggregated within the task. Each linked row is returned with the smallest row id in its
    tile-local connected component and the number of documents represented by its neighbours.
    """
    tile = tile.sort_by("is_second")
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("row_id", "size", "copies")
    )
    split = len(ids) - int(tile["is_second"].to_numpy().sum())
    shingles = tile["shingles"].combine_chunks().flatten().to_numpy()
    order = np.argsort(shingles)
    rows = np.repeat(np.arange(len(ids)), sizes)[order]
    columns = lengths_to_offsets(np.diff(shingles[order]) != 0)

    offset = 0 if block_pair[0] == block_pair[1] else split
    first = IncidenceMatrix(rows[rows < split], columns[rows < split], split)
    second = IncidenceMatrix(
        rows[rows >= offset] - offset, columns[rows >= offset], len(ids) - offset
    )
    is_shared = np.bincount(columns) > 1
    overlaps = overlap_counts(first.within(is_shared), second.within(is_shared))

    # Jaccard similarity is at least p/q if and only if overlap >= p/(p+q) * (sum of the two set sizes).
    p, q = threshold.as_integer_ratio()
    left, right = np.nonzero(
        overlaps * (p + q) >= p * (sizes[:split, None] + sizes[None, offset:])
    )
    in_upper_triangle = left < right + offset
    left = left[in_upper_triangle]
    right = right[in_upper_triangle] + offset

    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    edges = {
        "node": ids,
        "parent": _min_component_ids(ids, left, right),
        "n_links": link_counts.astype(np.int64),
    }
    return pa.table({name: values[link_counts > 0] for name, values in edges.items()})


def overlap_counts(first: IncidenceMatrix, second: IncidenceMatrix) -> np.ndarray:
    """Compute ``first @ second.T``, the number of columns shared by each pair of rows."""
    num_columns = 1 + max(first.columns.max(initial=0), second.columns.max(initial=0))
    pair_counts = np.bincount(first.columns, minlength=num_columns) * np.bincount(
        second.columns, minlength=num_columns
    )
    is_dense = pair_counts > _DENSITY_THRESHOLD * first.height * second.height
    overlaps = np.zeros((first.height, second.height), np.int64)
    for column_mask, add_overlaps in (
        (is_dense, _add_dense_overlaps),
        ((pair_counts > 0) & ~is_dense, _add_sparse_overlaps),
    ):
        if column_mask.any():
            add_overlaps(
                overlaps, first.within(column_mask), second.within(column_mask)
            )
    return overlaps


def _add_sparse_overlaps(
    overlaps: np.ndarray, first: IncidenceMatrix, second: IncidenceMatrix
) -> None:
    """Increment ``overlaps`` in place for each pair of entries that share a column."""
    column_offsets = lengths_to_offsets(np.bincount(second.columns))
    match_counts = np.diff(column_offsets)[first.columns]
    for batch in chunk_by_weight(match_counts, _PAIRS_PER_BATCH):
        entry_idx, positions = element_indices(match_counts[batch])
        matched_rows = second.rows[
            column_offsets[first.columns[batch][entry_idx]] + positions
        ]
        flat_idx = first.rows[batch][entry_idx] * second.height + matched_rows
        overlaps += np.bincount(flat_idx, minlength=overlaps.size).reshape(
            overlaps.shape
        )


def _add_dense_overlaps(
    overlaps: np.ndarray, first: IncidenceMatrix, second: IncidenceMatrix
) -> None:
    """Add products of dense column panels to ``overlaps``. Both matrices must have entries in every column."""

    def iter_panels(matrix: IncidenceMatrix) -> Iterator[np.ndarray]:
        for run in iter_equal_runs(matrix.columns // _PANEL_COLUMNS):
            columns = matrix.columns[run] % _PANEL_COLUMNS
            panel = np.zeros((matrix.height, columns[-1] + 1), np.float32)
            panel[matrix.rows[run], columns] = 1
            yield panel

    for left, right in zip(iter_panels(first), iter_panels(second), strict=True):
        overlaps += (left @ right.T).astype(np.int64)


def _min_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's connected component, given edges between ``left`` and ``right``."""
    id_order = np.argsort(ids)
    ranks = np.argsort(id_order)
    left = ranks[left]
    right = ranks[right]
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return ids[id_order[roots[ranks]]]
