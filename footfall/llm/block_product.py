"""Per-task kernel of the Jaccard join: multiply two row blocks of the incidence matrix."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from footfall.llm.texts import RaggedArray
from footfall.operators.components import local_connected_components

EDGES = "a bigint, b bigint"
PAIRS = f"{EDGES}, overlap bigint, jaccard double"

# Number of shared columns per dense matrix multiplication.
PANEL_COLUMNS = 2048


def similar_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return pairs of `in_left` and `in_right` rows whose `shingles` meet the Jaccard threshold."""
    left, right = (tile.filter(tile[side]) for side in ("in_left", "in_right"))
    left_sets, right_sets = (
        RaggedArray.of_lists(t["shingles"].combine_chunks()) for t in (left, right)
    )
    numerator, denominator = threshold.as_integer_ratio()

    overlap = overlaps(left_sets, right_sets)
    size_sums = np.add.outer(left_sets.lengths, right_sets.lengths)
    is_distinct = np.not_equal.outer(left["row"].to_numpy(), right["row"].to_numpy())
    i, j = np.nonzero(
        is_distinct & ((denominator + numerator) * overlap >= numerator * size_sums)
    )

    doc_ids = left["doc_id"].to_numpy()[i], right["doc_id"].to_numpy()[j]
    n_shared = overlap[i, j]
    jaccard = n_shared / (size_sums[i, j] - n_shared)
    return pa.table(
        {
            "a": np.minimum(*doc_ids),
            "b": np.maximum(*doc_ids),
            "overlap": n_shared,
            "jaccard": jaccard,
        }
    )


def spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return at most one edge per row, preserving the connected components of `similar_pairs`."""
    pairs = similar_pairs(tile, threshold)
    a = pairs["a"].to_numpy()
    b = pairs["b"].to_numpy()
    ids = np.unique(np.concatenate([a, b]))
    roots = ids[
        local_connected_components(ids.searchsorted(a), ids.searchsorted(b), len(ids))
    ]
    is_leaf = ids != roots
    return pa.table({"a": roots[is_leaf], "b": ids[is_leaf]})


def overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size for every pair of left and right rows.

    Both sides stay sparse. Only their shared columns are densified, one panel at a time.
    """
    counts = np.zeros((len(left), len(right)), np.int64)
    sides = [_sort_by_column(side) for side in (left, right)]
    shared_columns = np.intersect1d(
        *(_deduplicate_sorted(values) for values, _ in sides), assume_unique=True
    )
    for start in range(0, len(shared_columns), PANEL_COLUMNS):
        columns = shared_columns[start : start + PANEL_COLUMNS]
        a, b = (
            _build_dense_panel(*side, height, columns)
            for side, height in zip(sides, counts.shape)
        )
        counts += (a @ b.T).astype(np.int64)
    return counts


def _sort_by_column(rows: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(rows.values)
    return rows.values[order], rows.owners()[order]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _build_dense_panel(
    values: np.ndarray, row_indices: np.ndarray, height: int, columns: np.ndarray
) -> np.ndarray:
    panel_slice = slice(
        values.searchsorted(columns[0]), values.searchsorted(columns[-1], "right")
    )
    column_indices = columns.searchsorted(values[panel_slice])
    is_shared = columns[column_indices] == values[panel_slice]
    panel = np.zeros((height, len(columns)), np.float32)
    panel[row_indices[panel_slice][is_shared], column_indices[is_shared]] = 1
    return panel
