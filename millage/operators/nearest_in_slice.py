"""Task-level search for the nearest-neighbour join, run on a single slice of bounded size.

Sites are sorted in Z-order, so consecutive sites are spatially close, and the bounding boxes of
blocks of 1, 4, 16, ... sites form a tree. Tree traversal is vectorized across probes.
Candidates are compared by a single *sort key*, with the distance in the high bits and the site's
tie-break rank in the low bits. Pruning therefore works even in dense clusters where all distances
round to the same value. The results are several times larger than the slice, so they are yielded in chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millage.functions.geo import EARTH_RADIUS_M
from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

# Cell size in metres at which three coordinates just fit in a 64-bit Z-order value.
Z_ORDER_CELL_M = 8

_FINE_BITS = 10
_FAN_OUT = 4
_RANK_STRIDE = 2**32

# Search probes in batches so that the working arrays fit in the CPU cache.
_PROBE_BATCH_SIZE = 1024
_POINT_BATCH_SIZE = 4096


class _TreeLevel(NamedTuple):
    """Bounding boxes for each block of ``span`` sites, with the lowest and k-th lowest rank in each."""

    span: int
    low: np.ndarray
    high: np.ndarray
    first_rank: np.ndarray
    kth_rank: np.ndarray


class _Probes(NamedTuple):
    """Each probe's coordinates (``place``), its group's site range (``start:stop``) and insertion index (``spot``)."""

    place: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    spot: np.ndarray


def make_local_search(
    k: int, by: Sequence[str], within_m: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that yields a slice's probes with their ``nearest`` sites, plus the sites other slices may need.

    Slices are range-partitioned on ``by``, so only the first and last group can extend into another slice. Their
    points are flagged ``at_border``. Probes in all other groups are fully resolved here, and their sites are dropped.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = _combine_batches(batches)
        if points is None:
            return
        points = _sort_by_z_order(points, by)
        group_ids = _assign_group_ids(points, by)
        points = points.append_column(
            "at_border", [(group_ids == group_ids[0]) | (group_ids == group_ids[-1])]
        )
        for chunk in _with_nearest(points, group_ids, k, within_m):
            yield from chunk.filter(
                pc.or_(chunk["at_border"], pc.invert(chunk["is_site"]))
            ).to_batches()

    return search


def make_cross_slice_search(
    k: int, by: Sequence[str], within_m: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that returns the probes sent to a slice with their ``nearest`` sites in that slice."""

    def search(points: pa.Table) -> pa.Table:
        points = _sort_by_z_order(points, by)
        chunks = _with_nearest(points, _assign_group_ids(points, by), k, within_m)
        return pa.concat_tables(
            chunk.filter(pc.invert(chunk["is_site"])) for chunk in chunks
        )

    return search


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """Return a single-chunk table, or None if empty. Reordering multiple chunks would hold three copies in memory."""
    non_empty = [batch for batch in batches if len(batch)]
    return pa.Table.from_batches(non_empty).combine_chunks() if non_empty else None


def _sort_by_z_order(points: pa.Table, by: Sequence[str]) -> pa.Table:
    sort_keys = points.select([*by, "curve"]).append_column(
        "fine", [_z_order_within_cell(points)]
    )
    return points.take(_spark_sort_indices(sort_keys))


def _with_nearest(
    points: pa.Table, group_ids: np.ndarray, k: int, within_m: int
) -> Iterator[pa.Table]:
    """Yield the points in chunks, adding each probe's ``nearest`` sites within its group. Sites get an empty list."""
    # Arrow's memory pool retains the memory freed after sorting; release it so that NumPy can use it.
    pa.default_memory_pool().release_unused()
    is_site = points["is_site"].to_numpy()
    coords = np.column_stack([points[axis].to_numpy() for axis in "xyz"])

    sites = points["site"].filter(is_site).combine_chunks()
    rank_order = _spark_sort_indices(pa.table({"site": sites}).flatten())
    levels = _build_tree_levels(coords[is_site], np.argsort(rank_order), k)

    site_group_ids = group_ids[is_site]
    insertion_idx = np.cumsum(is_site)
    for offset in range(0, len(points), _POINT_BATCH_SIZE):
        chunk = points.slice(offset, _POINT_BATCH_SIZE)
        probe_idx = offset + np.flatnonzero(~is_site[offset : offset + len(chunk)])
        start, stop = (
            np.searchsorted(site_group_ids, group_ids[probe_idx], side)
            for side in ("left", "right")
        )
        probes = _Probes(coords[probe_idx], start, stop, insertion_idx[probe_idx])
        batches = zip(
            *(
                np.array_split(field, len(start) // _PROBE_BATCH_SIZE + 1)
                for field in probes
            ),
            strict=True,
        )
        counts, keys = zip(
            *(_search_tree(levels, _Probes(*batch), k, within_m) for batch in batches),
            strict=True,
        )

        distances, ranks = np.divmod(np.concatenate(keys), _RANK_STRIDE)
        neighbours = pa.StructArray.from_arrays(
            [distances, sites.take(rank_order[ranks])], ["distance_m", "site"]
        )
        list_sizes = np.zeros(len(chunk), dtype=np.int64)
        list_sizes[probe_idx - offset] = np.concatenate(counts)
        yield chunk.append_column(
            "nearest",
            pa.ListArray.from_arrays(np.append(0, np.cumsum(list_sizes)), neighbours),
        )


def _z_order_within_cell(points: pa.Table) -> np.ndarray:
    """Compute centimetre-resolution Z-order values within each cell to preserve locality in dense clusters."""
    z_order = np.zeros(len(points), dtype=np.int64)
    for axis, name in enumerate("xyz"):
        grid_coords = (
            points[name].to_numpy() / Z_ORDER_CELL_M % 1 * 2**_FINE_BITS
        ).astype(np.int64)
        for bit in range(_FINE_BITS):
            z_order |= ((grid_coords >> bit) & 1) << (3 * bit + axis)
    return z_order


def _spark_sort_indices(table: pa.Table) -> np.ndarray:
    """Return the indices that sort the rows by all columns in Spark's default order (ascending, nulls first)."""
    keys = [(position, "ascending") for position in range(table.num_columns)]
    return pc.sort_indices(table, keys, null_placement="at_start").to_numpy()


def _assign_group_ids(points: pa.Table, by: Sequence[str]) -> np.ndarray:
    is_group_start = np.zeros(len(points), dtype=bool)
    for name in by:
        codes = pc.rank(points[name], tiebreaker="dense").to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    return np.cumsum(is_group_start)


def _build_tree_levels(
    coords: np.ndarray, ranks: np.ndarray, k: int
) -> list[_TreeLevel]:
    """Build the bounding-box tree levels, ordered from the root's children down to individual sites."""
    levels, span = [], 1
    while span <= len(ranks):
        starts = np.arange(0, len(ranks), span)
        box_ranks = np.sort(
            np.pad(ranks, (0, -len(ranks) % span), constant_values=len(ranks)).reshape(
                -1, span
            )
        )
        low = np.minimum.reduceat(coords, starts)
        high = np.maximum.reduceat(coords, starts)
        levels.insert(
            0,
            _TreeLevel(
                span, low, high, box_ranks[:, 0], box_ranks[:, min(k, span) - 1]
            ),
        )
        span *= _FAN_OUT
    return levels


def _search_tree(
    levels: list[_TreeLevel], probes: _Probes, k: int, within_m: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the neighbour count per probe and the neighbours' sort keys, ordered by probe and then by key."""
    upper_bounds = _initial_upper_bounds(levels, probes, k, within_m)
    # Candidate (probe, box) pairs, where the box may still contain one of the probe's nearest sites.
    probe_idx = np.flatnonzero(probes.start < probes.stop)
    box_idx = keys = np.zeros_like(probe_idx)
    for level in levels:
        probe_idx, box_idx = (
            np.repeat(probe_idx, _FAN_OUT),
            (box_idx[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel(),
        )
        first_site = box_idx * level.span
        group_overlap = np.minimum(
            probes.stop[probe_idx], first_site + level.span
        ) - np.maximum(probes.start[probe_idx], first_site)
        probe_idx, box_idx, group_overlap = (
            arr[group_overlap > 0] for arr in (probe_idx, box_idx, group_overlap)
        )

        coords = probes.place.take(probe_idx, axis=0)
        below = level.low.take(box_idx, axis=0) - coords
        above = coords - level.high.take(box_idx, axis=0)
        if level.span >= k:
            # A full box within the probe's group has at least k sites, so its farthest corner gives an upper bound.
            is_full = group_overlap == level.span
            np.minimum.at(
                upper_bounds,
                probe_idx[is_full],
                _encode_sort_key(np.minimum(below, above), level.kth_rank[box_idx])[
                    is_full
                ],
            )
        keys = _encode_sort_key(
            np.maximum(np.maximum(below, above), 0), level.first_rank[box_idx]
        )
        within_bound = keys <= upper_bounds[probe_idx]
        probe_idx, box_idx, keys = (
            probe_idx[within_bound],
            box_idx[within_bound],
            keys[within_bound],
        )

    is_top_k = np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx) < k
    return (
        np.bincount(probe_idx[is_top_k], minlength=len(upper_bounds)),
        keys[np.lexsort([keys, probe_idx])][is_top_k],
    )


def _initial_upper_bounds(
    levels: list[_TreeLevel], probes: _Probes, k: int, within_m: int
) -> np.ndarray:
    """Compute an upper bound on the sort key of each probe's k-th nearest site from adjacent sites in Z-order."""
    upper_bounds = np.full(len(probes.place), (within_m + 1) * _RANK_STRIDE - 1)
    window_size = 3 * k
    eligible = np.flatnonzero(probes.stop - probes.start >= window_size)
    if len(eligible):
        leaves = levels[-1]
        adjacent_idx = np.clip(
            probes.spot - window_size // 2, probes.start, probes.stop - window_size
        )[eligible, None] + np.arange(window_size)
        keys = _encode_sort_key(
            leaves.low[adjacent_idx] - probes.place[eligible, None],
            leaves.first_rank[adjacent_idx],
        )
        upper_bounds[eligible] = np.minimum(
            upper_bounds[eligible], np.sort(keys)[:, k - 1]
        )
    return upper_bounds


def _encode_sort_key(offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    chord = np.sqrt(offsets[..., 0] ** 2 + offsets[..., 1] ** 2 + offsets[..., 2] ** 2)
    arc = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_M), 1))
    return (arc + 0.5).astype(np.int64) * _RANK_STRIDE + ranks
