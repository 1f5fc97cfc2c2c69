"""Exact k-nearest-neighbour join by great-circle distance.

A fixed-grid join compares all pairs within a cell, which is quadratic in dense areas. Instead, sites
and probes (query points) are range-partitioned along a Z-order curve into equal-sized slices. Each
probe searches its own slice to get a search radius, and is then sent to the few other slices within
that radius (based on Xie et al., "Simba", 2016). Both phases traverse bounding-box trees, so a probe
is compared with a few dozen sites regardless of their density or distance.
A group contained in a single slice is resolved in the first phase and is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millage.functions import geo
from millage.operators.joins import broadcast_if_small, lookup_join, union_all
from millage.operators.nearest_in_slice import (
    Z_ORDER_CELL_M,
    make_local_search,
    make_cross_slice_search,
)
from millage.operators.ordered import top_k
from millage.operators.tasks import apply_to_slices, compute_task_count
from millage.sources.scratch import checkpoint

POINTS_PER_SLICE = 250_000
SLICES_PER_BOX = 32

_COORDINATE_COLUMNS = ("latitude", "longitude")
_AXES = ("x", "y", "z")


def find_nearest_sites(
    probes: DataFrame,
    sites: DataFrame,
    k: int,
    by: Sequence[str] = (),
    within_m: int = geo.MAX_DISTANCE_M,
    points_per_slice: int = POINTS_PER_SLICE,
) -> DataFrame:
    """For each distinct probe, find the ``k`` nearest sites within ``within_m`` metres that match it on ``by``.

    Both inputs have ``latitude`` and ``longitude``; rows missing either are ignored. Sites also
    have a ``site`` column, a scalar or a struct of scalars, whose sort order breaks ties. The result
    has the probe's ``by``, ``latitude`` and ``longitude``, and ``nearest``: a sorted and possibly
    empty array of ``struct<distance_m, site>``, with great-circle distances in whole metres.
    The ``by`` columns must be strings, integers or booleans.
    """
    probe_keys = [*by, *_COORDINATE_COLUMNS]
    points = checkpoint(_deduplicate_points(probes, sites, k, by))
    num_slices = compute_task_count(points, points_per_slice)
    # Cartesian coordinates are larger than latitude/longitude and do not compress, so recompute them after the shuffle.
    cartesian_cols = geo.to_cartesian(*_COORDINATE_COLUMNS)
    sliced = (
        points.select("*", *cartesian_cols)
        .selectExpr(*points.columns, f"{_z_order_sql('0')} AS curve")
        .repartitionByRange(num_slices, *by, "curve", *_COORDINATE_COLUMNS)
        .select("*", *cartesian_cols, F.spark_partition_id().alias("slice"))
    )
    result_template = sliced.selectExpr(
        "*", "array(struct(0L AS distance_m, site)) AS nearest"
    )

    # Slice boundaries are sampled, so checkpoint the result to keep them consistent for all downstream steps.
    local_schema = result_template.selectExpr(
        *sliced.columns, "true AS at_border", "nearest"
    ).schema.toNullable()
    local_results = checkpoint(
        sliced.mapInArrow(make_local_search(k, by, within_m), local_schema)
    )
    resolved = local_results.filter("NOT at_border")
    unresolved = local_results.filter("at_border AND NOT is_site")
    sites = local_results.filter("is_site").select(*sliced.columns)

    # A site up to half a metre beyond the k-th distance rounds to the same value and may win the tie-break.
    radius = (
        f"coalesce(get(nearest, {k - 1:d}).distance_m, {within_m:d}) + 0.501D AS radius"
    )
    candidates = _find_candidate_slices(
        unresolved.selectExpr(*probe_keys, *_AXES, "slice", radius),
        sites,
        k,
        by,
        num_slices,
    )
    cross_slice_input = union_all([sites, candidates])
    cross_slice_results = apply_to_slices(
        cross_slice_input,
        "slice",
        num_slices,
        make_cross_slice_search(k, by, within_m),
        result_template.schema,
    )
    return (
        union_all([unresolved, cross_slice_results])
        .groupBy(*probe_keys)
        .agg(
            F.expr(
                f"slice(sort_array(flatten(collect_list(nearest))), 1, {k:d}) AS nearest"
            )
        )
        .union(resolved.select(*probe_keys, "nearest"))
    )


def _deduplicate_points(
    probes: DataFrame, sites: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Keep one probe and the first ``k`` sites per group and location; later sites can never be in the top ``k``."""
    points = union_all(
        [
            sites.selectExpr(*by, *_COORDINATE_COLUMNS, "site", "true AS is_site"),
            probes.selectExpr(*by, *_COORDINATE_COLUMNS, "false AS is_site"),
        ]
    )
    return (
        top_k(
            points.dropna(subset=_COORDINATE_COLUMNS),
            [*by, *_COORDINATE_COLUMNS, "is_site"],
            ["site"],
            k,
            "copy",
        )
        .filter("is_site OR copy = 1")
        .drop("copy")
    )


def _find_candidate_slices(
    probes: DataFrame, sites: DataFrame, k: int, by: Sequence[str], num_slices: int
) -> DataFrame:
    """Pair each probe with every slice, other than its own, that may contain a site within its radius."""
    extents = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in (*_AXES, "curve")
        for agg in ("min", "max")
    ]
    within_radius = (
        _length("greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)") + " <= radius"
    )
    # If a probe's own slice has too few sites, the closest bounding box with at least k sites bounds its radius.
    max_distance = _length("greatest({axis} - min_{axis}, max_{axis} - {axis})")
    min_radius = F.min(
        F.expr(f"if(sites < {k:d}, radius, least(radius, {max_distance} + 1.001D))")
    )

    span = SLICES_PER_BOX
    while span < num_slices:
        span *= SLICES_PER_BOX
    # Z-order is monotonic along each axis, so two opposite corners of a sphere's bounding box bound its Z-order range.
    candidates = probes.selectExpr(
        "*",
        f"{_z_order_sql('-radius')} AS curve_from",
        f"{_z_order_sql('radius')} AS curve_to",
        f"slice DIV {span} AS box",
    )
    while span := span // SLICES_PER_BOX:
        boxes = broadcast_if_small(
            sites.groupBy(*by, F.expr(f"slice DIV {span} AS child"))
            .agg(F.expr("count(*) AS sites"), *extents)
            .selectExpr("*", f"child DIV {SLICES_PER_BOX} AS box")
        )
        candidates = (
            lookup_join(candidates, boxes, [*by, "box"], "inner")
            .filter(
                f"min_curve <= curve_to AND max_curve >= curve_from AND {within_radius}"
            )
            .filter("child <> slice" if span == 1 else "true")
            .withColumn(
                "radius", min_radius.over(Window.partitionBy(*by, *_COORDINATE_COLUMNS))
            )
            .filter(within_radius)
            .selectExpr(*probes.columns, "curve_from", "curve_to", "child AS box")
        )
    return candidates.selectExpr(
        *by,
        *_COORDINATE_COLUMNS,
        *_AXES,
        "false AS is_site",
        f"{_z_order_sql('0')} AS curve",
        "int(box) AS slice",
    )


def _z_order_sql(shift: str) -> str:
    """Return SQL for the Z-order value of a point offset by ``shift`` metres along each axis."""
    grid_coords = (f"floor(({axis} + {shift}) / {Z_ORDER_CELL_M})" for axis in _AXES)
    cells = (
        f"least(greatest({coord} + {2**20}, 0), {2**21 - 1})" for coord in grid_coords
    )
    # Parsing a number's binary digits as octal spaces its bits three apart for interleaving.
    return " + ".join(
        f"{2**bit_offset} * bigint(conv(bin({cell}), 8, 10))"
        for bit_offset, cell in enumerate(cells)
    )


def _length(component_template: str) -> str:
    return f"sqrt({' + '.join(f'pow({component_template.format(axis=axis)}, 2)' for axis in _AXES)})"
