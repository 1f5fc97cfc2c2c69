"""Spatial joins, checked against brute force with slices small enough to exercise every code path."""

import math
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from millage.functions.geo import CITY_BOUNDS
from millage.operators import containment, nearest, proximity, range_sums
from millage.operators.tasks import apply_to_slices
from tests.support import (
    LARGE_DATA_SETTINGS,
    frame,
    in_order,
    great_circle_metres,
    group_by_label,
    rows,
    spark_settings,
    find_connected_components,
)

POLYGON_SCHEMA = "area bigint, polygon_no int, rings array<array<array<double>>>"
EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (-74.0, 40.7),
    (89.9999, 10.0),
    (89.9999, -170.0),
    (1.0, 179.9999),
    (1.0, -179.9999),
    (400.7, 286.0),
]


def is_strictly_inside(x, y, rings):
    x, y, crossings = Fraction(x), Fraction(y), 0
    for ring in rings:
        for (x1, y1), (x2, y2) in pairwise([Fraction(a), Fraction(b)] for a, b in ring):
            is_collinear = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
            if (
                is_collinear
                and min(x1, x2) <= x <= max(x1, x2)
                and min(y1, y2) <= y <= max(y1, y2)
            ):
                return False
            crossings += (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (
                y2 - y1
            )
    return crossings % 2 == 1


def make_star_ring(rng, x, y, radius):
    angles = [2 * math.pi * step / 14 for step in range(14)]
    radii = [radius * rng.uniform(0.5, 1) for _ in angles]
    ring = [
        [float(round(x + r * math.cos(a))), float(round(y + r * math.sin(a)))]
        for a, r in zip(angles, radii)
    ]
    return [*ring, ring[0]]


@pytest.mark.parametrize(
    ("reverse", "max_broadcast_edges"), [(False, 10**6), (True, 0)]
)
def test_containment_matches_exact_geometry(
    spark, monkeypatch, reverse, max_broadcast_edges
):
    monkeypatch.setattr(containment, "MAX_BROADCAST_EDGES", max_broadcast_edges)
    rng = Random(1)
    polygons = [
        (3, 1, [make_star_ring(rng, 0, 0, 14), make_star_ring(rng, 0, 0, 5)]),
        (3, 2, [make_star_ring(rng, -18, 18, 4)]),
        (2, 1, [make_star_ring(rng, 10, 5, 8)]),
        (7, 1, [make_star_ring(rng, 0, 0, 2)]),
    ]
    polygons += [polygons[1], (2, 1, [make_star_ring(rng, 12, 8, 6)])]
    # Integer coordinates put many points exactly on vertices and edges.
    points = [(float(x), float(y)) for x in range(-23, 20) for y in range(-15, 23)]
    expected = [
        (
            x,
            y,
            min(
                (a for a, _, r in polygons if is_strictly_inside(x, y, r)), default=None
            ),
        )
        for x, y in points
    ]
    invalid_points = [(None, 1.0), (1.0, None), (1e300, -1e300)]

    polygon_rows = [
        (area, polygon_no, [ring[::-1] if reverse else ring for ring in rings])
        for area, polygon_no, rings in polygons
    ]
    result = containment.with_containing_area(
        frame(spark, "x double, y double", points + invalid_points),
        frame(spark, POLYGON_SCHEMA, polygon_rows),
        "area",
        "x",
        "y",
    )
    assert rows(result) == in_order(
        expected + [(*point, None) for point in invalid_points]
    )


def generate_points(rng, count):
    """Generate a mix of points: clustered within a few metres, coincident, city-wide and global edge cases."""

    def sample_point():
        spread = rng.choice((0, 2e-5, 2e-5, 2e-3, 0.2))
        return round(40.7 + rng.uniform(-spread, spread), 7), round(
            -74 + rng.uniform(-spread, spread), 7
        )

    return [*EDGE_CASE_POINTS, *(sample_point() for _ in range(count))]


@pytest.mark.parametrize(
    ("k", "within_m", "points_per_slice", "slices_per_box"),
    [
        (5, 30_000_000, 10_000, 32),
        (5, 30_000_000, 60, 4),
        (1, 100, 200, 32),
        (3, 0, 300, 2),
    ],
)
def test_nearest_sites_match_brute_force(
    spark, monkeypatch, k, within_m, points_per_slice, slices_per_box
):
    monkeypatch.setattr(nearest, "SLICES_PER_BOX", slices_per_box)
    rng = Random(k)
    kinds = [None, "rare", *["small"] * 3, *["large"] * 150]
    sites = [
        (rng.choice(kinds), *point, f"s{rng.randrange(10**6)}")
        for point in generate_points(rng, 700)
    ]
    probes = [
        (rng.choice((None, "rare", "small", "large", "large", "absent")), *point)
        for point in generate_points(rng, 500)
    ]

    result = nearest.find_nearest_sites(
        frame(
            spark,
            "kind string, latitude double, longitude double",
            [*probes, ("large", None, 1.0)],
        ),
        frame(
            spark,
            "kind string, latitude double, longitude double, site string",
            [*sites, ("large", 40.7, None, "a")],
        ),
        k,
        ["kind"],
        within_m,
        points_per_slice,
    ).collect()

    def brute_force_nearest(kind, latitude, longitude):
        all_sites = sorted(
            (great_circle_metres(latitude, longitude, lat, lon), name)
            for site_kind, lat, lon, name in sites
            if site_kind == kind
        )
        return [entry for entry in all_sites if entry[0] <= within_m][:k]

    assert len(result) == len(set(probes))
    actual = {row[:3]: [tuple(entry) for entry in row.nearest] for row in result}
    assert actual == {probe: brute_force_nearest(*probe) for probe in probes}


def test_second_pass_searches_only_groups_at_slice_boundaries(spark, monkeypatch):
    rng = Random(2)
    # These names sort differently under case-insensitive, UTF-8 and UTF-16 ordering.
    names = [None, "", "a", "B", "é", "\uff21", "\U0001f3e0"]
    groups = [(name, number) for name in names for number in (None, *range(-5, 6))]
    sites = [
        (*rng.choice(groups), *point, site)
        for site, point in enumerate(generate_points(rng, 900))
    ]
    probes = [(*rng.choice(groups), *point) for point in generate_points(rng, 600)]
    second_pass_calls = []

    def spy_apply_to_slices(points, column, num_slices, *args):
        second_pass_calls.append((points, num_slices))
        return apply_to_slices(points, column, num_slices, *args)

    monkeypatch.setattr(nearest, "apply_to_slices", spy_apply_to_slices)
    schema = "name string, number int, latitude double, longitude double"
    group_cols = ["name", "number"]
    result = nearest.find_nearest_sites(
        frame(spark, schema, probes),
        frame(spark, f"{schema}, site int", sites),
        3,
        group_cols,
        points_per_slice=150,
    ).collect()

    def brute_force_nearest(probe):
        return sorted(
            (great_circle_metres(*probe[2:], *site[2:4]), site[4])
            for site in sites
            if site[:2] == probe[:2]
        )[:3]

    assert len(result) == len(set(probes))
    actual = {row[:4]: [tuple(entry) for entry in row.nearest] for row in result}
    assert actual == {probe: brute_force_nearest(probe) for probe in probes}
    ((second_pass_df, num_slices),) = second_pass_calls
    assert (
        second_pass_df.select(*group_cols).distinct().count()
        <= 2 * num_slices
        < len(groups) / 3
    )


def test_nearest_sites_without_sites_or_probes(spark):
    points = frame(
        spark, "latitude double, longitude double, site int", [(40.7, -74.0, 1)]
    )
    assert rows(nearest.find_nearest_sites(points, points.limit(0), 2)) == [
        (40.7, -74.0, [])
    ]
    assert rows(nearest.find_nearest_sites(points.limit(0), points, 2)) == []


@pytest.mark.parametrize(
    ("rows_per_strip", "parts_per_block"), [(10**6, 1024), (400, 1024), (300, 3)]
)
def test_box_sums_match_brute_force(
    spark, monkeypatch, rows_per_strip, parts_per_block
):
    cell_counts = []
    monkeypatch.setattr(
        range_sums,
        "broadcast_if_small",
        lambda cells: cell_counts.append(cells.count()) or cells,
    )
    rng = Random(2)
    # A third of the points lie on one vertical line, and many lie on the boxes' edges.
    points = [
        (
            float(rng.choice((7, rng.randrange(40), rng.randrange(40)))),
            rng.randrange(160) / 4,
            1,
            weight,
        )
        for weight in rng.choices((None, -5, 0, 10**14, 3), k=1500)
    ]
    boxes = [
        (
            *sorted(rng.choices(range(-3, 44), k=2)),
            *sorted(rng.choices(range(-3, 44), k=2)),
        )
        for _ in range(400)
    ]
    boxes = [
        tuple(map(float, box))
        for box in [*boxes, *boxes[:20], (7, 7, -1e300, 1e300), (-0.0, 0.0, 0.0, 50)]
    ]

    with spark_settings(spark, LARGE_DATA_SETTINGS):
        result = rows(
            range_sums.sums_in_boxes(
                frame(
                    spark, "west double, east double, south double, north double", boxes
                ),
                frame(spark, "x double, y double, n int, weight bigint", points),
                ["n", "weight"],
                rows_per_strip,
                parts_per_block,
            )
        )

    def brute_force_sums(west, east, south, north):
        weights = [
            weight or 0
            for x, y, _, weight in points
            if west <= x <= east and south <= y <= north
        ]
        return west, east, south, north, len(weights), sum(weights)

    assert result == in_order(brute_force_sums(*box) for box in set(boxes))
    num_strips = 1 + (len(points) + 4 * len(boxes)) // rows_per_strip
    assert all(
        count <= 2 * num_strips * min(num_strips, parts_per_block)
        for count in cell_counts
    )


@pytest.mark.parametrize("witnesses", [16, 1])
def test_proximity_groups_match_brute_force(spark, monkeypatch, witnesses):
    monkeypatch.setattr(proximity, "WITNESSES_PER_CELL", witnesses)
    rng = Random(3)
    centres = [
        (lat + rng.uniform(0, 0.003), -73.9 + rng.uniform(0, 0.004))
        for lat in (40.41, 41.19)
        for _ in range(45)
    ]
    coords = [
        (lat + rng.uniform(0, 1e-4), lon + rng.uniform(0, 1e-4))
        for lat, lon in rng.choices(centres, k=500)
    ]
    points = [
        (point_id, *coord) for point_id, coord in enumerate(coords + coords[:1] * 40)
    ]

    grouped = proximity.with_proximity_group(
        frame(spark, "id int, latitude double, longitude double", points),
        30,
        CITY_BOUNDS,
    )

    edges = [
        (a, b)
        for a, *coord_a in points
        for b, *coord_b in points
        if great_circle_metres(*coord_a, *coord_b) <= 30
    ]
    assert group_by_label(
        rows(grouped.select("id", "component"))
    ) == find_connected_components(edges)
