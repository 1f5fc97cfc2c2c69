"""Overlap areas, checked against a slab decomposition at every vertex and intersection. All shapes are synthetic."""

import math
from collections import Counter
from itertools import combinations, combinations_with_replacement, pairwise, product
from random import Random

import pytest

from millage.operators import overlay
from millage.plans.boundaries.overlaps import measure_overlaps
from tests.support import LARGE_DATA_SETTINGS, frame, rows, spark_settings

EARTH_RADIUS_METRES = 6371008.8


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def box_area(west, south, east, north):
    return (
        EARTH_RADIUS_METRES**2
        * math.radians(east - west)
        * (math.sin(math.radians(north)) - math.sin(math.radians(south)))
    )


def text(*polygons):
    def format_coords(items):
        return (
            " ".join(map(repr, items))
            if isinstance(items, tuple)
            else f"({', '.join(map(format_coords, items))})"
        )

    return f"MULTIPOLYGON {format_coords(list(polygons))}"


def compute_overlap_areas(spark, shapes, **options):
    overlaps = rows(
        measure_overlaps(
            frame(spark, "boundary string, the_geom string", shapes.items()), **options
        )
    )
    return {row[0]: row[2] for row in overlaps}, {
        row[:2]: row[4] for row in overlaps if row[4] != 0
    }


def compute_areas_by_slabs(shapes):
    """Compute reference areas and pairwise overlaps by slab decomposition.

    Between adjacent vertices or intersections the edges are ordered vertically, and each enters or exits its shape.
    """
    segments = (
        (name, sorted(ends))
        for name, rings in shapes.items()
        for ring in rings
        for ends in pairwise(ring)
    )
    edges = [
        (x1, x2, y1, (y2 - y1) / (x2 - x1), name)
        for name, ((x1, y1), (x2, y2)) in segments
        if x1 < x2
    ]

    def y_at(edge, x):
        return edge[2] + edge[3] * (x - edge[0])

    def area_under(edge, west, east):
        samples = ((1, west), (4, (west + east) / 2), (1, east))
        return (
            sum(
                weight * box_area(west, 0, east, y_at(edge, x)) for weight, x in samples
            )
            / 6
        )

    slab_bounds = {x for edge in edges for x in edge[:2]}
    for a, b in combinations(edges, 2):
        if a[3] != b[3] and max(a[0], b[0]) < (
            x := a[0] + (y_at(b, a[0]) - a[2]) / (a[3] - b[3])
        ) < min(a[1], b[1]):
            slab_bounds.add(x)
    areas = Counter()
    for west, east in pairwise(sorted(slab_bounds)):
        active_shapes = set()
        active_edges = [edge for edge in edges if edge[0] <= west and east <= edge[1]]
        for lower, upper in pairwise(
            sorted(active_edges, key=lambda edge: y_at(edge, (west + east) / 2))
        ):
            active_shapes ^= {lower[4]}
            for pair in combinations_with_replacement(sorted(active_shapes), 2):
                areas[pair] += area_under(upper, west, east) - area_under(
                    lower, west, east
                )
    return areas


@pytest.mark.parametrize("edges_per_strip", [0.2, 50])
def test_overlaps_of_irregular_polygons_with_holes_match_slab_decomposition(
    spark, edges_per_strip
):
    rng = Random(0)

    def make_star(x, y, min_radius, max_radius):
        polar_coords = (
            (rng.uniform(min_radius, max_radius), math.tau * n / 14) for n in range(14)
        )
        ring = [
            (x + radius * math.cos(angle), y + radius * math.sin(angle))
            for radius, angle in polar_coords
        ]
        return [*ring, ring[0]][:: rng.choice((1, -1))]

    centres = {
        name: (rng.uniform(-74, -73.9), rng.uniform(40.7, 40.8))
        for name in "abcdefghijkl"
    }
    shapes = {
        name: [make_star(*centre, 0.01, 0.04), make_star(*centre, 0.002, 0.009)]
        for name, centre in centres.items()
    }
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        wkt_by_name = {name: text(rings) for name, rings in shapes.items()}
        areas, overlaps = compute_overlap_areas(
            spark, wkt_by_name, edges_per_strip=edges_per_strip
        )
    expected = compute_areas_by_slabs(shapes)
    assert areas == pytest.approx(
        {name: expected.pop((name, name)) for name in shapes}, abs=0.6
    )
    assert len(overlaps) > 15
    assert overlaps == pytest.approx(
        {pair: m2 for pair, m2 in expected.items() if m2 > 0.5}, abs=0.6
    )


def test_nested_and_duplicate_districts_overlap_but_neighbours_and_enclaves_do_not(
    spark,
):
    shapes = {
        "frame": text([box(0, 0, 6, 6), box(1, 1, 2, 2)]),
        "enclave": text([box(1, 1, 2, 2)[::-1]]),
        "nested": text([box(3, 3, 4, 5)]),
        "nested again": text([box(3, 3, 4, 5)[::-1]]),
        "slope above": text([[(6, 0), (9, 6), (6, 6), (6, 0)]]),
        "slope below": text([[(6, 0), (7, 2), (8.5, 5), (9, 6), (9, 0), (6, 0)]]),
    }
    areas, overlaps = compute_overlap_areas(spark, shapes)
    assert areas["frame"] == round(box_area(0, 0, 6, 6) - box_area(1, 1, 2, 2))
    assert areas["slope above"] + areas["slope below"] == pytest.approx(
        box_area(6, 0, 9, 6), abs=1
    )
    assert overlaps == dict.fromkeys(
        combinations(["frame", "nested", "nested again"], 2),
        round(box_area(3, 3, 4, 5)),
    )


def test_invalid_boundaries_without_edge_crossings_are_measured_and_excluded_from_pairs(
    spark,
):
    invalid = {
        "hole outside": text([box(3, 3, 6, 6), box(1, 1, 2, 2)]),
        "hole in a hole": text([box(-1, -1, 6, 6), box(0, 0, 3, 3), box(1, 1, 2, 2)]),
        "island on land": text([box(0, 0, 6, 6)], [box(1, 1, 2, 2)]),
        "inside out": text(
            [[(2, 2), (5, 2), (5, 5), (2, 5), (2, 2), (2, 1), (1, 1), (1, 2), (2, 2)]]
        ),
    }
    valid = {
        "island in a lake": text(
            [box(-1, -1, 6, 6), box(0, 0, 3, 3)], [box(1, 1, 2, 2)]
        )
    }
    degenerate = {
        "empty": "POLYGON EMPTY",
        "line": text([[(0, 0), (1, 1), (2, 2), (0, 0)]]),
    }
    malformed = {
        "null": None,
        "open": text([box(0, 0, 1, 1)[:-1]]),
        "off the globe": text([box(0, 0, 1, 91)]),
    }
    areas, overlaps = compute_overlap_areas(
        spark, invalid | valid | degenerate | malformed
    )
    invalid_areas = dict.fromkeys(invalid, round(box_area(1, 1, 2, 2))) | dict.fromkeys(
        malformed
    )
    assert overlaps == {(name, name): area for name, area in invalid_areas.items()}
    assert [areas[name] for name in degenerate | malformed] == [0, 0, None, None, None]


def test_enclosing_shape_does_not_create_pairs_between_enclosed_shapes(
    spark, monkeypatch
):
    neighbour_dfs = []
    original_neighbours = overlay._neighbours

    def spy_neighbours(spans):
        neighbour_dfs.append(original_neighbours(spans))
        return neighbour_dfs[-1]

    monkeypatch.setattr(overlay, "_neighbours", spy_neighbours)
    tiles = {
        f"{x} {y}": text([box(x, y, x + 1, y + 1)])
        for x, y in product(range(5), range(80))
    }
    areas, overlaps = compute_overlap_areas(
        spark, tiles | {"all": text([box(0, 0, 5, 80)])}
    )
    assert overlaps == pytest.approx(
        {(name, "all"): areas[name] for name in tiles}, abs=1
    )
    assert neighbour_dfs[0].filter("other NOT IN (shape, 'all')").isEmpty()


def test_no_boundaries(spark):
    assert compute_overlap_areas(spark, {}) == ({}, {})
