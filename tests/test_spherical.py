"""Spherical point-in-polygon, checked against an independent reference algorithm. All shapes are synthetic."""

from itertools import pairwise

import numpy as np
import pytest

from millage.operators import spherical
from millage.operators.spherical import with_spherical_containing_area
from tests.support import frame, physical_plan, rows

DEGREES_PER_MILLIMETRE = np.degrees(0.001 / 6371008.8)


def to_degrees(vectors):
    x, y, z = np.transpose(vectors)
    return np.degrees([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))]).T


def to_vectors(degrees):
    lon, lat = np.radians(np.transpose(degrees))
    return np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    ).T


def make_star_ring(rng, centre, min_radius, max_radius):
    """Build a ring that is star-shaped about its centre, so it decomposes into a triangle fan."""
    tangent = np.cross(centre, [0.3, 0.5, 0.7])
    tangent /= np.linalg.norm(tangent)
    bearings = (np.arange(9) + rng.uniform(0, 0.8, 9))[:, None] * 2 * np.pi / 9
    radii = np.radians(rng.uniform(min_radius, max_radius, (9, 1)))
    directions = tangent * np.cos(bearings) + np.cross(centre, tangent) * np.sin(
        bearings
    )
    vertices = centre * np.cos(radii) + directions * np.sin(radii)
    return np.vstack([vertices, vertices[:1]])


def is_in_triangle_fan(points, centre, ring):
    edge_normals = (
        [np.cross(*edge) for edge in pairwise((centre, a, b, centre))]
        for a, b in pairwise(ring)
    )
    return np.any(
        [(points @ np.transpose(normals) > 0).all(axis=1) for normals in edge_normals],
        axis=0,
    )


def find_containing_areas(spark, points, polygons):
    points_df = frame(
        spark,
        "id int, Longitude double, Latitude double",
        ((n, *point) for n, point in enumerate(points)),
    )
    polygon_rows = [
        (area, [np.asarray(ring, float).tolist() for ring in rings])
        for area, rings in polygons
    ]
    polygons_df = frame(
        spark, "area int, rings array<array<array<double>>>", polygon_rows
    )
    result = with_spherical_containing_area(points_df, polygons_df, "area")
    assert "NestedLoop" not in physical_plan(result)
    return [row[-1] for row in rows(result)]


@pytest.mark.parametrize(
    ("turn", "step", "broadcast_arcs"), [(0, 1, 10**5), (217.3, -1, 0)]
)
def test_containment_matches_triangle_fans_across_sizes_and_locations(
    spark, monkeypatch, turn, step, broadcast_arcs
):
    monkeypatch.setattr(spherical, "MAX_BROADCAST_ARCS", broadcast_arcs)
    rng = np.random.default_rng(0)
    regions = [
        ((-74, 40.7), 1e-4),
        ((180, 10), 3),
        ((0, 90), 20),
        ((40, -85), 25),
        ((-179, 60), 50),
        ((20, -30), 88),
    ]
    centres = [(to_vectors(lon_lat), size) for lon_lat, size in regions]
    points = np.vstack(
        [
            centre + np.radians(size) * rng.normal(0, 0.6, (500, 3))
            for centre, size in centres
        ]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)

    polygons = []
    expected = np.full(len(points), None)
    for area, (centre, size) in reversed(list(enumerate(centres))):
        outer, hole = make_star_ring(rng, centre, size / 2, size), make_star_ring(
            rng, centre, size / 10, size / 3
        )
        expected[
            is_in_triangle_fan(points, centre, outer)
            & ~is_in_triangle_fan(points, centre, hole)
        ] = area
        polygons.append(
            (area, [to_degrees(ring[::step]) + (turn, 0) for ring in (outer, hole)])
        )
    assert (
        find_containing_areas(spark, to_degrees(points) + (turn, 0), polygons)
        == expected.tolist()
    )
    assert all(np.sum(expected == area) > 50 for area in range(len(regions)))


def test_long_edges_follow_great_circle_arcs(spark):
    # Between longitudes 60 apart on the 45th parallel, the arc reaches 49.1 degrees; on the 60th, 63.4.
    box = [(-30, 45), (30, 45), (30, 60), (-30, 60), (-30, 45)]
    points = {(0, 47): None, (0, 49.2): 1, (0, 63.4): 1, (0, 63.5): None}
    points |= {(360, 50): 1, (180, 130): None, (None, 50): None}
    assert find_containing_areas(spark, points, [(1, [box])]) == list(points.values())


def test_boundary_tolerance_is_one_millimetre(spark):
    outer = [(179, 0), (-179, 0), (-179, 2), (179, 2), (179, 2), (179, 0)]
    hole = [(180, 0.5), (-179.5, 0.5), (180, 1), (180, 0.5)]
    below_tol = 0.9 * DEGREES_PER_MILLIMETRE
    above_tol = 1.1 * DEGREES_PER_MILLIMETRE
    points = {
        **{
            (179.5, offset): area
            for offset, area in ((0, None), (below_tol, None), (above_tol, 1))
        },
        **{
            (180 - offset, 0.7): area
            for offset, area in (
                (-above_tol, 2),
                (-below_tol, None),
                (below_tol, None),
                (above_tol, 1),
            )
        },
        **{
            (-180, 1 + offset): area
            for offset, area in ((below_tol, None), (above_tol, 1))
        },
        (180, 0.2): 1,
        (179, -1): None,
    }
    assert find_containing_areas(
        spark, points, [(1, [outer, hole]), (2, [hole])]
    ) == list(points.values())


def test_rings_that_touch_cross_or_enclose_a_pole(spark):
    octant = [(0, 0), (90, 0), (33, 90), (0, 0)]
    pole_crossing_ring = [(0, 80), (-90, 70), (180, 80), (0, 80)]
    cap = [(-180, -80), (-60, -80), (60, -80), (180, -80)]
    points = {
        (45, 89.9): 1,
        (100, 89.9): None,
        (7, 90): None,
        (-90, 85): 2,
        (180, 60): None,
    }
    points |= {(5, -90): 3, (0, -83): None}
    assert find_containing_areas(
        spark, points, [(1, [octant]), (2, [pole_crossing_ring]), (3, [cap])]
    ) == list(points.values())
    assert find_containing_areas(spark, points, []) == [None] * len(points)
