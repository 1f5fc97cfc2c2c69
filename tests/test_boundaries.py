"""Check boundary crossings against an exact, brute-force comparison of all edge pairs. All geometries are synthetic."""

import math
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from millage.operators import crossings
from millage.operators.crossings import find_crossing_segments, extract_ring_segments
from millage.plans.boundaries.redistricting import (
    MOVES_TABLE,
    QUARANTINE_TABLE,
    redistricting_impact,
)
from millage.plans.boundaries.validity import count_crossings
from tests.small_town import H1, TOWN_TABLES, landed
from tests.support import LARGE_DATA_SETTINGS, frame, rows, spark_settings, write_tables


def make_segments_df(spark, lines):
    return extract_ring_segments(
        frame(
            spark,
            "ring array<array<double>>",
            [(list(map(list, line)),) for line in lines],
        )
    )


def find_all_crossings(lines):
    exact_segments = sorted(
        {
            tuple(
                sorted(
                    tuple(Fraction(repr(float(v))) for v in endpoint)
                    for endpoint in line
                )
            )
            for line in lines
        }
    )
    intersections = {}
    for ((ax, ay), (bx, by)), ((cx, cy), (dx, dy)) in combinations(exact_segments, 2):
        if cx <= bx and (determinant := (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)):
            t = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / determinant
            if (
                0 < t < 1
                and 0
                < ((cx - ax) * (by - ay) - (cy - ay) * (bx - ax)) / determinant
                < 1
            ):
                point = float(ax + t * (bx - ax)), float(ay + t * (by - ay))
                intersections[tuple(map(float, (ax, ay, bx, by, cx, cy, dx, dy)))] = (
                    pytest.approx(point, abs=1e-9)
                )
    return intersections


@pytest.mark.parametrize("segments_per_cell", [8, 256])
def test_crossings_match_brute_force_for_touching_dense_and_outlier_segments(
    spark, segments_per_cell
):
    rng = Random(0)

    def random_grid_point(step, size):
        return tuple(
            round(origin + step * rng.randint(0, size), 9) for origin in (-74.3, 40.1)
        )

    lines = [(random_grid_point(0.1, 6), random_grid_point(0.1, 6)) for _ in range(120)]
    lines += [
        (random_grid_point(1e-7, 30), random_grid_point(1e-7, 30)) for _ in range(60)
    ]
    for x, y in (random_grid_point(0.001, 100) for _ in range(250)):
        lines.append(
            (
                (x, y),
                (
                    round(x + rng.uniform(-0.01, 0.01), 3),
                    round(y + rng.uniform(-0.01, 0.01), 3),
                ),
            )
        )
    lines += [
        (
            (-74.0, 40.4),
            (round(-74 + math.cos(n) / 20, 6), round(40.4 + math.sin(n) / 20, 6)),
        )
        for n in range(40)
    ]
    lines += [((0.0, 0.0), (-74.25, 40.15)), ((-170.0, 40.13), (170.0, 40.13))]

    with spark_settings(spark, LARGE_DATA_SETTINGS):
        crossings_df = find_crossing_segments(
            make_segments_df(spark, lines + [line[::-1] for line in lines[::3]]),
            segments_per_cell,
        )
        actual = rows(crossings_df.select("a.*", "b.*", "x", "y").toDF(*"abcdefghxy"))
    expected = find_all_crossings(lines)
    assert (
        len(actual) == len(expected) > 1000
        and {row[:8]: row[8:] for row in actual} == expected
    )


def test_outlier_vertex_does_not_cause_grid_cell_skew(spark, monkeypatch):
    captured_dfs = []
    original_settle = crossings._settle

    def spy_on_settle(*args):
        captured_dfs.append(original_settle(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(crossings, "_settle", spy_on_settle)
    ring = [
        (-74 + math.cos(n / 500) / 10, 40 + math.sin(n / 500) / 10) for n in range(3000)
    ]
    find_crossing_segments(make_segments_df(spark, [[*ring, (1e6, 1e6), ring[0]]]), 64)
    max_per_cell, total = (
        captured_dfs[0]
        .groupBy("west", "south", "side")
        .count()
        .selectExpr("max(count)", "sum(count)")
        .first()
    )
    assert max_per_cell <= 64 and total < 6 * len(ring)


def test_crossing_counts_match_hand_calculated_values(spark):
    geometries = {
        "bow tie": "POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))",
        "bow tie, turned": "polygon((12 0, 12 2, 10 0, 10 2, 12 0))",
        "square": "POLYGON ((20 0, 22 0, 22 2, 20 2, 20 0))",
        "square beside it": "POLYGON ((18 0, 20 0, 20 1, 20 1, 20 2, 18 2, 18 0))",
        "square over it": "MULTIPOLYGON (((21 0.5, 23 0.5, 23 1.5, 21 1.5, 21 0.5)))",
        "hole that leaks": "POLYGON ((30 0, 34 0, 34 4, 30 0), (32 1, 33 -1, 33 1, 32 1))",
        "nothing": "POLYGON EMPTY",
    }
    unparsable = [
        None,
        "POINT (1 2)",
        "POLYGON ((0 0, 2 2, 2 0, 0 2))",
        "POLYGON ((0 0 0, 1 1 0, 1 0 0, 0 0 0))",
    ]
    geometries |= {
        f"z{n}": wkt
        for n, wkt in enumerate([*unparsable, "POLYGON ((0 0, 1e999 1, 1 0, 0 0))"])
    }
    assert rows(
        count_crossings(
            frame(spark, "boundary string, the_geom string", geometries.items())
        )
    ) == [
        ("bow tie", "bow tie", 1, 1, 1),
        ("bow tie, turned", "bow tie, turned", 1, 11, 1),
        ("hole that leaks", "hole that leaks", 2, 32.5, 0),
        ("nothing", "nothing", 0, None, None),
        ("square", "square", 0, None, None),
        ("square", "square over it", 2, 22, 0.5),
        ("square beside it", "square beside it", 0, None, None),
        ("square over it", "square over it", 0, None, None),
        *((f"z{n}", f"z{n}", None, None, None) for n in range(5)),
    ]


def test_redistricting_quarantines_invalid_boundaries_and_uses_latest_valid(
    spark, tmp_path, warehouse
):
    def make_box_row(district, west, east):
        return f'{district},"POLYGON (({west} 40, {east} 40, {east} 41, {west} 41, {west} 40))"'

    header = "assembly_district,the_geom"
    bow_tie_row = '2,"POLYGON ((-75 40, -73 42, -73 40, -75 42, -75 40))"'
    lines = [
        *landed(
            "z_old.csv",
            "districts",
            9,
            header,
            make_box_row(7, -75, -73),
            make_box_row(2, -75, -73),
        ),
        *landed(
            "new.csv",
            "districts",
            1,
            header,
            make_box_row(7, -75, -73),
            make_box_row(7, -74.1, -73.85),
            bow_tie_row,
            "3,CIRCLE",
        ),
    ]
    data_dir = write_tables(tmp_path, **TOWN_TABLES, extract_lines=lines)
    impact_df = redistricting_impact(spark, data_dir, warehouse=warehouse)
    assert [(*row[:4], float(row[4]), *row[5:]) for row in rows(impact_df)] == [
        (None, None, 1, 50_000, 0, 1 / 4, 1),
        (None, 7, 3, 3_000_000, 40194, 3 / 4, 3 / 8),
        (65, 7, 5, 1_000_000, 17466.6, 1, 5 / 8),
    ]
    quarantine_df = warehouse.table(QUARANTINE_TABLE).read()
    assert rows(quarantine_df.select("assembly_district", "reason")) == [
        (2, "self_crossing"),
        (3, "unreadable"),
    ]
    assert rows(warehouse.table(MOVES_TABLE).read())[0][:3] == (H1, 65, 7)
