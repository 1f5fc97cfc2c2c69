"""Spherical point-in-polygon join, where each edge is the shorter great-circle arc between its vertices.

A ring's interior is the smaller of its two sides. Containment uses ray casting: a point is inside if the meridian
from it to the north pole crosses the ring an odd number of times, or an even number if the ring encloses that pole.
An arc bulges toward a pole but stays within its endpoints' longitude range, so rings are split into narrow longitude
strips and each point is equi-joined to the few arcs in its strip. A strip's latitude bounds account for the bulge.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.functions.geo import EARTH_RADIUS_M
from millage.operators.joins import lookup_join, union_all
from millage.sources.scratch import checkpoint

# Points within this distance of a ring are treated as on the boundary.
TOLERANCE_M = 0.001

# On average the index has at most 4.5 entries per arc, at about 130 bytes each.
MAX_BROADCAST_ARCS = 80_000

_ARC_WIDTHS_PER_STRIP = 4
# A vertex at a pole is shifted a micrometre along its meridian, so that every arc has a defined longitude range.
_MAX_LATITUDE = 90 - 1e-11
_RING_COLUMNS = ["area", "polygon_no", "ring_no"]
_ARC_COLUMNS = [
    "west",
    "east",
    "south",
    "north",
    *(f"{vector}{axis}" for vector in "abn" for axis in "xyz"),
]


def with_spherical_containing_area(
    points: DataFrame,
    polygons: DataFrame,
    area_col: str,
    longitude: str = "Longitude",
    latitude: str = "Latitude",
    tolerance_m: float = TOLERANCE_M,
) -> DataFrame:
    """Add to each point the minimum ``area_col`` value among the polygons strictly containing it, or null if none do.

    ``polygons`` has one row per polygon with ``area_col`` and ``rings``. A polygon contains a point that is inside the
    first ring, outside the others and not on any boundary. Longitudes wrap around; out-of-range latitudes never match.
    Edges may be any length below half a great circle, and may cross the antimeridian or a pole. The output has exactly
    one row per point, and the points are not shuffled unless the boundaries are too large to broadcast.
    """
    tolerance = tolerance_m / EARTH_RADIUS_M
    arcs = checkpoint(_extract_arcs(polygons, area_col, tolerance))
    arcs = union_all([arcs, checkpoint(_build_polar_arcs(arcs))])
    stats = (
        arcs.groupBy(*_RING_COLUMNS)
        .agg(
            F.expr("count(*) AS arcs"),
            F.expr("sum(last - first) AS width"),
            F.expr("max(north) - min(south) height"),
        )
        .selectExpr(
            "coalesce(sum(arcs), 0) AS arcs",
            "sum(width) / sum(arcs) AS arc_width",
            "max(height) AS height",
        )
        .first()
    )
    # Cell height matches the tallest ring, so a ring spans at most two cells per strip.
    num_strips = math.ceil(360 / (_ARC_WIDTHS_PER_STRIP * (stats.arc_width or 1.0)))
    cell_height = stats.height or 1.0
    index = _build_grid_index(arcs, num_strips, cell_height)
    index = (
        F.broadcast(index)
        if stats.arcs <= MAX_BROADCAST_ARCS
        else index.hint("shuffle_hash")
    )

    keyed_points = points.selectExpr(
        "*",
        f"{_wrap_longitude_sql(longitude)} AS _lon",
        f"if(abs({latitude}) <= 90, {latitude}, NULL) AS _lat",
    ).selectExpr(
        "*",
        *_unit_vector_sql("_p", "_lon", "_lat"),
        f"pmod({_strip('_lon', num_strips)}, {num_strips}L) AS _strip",
        f"floor(_lat / {cell_height}D) AS _row",
    )
    ring_containment = f"""transform(
        filter(_pieces, p -> _lat >= p.south AND _lat <= p.north),
        p -> struct(p.area, p.polygon_no, p.ring_no, {_count_crossings_sql(tolerance)} % 2 = 1 AS inside))"""
    in_hole = "exists(_rings, h -> h.polygon_no = r.polygon_no AND h.ring_no > 0 AND h.inside IS NOT FALSE)"
    containing_area = f"array_min(filter(_rings, r -> r.ring_no = 0 AND r.inside AND NOT {in_hole}).area)"
    joined = lookup_join(keyed_points, index, ["_strip", "_row"]).withColumn(
        "_rings", F.expr(ring_containment)
    )
    temp_cols = (
        "_lon",
        "_lat",
        "_px",
        "_py",
        "_pz",
        "_strip",
        "_row",
        "_pieces",
        "_rings",
    )
    return joined.withColumn(area_col, F.expr(containing_area)).drop(*temp_cols)


def _count_crossings_sql(tolerance: float) -> str:
    """Build SQL that counts a ring section's arcs due north of the point, or yields null if the point is on an arc."""
    from_a, from_b = ([f"(_p{axis} - e.{end}{axis})" for axis in "xyz"] for end in "ab")
    plane_distance = _dot_product_sql([f"e.n{axis}" for axis in "xyz"], from_a)
    # A point near an arc's plane is between the endpoints if they lie in opposite directions from it.
    on_arc = f"""abs({plane_distance}) <= {tolerance}D AND (
        {_dot_product_sql(from_a, from_b)} <= 0 OR least({_dot_product_sql(from_a, from_a)}, {_dot_product_sql(from_b, from_b)}) <= {tolerance**2}D)"""
    in_lon_range = "if(e.west <= e.east, _lon >= e.west AND _lon < e.east, _lon >= e.west OR _lon < e.east)"
    return f"""aggregate(p.arcs, 0, (crossings, e) -> CASE
        WHEN _lat > e.north THEN crossings
        WHEN _lat < e.south THEN crossings + int({in_lon_range})
        WHEN NOT ({on_arc}) THEN crossings + int({in_lon_range} AND if(_lon = e.west, _pz < e.az, {plane_distance} < 0))
    END)"""


def _extract_arcs(polygons: DataFrame, area_col: str, tolerance: float) -> DataFrame:
    """Return one row per edge, oriented eastward from ``a`` to ``b``, with its plane's north-pointing normal ``n``.

    ``south`` and ``north`` bound the latitudes that may be on the arc; ``first`` and ``last`` bound the longitudes.
    """
    polygons_with_id = polygons.selectExpr(
        f"{area_col} AS area", "monotonically_increasing_id() AS polygon_no", "rings"
    )
    vertex = f"({_wrap_longitude_sql('v[0]')} AS lon, least(greatest(v[1], -{_MAX_LATITUDE}D), {_MAX_LATITUDE}D) AS lat)"
    edges = (
        polygons_with_id.selectExpr(
            "area", "polygon_no", "posexplode(rings) AS (ring_no, ring)"
        )
        .selectExpr(
            *_RING_COLUMNS, f"explode(array(transform(ring, v -> {vertex}))) AS ring"
        )
        .selectExpr(
            *_RING_COLUMNS,
            "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)))) AS (p, q)",
        )
        .filter("p <> q")
        .selectExpr(
            "*",
            "q.lon - p.lon - if(abs(q.lon - p.lon) > 180, 360 * sign(q.lon - p.lon), 0) AS turn",
        )
        .selectExpr("*", "turn > 0 OR turn = 0 AND p < q AS eastward")
        .selectExpr(
            *_RING_COLUMNS, "turn", "if(eastward, p, q) AS a", "if(eastward, q, p) AS b"
        )
        .selectExpr(
            "*",
            *_unit_vector_sql("a", "a.lon", "a.lat"),
            *_unit_vector_sql("b", "b.lon", "b.lat"),
        )
    )
    # (a + b) x (b - a) equals 2 * (a x b), but is numerically stable when the endpoints are centimetres apart.
    axis_cycles = ("xyz", "yzx", "zxy")
    normal = (
        f"(a{j} + b{j}) * (b{k} - a{k}) - (a{k} + b{k}) * (b{j} - a{j}) AS n{i}"
        for i, j, k in axis_cycles
    )
    padding = f"{2 * math.degrees(tolerance)}D"
    peak_lat = "degrees(atan2(hypot(nx, ny), abs(nz)))"
    min_cos_lat = "cos(radians(least(greatest(north, -south), 90)))"
    return (
        edges.selectExpr("*", *normal)
        .withColumns(
            {
                f"n{axis}": F.expr(f"try_divide(n{axis}, hypot(hypot(nx, ny), nz))")
                for axis in "xyz"
            }
        )
        .fillna(0.0, ["nx", "ny", "nz"])
        .selectExpr(
            "*", "nx * ay - ny * ax AS climb_at_a", "nx * by - ny * bx AS climb_at_b"
        )
        .selectExpr(
            "*",
            "a.lon AS west",
            "b.lon AS east",
            f"least(a.lat, b.lat, if(climb_at_a < 0 AND climb_at_b > 0, -{peak_lat}, NULL)) - {padding} AS south",
            f"greatest(a.lat, b.lat, if(climb_at_a > 0 AND climb_at_b < 0, {peak_lat}, NULL)) + {padding} AS north",
            "tan(radians(45 + a.lat / 2)) * tan(radians(45 + b.lat / 2)) AS spread",
        )
        .selectExpr("*", f"least(180, 2 * {padding} / {min_cos_lat}) AS margin")
        .selectExpr(
            *_RING_COLUMNS,
            *_ARC_COLUMNS,
            "west - margin AS first",
            "west + abs(turn) + margin AS last",
            "2 * atan2(spread * sin(radians(turn)), 1 + spread * cos(radians(turn))) AS swept",
        )
    )


def _build_polar_arcs(arcs: DataFrame) -> DataFrame:
    """Build a sentinel arc spanning all longitudes beyond each pole that a ring encloses.

    Every northward ray crosses a northern sentinel. The signed areas of the triangles formed by a ring's arcs and
    the south pole sum to the area of the side that excludes the north pole.
    """
    rings = arcs.groupBy(*_RING_COLUMNS).agg(
        F.expr("abs(sum(swept)) > 2 * pi() AS has_north"),
        F.expr("count_if(east < west) % 2 = 1 AS parts_poles"),
    )
    poles = "array_compact(array(if(has_north, 91D, NULL), if(has_north <> parts_poles, -91D, NULL)))"
    return rings.selectExpr(*_RING_COLUMNS, f"explode({poles}) AS north").selectExpr(
        "*",
        "north AS south",
        "-180D AS west",
        "180D AS east",
        "-180D AS first",
        "180D AS last",
    )


def _build_grid_index(
    arcs: DataFrame, num_strips: int, cell_height: float
) -> DataFrame:
    """Return one row per grid cell with the section of each ring that overlaps it."""
    first = _strip("first", num_strips)
    last = _strip("last", num_strips)
    grid_rows = (
        f"sequence(floor(south / {cell_height}D), floor(north / {cell_height}D))"
    )
    return (
        arcs.selectExpr(
            "*",
            f"explode(sequence({first}, least({last}, {first} + {num_strips - 1}L))) AS unwrapped",
        )
        .selectExpr("*", f"pmod(unwrapped, {num_strips}L) AS _strip")
        .repartition("_strip")
        .groupBy("_strip", *_RING_COLUMNS)
        .agg(
            F.expr("min(south) AS south"),
            F.expr("max(north) AS north"),
            F.collect_list(F.struct(*_ARC_COLUMNS)).alias("arcs"),
        )
        .selectExpr(
            "_strip",
            f"struct({', '.join(_RING_COLUMNS)}, south, north, arcs) AS piece",
            f"explode({grid_rows}) AS _row",
        )
        .groupBy("_strip", "_row")
        .agg(F.expr("collect_list(piece) AS _pieces"))
    )


def _wrap_longitude_sql(longitude: str) -> str:
    return f"if({longitude} >= -180 AND {longitude} < 180, {longitude}, pmod({longitude} + 180, 360D) - 180)"


def _strip(longitude: str, num_strips: int) -> str:
    return f"floor(({longitude} + 180) * {num_strips / 360}D)"


def _unit_vector_sql(name: str, longitude: str, latitude: str) -> list[str]:
    lon = f"radians({longitude})"
    lat = f"radians({latitude})"
    return [
        f"cos({lat}) * cos({lon}) AS {name}x",
        f"cos({lat}) * sin({lon}) AS {name}y",
        f"sin({lat}) AS {name}z",
    ]


def _dot_product_sql(left: list[str], right: list[str]) -> str:
    return f"({' + '.join(f'{a} * {b}' for a, b in zip(left, right, strict=True))})"
