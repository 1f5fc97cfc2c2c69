"""Geospatial expressions: points, distances, bounding boxes, map tiles and Hilbert indexes."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6371008.8
MAX_DISTANCE_M = math.ceil(math.pi * EARTH_RADIUS_M)

# At this resolution a Hilbert curve cell is at most 2.4 m wide.
HILBERT_BITS = 24


@dataclass(frozen=True)
class Bounds:
    """An inclusive bounding box in degrees."""

    south: float
    north: float
    west: float
    east: float

    def contains(
        self, latitude: ColumnOrName = "Latitude", longitude: ColumnOrName = "Longitude"
    ) -> Column:
        """Check whether a point is within the bounding box; never true if a coordinate is null."""
        in_latitude_range = as_column(latitude).between(self.south, self.north)
        return in_latitude_range & as_column(longitude).between(self.west, self.east)


# The map extent.
CITY_BOUNDS = Bounds(south=40.40309, north=41.20, west=-74.47253, east=-73.56091)


def point(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Build a ``struct<lon, lat>``; null if either coordinate is null."""
    lon = as_column(longitude)
    lat = as_column(latitude)
    return F.when(
        lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat"))
    )


def to_cartesian(latitude: str, longitude: str) -> list[Column]:
    """Convert a point to Earth-centred Cartesian columns ``x``, ``y`` and ``z``, in metres.

    Euclidean distance in these coordinates gives the same ordering as great-circle distance, without
    trigonometry or special cases at the poles and the antimeridian.
    """
    radius = f"{EARTH_RADIUS_M}D"
    lat = f"radians({latitude})"
    lon = f"radians({longitude})"
    return [
        F.expr(f"{radius} * cos({lat}) * cos({lon}) AS x"),
        F.expr(f"{radius} * cos({lat}) * sin({lon}) AS y"),
        F.expr(f"{radius} * sin({lat}) AS z"),
    ]


def distance_m(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Compute the haversine distance between two points in whole metres; null if any coordinate is null."""
    delta_lat = f"radians({other_latitude} - {latitude})"
    delta_lon = f"radians({other_longitude} - {longitude})"
    cos_lat_product = f"cos(radians({latitude})) * cos(radians({other_latitude}))"
    haversine = F.expr(
        f"pow(sin({delta_lat} / 2), 2) + {cos_lat_product} * pow(sin({delta_lon} / 2), 2)"
    )
    central_angle = 2 * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    return F.round(EARTH_RADIUS_M * central_angle).cast("bigint")


def hilbert_index(latitude: str, longitude: str, bits: int = HILBERT_BITS) -> Column:
    """Compute a point's global Hilbert index; null if a coordinate is null. Close indexes imply nearby points."""
    # State transition table: the curve's orientation (axes swapped, axes flipped) and the point's quadrant
    # determine the next two bits of the index and the orientation within that quadrant.
    transitions = []
    for swapped, flipped, x_bit, y_bit in itertools.product((0, 1), repeat=4):
        rx, ry = (
            bit ^ flipped for bit in ((y_bit, x_bit) if swapped else (x_bit, y_bit))
        )
        transitions.append(
            4 * (3 * rx ^ ry) + 2 * (swapped ^ (not ry)) + (flipped ^ (rx and not ry))
        )
    x, y = (
        f"floor(({degrees} + 180) / 360 * {2**bits}L)"
        for degrees in (longitude, latitude)
    )
    lookup = f"array({', '.join(map(str, transitions))})[int(way & 3) * 4 + getbit({x}, bit) * 2 + getbit({y}, bit)]"
    return F.expr(
        f"aggregate(sequence({bits - 1:d}, 0), 0L, (way, bit) -> (way & -4) * 4 + {lookup}) DIV 4"
    )


def tile_x(longitude: ColumnOrName, zoom: int) -> Column:
    """Return the Web Mercator tile column for a longitude."""
    return F.floor((as_column(longitude) + 180) / 360 * float(2**zoom))


def tile_y(latitude: ColumnOrName, zoom: int) -> Column:
    """Return the Web Mercator tile row for a latitude, counted from the north."""
    return F.floor(
        (1 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2 * float(2**zoom)
    )
