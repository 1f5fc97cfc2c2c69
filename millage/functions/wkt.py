"""Parsing and validation of boundaries in well-known text (WKT)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName, as_column


def _list_pattern(item: str) -> str:
    # Possessive quantifiers are matched iteratively, so long rings cannot overflow the regex engine's stack.
    return rf"\(\s*+{item}(?:\s*+,\s*+{item})*+\s*+\)"


_COORDINATE = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:E[+-]?+[0-9]++)?+"
_POLYGON = _list_pattern(_list_pattern(rf"{_COORDINATE}\s++{_COORDINATE}"))
_BOUNDARY = rf"(?i)\A\s*+(?:POLYGON\s*+{_POLYGON}|MULTIPOLYGON\s*+{_list_pattern(_POLYGON)})\s*+\z"


def is_boundary(wkt: ColumnOrName) -> Column:
    """Whether the text is a two-dimensional ``POLYGON`` or ``MULTIPOLYGON``."""
    return as_column(wkt).rlike(_BOUNDARY)


def is_empty(wkt: ColumnOrName) -> Column:
    """Check whether the WKT is ``POLYGON EMPTY`` or ``MULTIPOLYGON EMPTY``."""
    return as_column(wkt).rlike(r"(?i)\A\s*+(?:MULTI)?POLYGON\s++EMPTY\s*+\z")


def split_polygons(wkt: ColumnOrName) -> Column:
    """Split a well-formed boundary into one string per polygon, preserving order."""
    return F.split(F.substr(wkt, F.instr(wkt, "(")), r"\)\s*+\)\s*+,")


def parse_polygon_rings(polygon: ColumnOrName) -> Column:
    """Parse an element of ``split_polygons`` into an array of rings, each an array of ``[longitude, latitude]``."""

    def parse_vertex(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(r"[^\s()]+"), 0).cast("array<double>")

    return F.transform(
        F.split(polygon, r"\)\s*+,"),
        lambda ring: F.transform(F.split(ring, ","), parse_vertex),
    )


def parse_boundary_rings(wkt: ColumnOrName) -> Column:
    """Return the rings of all polygons in a boundary, or null if the WKT is not a boundary."""
    rings = F.flatten(
        F.transform(split_polygons(wkt), lambda polygon: parse_polygon_rings(polygon))
    )
    return F.when(is_boundary(wkt), rings).when(is_empty(wkt), F.array())


def rings_are_closed(rings: ColumnOrName) -> Column:
    """Check whether every ring has at least four points, with the last equal to the first."""
    return F.forall(
        rings, lambda ring: (F.size(ring) >= 4) & (ring[0] == F.element_at(ring, -1))
    )
