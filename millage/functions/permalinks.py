"""Encoding and parsing of map permalink URL fragments: ``#!lat=...&lng=...&zoom=...&bbl=...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName, as_column
from millage.functions.text import leading_number

# Defaults for view parameters missing from a link.
DEFAULT_VIEW = {"lat": 40.76114, "lng": -73.95083, "zoom": 14.5}

# Zoom level for viewing a single property.
PROPERTY_ZOOM = 17.0

# Matches one fragment parameter, capturing its name and value.
_PARAM_PATTERN = r"[#|&]([^=]+)=([^&]+)"

# Matches non-parameter text. Consuming it in one match avoids retrying from every separator within it.
_NON_PARAM_PATTERN = r"[#|&][^=]+"


def encode_fragment(
    latitude: ColumnOrName, longitude: ColumnOrName, zoom: float, bbl: ColumnOrName
) -> Column:
    """Build the URL fragment that opens the map at a point; null if a coordinate is null. A null ``bbl`` is omitted."""
    # Adding zero turns -0.0 into 0.0, which is formatted without a sign.
    lat = as_column(latitude) + 0.0
    lng = as_column(longitude) + 0.0
    view = F.format_string(
        "#!lat=%.5f&lng=%.5f&zoom=%.2f", lat, lng, F.lit(float(zoom))
    )
    return F.when(lat.isNotNull() & lng.isNotNull(), F.concat_ws("&bbl=", view, bbl))


def extract_param_names(fragment: ColumnOrName) -> Column:
    """Extract parameter names in reverse order; null unless the fragment starts with ``#!``."""
    return _extract_param_parts(fragment, 1)


def extract_param_values(fragment: ColumnOrName) -> Column:
    """Extract parameter values in the same order as ``extract_param_names``."""
    return _extract_param_parts(fragment, 2)


def get_numeric_param(names: ColumnOrName, values: ColumnOrName, name: str) -> Column:
    """Parse the number in the last parameter called ``name`` or ``!name``; null if there is none."""
    position = F.least(
        *(
            F.nullifzero(F.array_position(names, variant))
            for variant in (name, f"!{name}")
        )
    )
    return leading_number(F.element_at(values, position.cast("int")))


def _extract_param_parts(fragment: ColumnOrName, group: int) -> Column:
    parts = F.regexp_extract_all(
        fragment, F.lit(f"{_PARAM_PATTERN}|{_NON_PARAM_PATTERN}"), group
    )
    return F.when(as_column(fragment).startswith("#!"), F.reverse(parts))
