"""Map styling: colours and marker sizes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName, as_column


class Band(NamedTuple):
    """A colour band for effective rates, with an inclusive upper bound."""

    bound: float
    colour: str


# Legend bands. Null rates and rates above the last bound fall back to the first band.
RATE_BANDS = (
    Band(0.0, "#000000"),
    Band(0.003, "#137900"),
    Band(0.007, "#449500"),
    Band(0.010, "#83B000"),
    Band(0.015, "#CAC600"),
    Band(0.025, "#E3A100"),
    Band(0.035, "#E86610"),
    Band(0.045, "#ED3020"),
    Band(1.0, "#F12F4D"),
)

# Marker sizes as (max zoom, radius, touchscreen radius).
MARKER_RADII = (
    (15.5, 0.5, 0.5),
    (16.0, 1.0, 1.0),
    (17.0, 1.5, 1.5),
    (18.0, 3.0, 5.0),
    (18.5, 5.0, 7.0),
    (19.0, 10.0, 12.0),
    (float("inf"), 15.0, 17.0),
)

# Default marker style, and overrides for the selected property.
STROKE_WEIGHT = 2
STROKE_OPACITY = 1.0
FILL_OPACITY = 0.3
SELECTED_FILL_OPACITY = 0.8
SELECTED_RADIUS_FACTOR = 2


def rate_band(rate: ColumnOrName, bands: Sequence[Band] = RATE_BANDS) -> Column:
    """Return the zero-based index of the band that a rate falls in."""
    return _lookup_step_value(
        rate, [(band.bound, index) for index, band in enumerate(bands)]
    ).otherwise(0)


def band_colour(band_index: ColumnOrName, bands: Sequence[Band] = RATE_BANDS) -> Column:
    """Return the colour of the band at the given index."""
    return F.get(F.lit([band.colour for band in bands]), band_index)


def rate_colour(rate: ColumnOrName, bands: Sequence[Band] = RATE_BANDS) -> Column:
    """Return the map colour for a rate."""
    return band_colour(rate_band(rate, bands), bands)


def marker_radius(
    zoom: ColumnOrName, selected: Column, touchscreen: bool = False
) -> Column:
    """Return the marker radius. It grows with zoom, and faster on touchscreens so markers are easier to tap."""
    steps = [
        (max_zoom, touch_radius if touchscreen else radius)
        for max_zoom, radius, touch_radius in MARKER_RADII
    ]
    return _lookup_step_value(zoom, steps) * F.when(
        selected, SELECTED_RADIUS_FACTOR
    ).otherwise(1)


def fill_opacity(selected: Column) -> Column:
    """Return the marker fill opacity."""
    return F.when(selected, SELECTED_FILL_OPACITY).otherwise(FILL_OPACITY)


def _lookup_step_value(
    value: ColumnOrName, steps: Sequence[tuple[float, float]]
) -> Column:
    """Return the result of the first step whose upper bound is at least ``value``."""
    value = as_column(value)
    (first_bound, first_result), *rest = steps
    case_expr = F.when(value <= first_bound, first_result)
    for bound, result in rest:
        case_expr = case_expr.when(value <= bound, result)
    return case_expr
