"""Formatting of amounts, labels and links for the property report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName, as_column
from millage.functions.keys import block_number, borough_digit, lot_number

# Display label for each tax class.
CLASS_LABELS = {
    1: "Residential with up to three units",
    2: "Residential with four or more units",
    3: "Utilities",
    4: "Commercial or industrial",
}

# Base URLs for a parcel's finance and zoning records.
FINANCE_URL = "https://finance.example/pin/"
ZONING_URL = "https://zoning.example/lot/"


def class_label(tax_class: ColumnOrName) -> Column:
    """Look up the label for a tax class; null for an unknown class."""
    labels = F.create_map(
        *(F.lit(part) for entry in CLASS_LABELS.items() for part in entry)
    )
    return F.try_element_at(labels, tax_class)


def dollars_text(amount: ColumnOrName) -> Column:
    """Format as whole dollars with thousands separators and the sign first, such as ``-$297``; null stays null."""
    amount = as_column(amount)
    # Round first, because ``format_number`` uses half-even rounding.
    dollars = F.round(F.abs(amount.cast("decimal(38,2)")), 0)
    return F.concat(_sign(amount), F.lit("$"), F.format_number(dollars, 0))


def percent_text(rate: ColumnOrName) -> Column:
    """Format a rate as a percentage with up to two decimal places, such as ``0.3%``; null becomes ``0.0%``."""
    rate = as_column(rate)
    percent = F.round(F.abs(rate).cast("decimal(32,12)") * 100, 2)
    formatted = F.call_function("format_number", percent, F.lit("#,##0.##"))
    return F.coalesce(F.concat(_sign(rate), formatted, F.lit("%")), F.lit("0.0%"))


def finance_url(key: ColumnOrName, prefix: str = FINANCE_URL) -> Column:
    """Build the URL of a parcel's finance record; null if the key is null."""
    return F.concat(F.lit(prefix), key)


def zoning_url(key: ColumnOrName, prefix: str = ZONING_URL) -> Column:
    """Build the URL of a parcel's zoning record, ending in ``borough/block/lot``; null if the key is null."""
    slash = F.lit("/")
    return F.concat(
        F.lit(prefix),
        borough_digit(key),
        slash,
        block_number(key),
        slash,
        lot_number(key),
    )


def _sign(number: Column) -> Column:
    return F.when(number < 0, "-").otherwise("")
