"""Parcel keys, condominium numbers and tax classes.

A parcel key is a string: one borough digit, five block digits and then the lot number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName, as_column

# Building class of a billing lot, which represents a whole condominium rather than a unit.
BILLING_LOT_CLASS = "R0"


def normalize_key(key: ColumnOrName) -> Column:
    """Strip the all-zero decimal suffix that exports append to keys, leaving other formats unchanged."""
    key = as_column(key)
    return F.when(key.contains("."), F.regexp_replace(key, r"\.0+\z", "")).otherwise(
        key
    )


def is_valid_key(key: ColumnOrName) -> Column:
    """Check whether a normalized key is ten digits starting with a borough code; false for null."""
    return F.coalesce(as_column(key).rlike(r"\A[1-5][0-9]{9}\z"), F.lit(False))


def borough_digit(key: ColumnOrName) -> Column:
    """Extract the borough digit from a key."""
    return F.substring(key, 1, 1)


def block_number(key: ColumnOrName) -> Column:
    """Extract the block number from a key, preserving leading zeros."""
    return F.substring(key, 2, 5)


def lot_number(key: ColumnOrName) -> Column:
    """Extract the lot number (everything after the block), preserving leading zeros."""
    return F.substr(key, F.lit(7))


def tax_block(key: ColumnOrName) -> Column:
    """Extract the borough and block prefix, which uniquely identifies a block citywide."""
    return F.substring(key, 1, 6)


def citywide_condo_number(
    key: ColumnOrName, condo_number: ColumnOrName, width: int = 1
) -> Column:
    """Zero-pad a per-borough condominium number to at least ``width`` digits and prepend the borough digit."""
    padded = F.when(
        F.isnotnull(condo_number), F.format_string(f"%0{width}d", condo_number)
    )
    return F.concat(borough_digit(key), padded)


def major_tax_class(tax_class: ColumnOrName) -> Column:
    """Extract the leading digit of a tax class, so ``2A`` becomes 2; null if there is none."""
    digit = F.ascii(tax_class) - ord("0")
    return F.when(digit.between(0, 9), digit.cast("bigint"))


def is_condo_unit(condo_number: ColumnOrName, building_class: ColumnOrName) -> Column:
    """Check whether a roll record is a condo unit; null for a condo record without a building class."""
    return F.isnotnull(condo_number) & (as_column(building_class) != BILLING_LOT_CLASS)
