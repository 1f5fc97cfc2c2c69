"""Normalization of addresses and owner names, and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName

# Spark's ``trim`` only removes ASCII spaces, but user input can contain tabs and non-breaking spaces.
_SPACE = r"\p{IsWhite_Space}"
_NUMERAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Placeholder for an unknown owner in the source data.
UNLISTED_OWNER = "OWNER UNLISTED"

# The search box does not submit queries shorter than this.
MIN_QUERY_LENGTH = 3


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def normalize_text(text: ColumnOrName) -> Column:
    """Uppercase and trim the text, collapsing each run of whitespace to a single space."""
    return F.upper(F.trim(F.regexp_replace(text, f"{_SPACE}+", " ")))


def known_owner(name: ColumnOrName) -> Column:
    """Return the normalized owner name; null if it is empty or the unknown-owner placeholder."""
    return F.regexp_substr(
        normalize_text(name), F.lit(rf"(?s)\A(?!{UNLISTED_OWNER}\z).+")
    )


def is_searchable(text: ColumnOrName) -> Column:
    """Check whether a trimmed search query meets the minimum length; null for null input."""
    return F.length(strip_whitespace(text)) >= MIN_QUERY_LENGTH


def leading_number(text: ColumnOrName) -> Column:
    """Parse a string's numeric prefix as a double, so ``16x`` becomes 16; null if there is none."""
    return F.get(
        F.regexp_extract_all(text, F.lit(rf"\A{_SPACE}*+({_NUMERAL})"), 1), 0
    ).cast("double")
