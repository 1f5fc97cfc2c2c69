"""Parsing and normalization of free-form street addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName, as_column
from millage.functions.text import normalize_text

# Common postal abbreviations.
STREET_TYPES = {
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "BLVD": "BOULEVARD",
    "CT": "COURT",
    "DR": "DRIVE",
    "LN": "LANE",
    "PKWY": "PARKWAY",
    "PL": "PLACE",
    "RD": "ROAD",
    "SQ": "SQUARE",
    "ST": "STREET",
    "TER": "TERRACE",
}
DIRECTIONS = {"N": "NORTH", "E": "EAST", "S": "SOUTH", "W": "WEST"}
UNIT_DESIGNATORS = ("APARTMENT", "APT", "FL", "FLOOR", "STE", "SUITE", "UNIT")

# Accented uppercase letters and their ASCII equivalents, for accent-insensitive search.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUY"

_UNIT = rf"(?:#|\b(?:{'|'.join(UNIT_DESIGNATORS)})\b) *+[^ ,]*+"
_STREET_TYPE = "|".join(sorted({*STREET_TYPES, *STREET_TYPES.values()}))

# Matches punctuation, or a missing space between a number and a word (but not in "5TH" or "7A").
_WORD_BREAK = r"[^\p{L}\p{N},-]+|(?<=[0-9])(?=\p{L}{3})"

# The street line ends at a comma, or else after the last street type that follows a name.
_LINE_AND_LOCALITY = (
    rf"\A([^,]*+(?=,)|.*?\p{{L}}(?: (?:{_STREET_TYPE})\b)++|.*+)[ ,]*+(.*+)\z"
)
_HOUSE_NUMBER = r"\A[0-9][0-9-]*+[A-Z]?(?: |\z)"


def clean_address(address: ColumnOrName) -> Column:
    """Normalize an address and strip accents, unit numbers and punctuation other than commas and hyphens."""
    without_unit = F.regexp_replace(
        F.translate(normalize_text(address), _ACCENTED, _UNACCENTED), _UNIT, " "
    )
    return F.trim(F.regexp_replace(without_unit, _WORD_BREAK, " "))


def extract_street_line(cleaned_address: ColumnOrName) -> Column:
    """Extract the house number and street from the output of ``clean_address``."""
    return F.trim(F.regexp_extract(cleaned_address, _LINE_AND_LOCALITY, 1))


def locality(cleaned_address: ColumnOrName) -> Column:
    """Extract the text after the street line, such as a borough; empty if there is none."""
    return F.regexp_extract(cleaned_address, _LINE_AND_LOCALITY, 2)


def expand_abbreviations(street_line: ColumnOrName) -> Column:
    """Expand street type and direction abbreviations in a street line."""
    expansions = _literal_map({**STREET_TYPES, **DIRECTIONS})
    words = F.transform(
        F.split(street_line, " "),
        lambda word: F.coalesce(F.try_element_at(expansions, word), word),
    )
    return F.array_join(words, " ")


def expand_street_type(address: ColumnOrName) -> Column:
    """Expand a street type abbreviation, with or without a full stop, at the end of a normalized address."""
    last_word = F.substring_index(address, " ", -1)
    full_type = F.try_element_at(
        _literal_map(STREET_TYPES), F.regexp_replace(last_word, r"\.\z", "")
    )
    return F.coalesce(
        F.concat(F.left(address, F.length(address) - F.length(last_word)), full_type),
        address,
    )


def strip_apartment(address: ColumnOrName) -> Column:
    """Remove a trailing unit, such as ``APT 4B``, from a normalized address."""
    return F.regexp_replace(address, rf" (?:{'|'.join(UNIT_DESIGNATORS)}) [^ ]++\z", "")


def strip_house_number(address: ColumnOrName) -> Column:
    """Remove the first word of a normalized address if it starts with a digit and is not the only word."""
    return F.regexp_replace(address, r"\A[0-9][^ ]*+ ", "")


def complete_street_type(street_line: ColumnOrName) -> Column:
    """Autocomplete the last word if it follows a street name and is a prefix of exactly one street type."""
    street_types = F.lit(sorted(set(STREET_TYPES.values())))
    last_word = F.regexp_extract(street_line, r"\p{L} (\p{L}++)\z", 1)
    matches = F.filter(
        street_types, lambda street_type: street_type.startswith(last_word)
    )
    completed_line = F.concat(
        street_line, F.substr(F.get(matches, 0), F.length(last_word) + 1)
    )
    return F.when(F.size(matches) == 1, completed_line).otherwise(
        as_column(street_line)
    )


def extract_street_name(street_line: ColumnOrName) -> Column:
    """Return the street line without its house number."""
    return F.regexp_replace(street_line, _HOUSE_NUMBER, "")


def tokenize_address(address: ColumnOrName) -> Column:
    """Split a normalized address into tokens on spaces and commas."""
    return F.regexp_extract_all(address, F.lit("[^ ,]++"), 0)


def expand_address_tokens(address: ColumnOrName) -> Column:
    """Tokenize a normalized address and expand street type and direction abbreviations at any position."""
    expansions = F.create_map(
        *(F.lit(word) for pair in (STREET_TYPES | DIRECTIONS).items() for word in pair)
    )
    return F.transform(
        tokenize_address(address),
        lambda word: F.coalesce(expansions[F.rtrim(word, F.lit("."))], word),
    )


def parse_numbered_address(address: ColumnOrName) -> Column:
    """Parse a normalized address into ``house_number`` and ``street``; null unless it starts with a number and a space.

    The number may have up to nine digits, and a hyphen within it is ignored: ``12-04`` becomes 1204.
    """
    digits = F.replace(
        F.regexp_extract(address, r"\A([0-9]++(?:-[0-9]++)?+) ", 1), F.lit("-")
    )
    street = F.substr(address, F.instr(address, " ") + 1)
    parsed = F.struct(
        digits.try_cast("bigint").alias("house_number"), street.alias("street")
    )
    return F.when(F.length(digits).between(1, 9), parsed)


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.expr(
        f"map({', '.join(f'{key!r}, {value!r}' for key, value in mapping.items())})"
    )
