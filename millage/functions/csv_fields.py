"""Strict parsing, validation and type inference for individual CSV lines.

Spark's CSV reader silently repairs stray quotes and maps fields by position. For landed files,
malformed lines must be detected and fields must be mapped using each file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName, as_column

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# Eighteen digits always fit in a bigint.
SAFE_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
MONEY_PATTERN = r"\A-?[0-9]++(?:\.[0-9]{1,2})?\z"

# Required field format for each numeric column type.
NUMBER_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "decimal(18,2)": MONEY_PATTERN,
}


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields; null if a quote is unclosed or misplaced."""
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"),
        F.transform(quoted_fields, _unquote),
    )


def split_values(record: ColumnOrName) -> Column:
    """Split a record like ``split_fields``, but return null for unquoted empty fields."""
    record = as_column(record)
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    values = F.transform(fields, lambda field: F.when(field != "", _unquote(field)))
    return F.when(record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), values)


def is_bad_number(field: Column, type_name: Column) -> Column:
    """Check whether a non-empty field in a numeric column is malformed or overflows the column's type."""
    is_invalid = F.when(field == "", False)
    for numeric_type, pattern in NUMBER_PATTERNS.items():
        # Overflow yields null for bigint and decimal, and infinity for double.
        in_range = F.abs(field.try_cast(numeric_type).cast("double")) < float("inf")
        is_invalid = is_invalid.when(
            type_name == numeric_type,
            ~(field.rlike(pattern) & in_range.eqNullSafe(True)),
        )
    return is_invalid.otherwise(False)


def infer_field_type(field: Column) -> Column:
    """Aggregate to the narrowest of ``bigint``, ``double`` and ``string`` that fits every non-empty value.

    A number with a leading zero is treated as a code, such as a postal code, and makes the column a string.
    """
    type_rank = (
        F.when(field.rlike(r"\A0[0-9]"), 2)
        .when(field.rlike(SAFE_INTEGER_PATTERN), 0)
        .when(field.rlike(DECIMAL_PATTERN), 1)
        .when(field != "", 2)
    )
    return F.lit(["bigint", "double", "string"])[F.coalesce(F.max(type_rank), F.lit(2))]


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
