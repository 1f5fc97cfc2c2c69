"""Read and write CSV files with lossless round trips.

Spark's defaults are lossy: they trim whitespace, escape quotes with a backslash, truncate timestamps to
milliseconds and read empty strings as null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from millage.functions import quoted_column
from millage.functions.csv_fields import infer_field_type
from millage.functions.keys import normalize_key
from millage.sources.csv_records import read_records, parse_records
from millage.sources.schemas import KEY_COLUMNS

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Most readers cannot split a file with multiline fields across tasks, so cap the file size.
MAX_ROWS_PER_FILE = 1_000_000
LINE_SEPARATOR = "\n"

_CODE_COLUMNS = (*KEY_COLUMNS, "zipcode")


def write_csv(
    df: DataFrame, folder: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Write ``df`` to a new folder as CSV files, each with a header.

    Nulls are written as empty fields and empty strings as quoted empty fields. A row limit of 0 means unlimited.
    """
    df.write.options(
        **_DIALECT,
        lineSep=LINE_SEPARATOR,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=max_rows_per_file,
    ).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_separator: str | None = None,
    split_files: bool = False,
) -> DataFrame:
    """Read CSV with a header, failing fast on any row or header that does not match the schema.

    By default one task reads a whole file, which suits the output of ``write_csv``. For a few large files,
    ``split_files`` reads each file in parallel at the cost of a shuffle.

    The line separator defaults to that of the first header. Without a schema the types are inferred,
    which requires a second pass. Keys and postal codes remain strings, since a key inferred as a double
    would become ``1.00001001E9`` and never match in a join.
    """
    if split_files:
        raw_df = parse_records(read_records(spark, path), schema).select("row.*")
    else:
        raw_df = _create_multiline_reader(spark, path, line_separator).csv(
            path, schema=schema, enforceSchema=schema is None
        )
    if schema is not None:
        return raw_df
    casts = {
        field.name: quoted_column(field.name).try_cast(field.dataType)
        for field in infer_schema(raw_df)
    }
    return with_normalized_keys(raw_df.withColumns(casts))


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest lossless type for each string column. Keys and postal codes remain strings."""
    inferred = raw_df.agg(
        *(infer_field_type(quoted_column(name)) for name in raw_df.columns)
    ).first()
    types = dict(zip(raw_df.columns, inferred, strict=True)) | dict.fromkeys(
        _CODE_COLUMNS, "string"
    )
    return raw_df.select(
        *(
            quoted_column(name).try_cast(types[name]).alias(name)
            for name in raw_df.columns
        )
    ).schema


def with_normalized_keys(df: DataFrame) -> DataFrame:
    """Normalize any key columns present in ``df``."""
    return df.withColumns(
        {name: normalize_key(name) for name in df.columns if name in KEY_COLUMNS}
    )


def _create_multiline_reader(
    spark: SparkSession, path: str, line_separator: str | None
) -> DataFrameReader:
    if line_separator is None:
        header = spark.read.text(path, lineSep="\n").first()
        line_separator = "\r\n" if header and header.value.endswith("\r") else "\n"
    # Unquoted empty fields are read as ``nullValue``. A sentinel that no field contains keeps "" distinct from null.
    return spark.read.options(
        **_DIALECT,
        lineSep=line_separator,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )
