"""Read a single CSV file in parallel, even when its quoted values contain newlines.

A task that starts mid-file cannot tell whether it is inside a quoted field. Escaped (doubled) quotes cancel
out, so this depends only on the parity of the preceding quote count (Ge et al., "Speculative
distributed CSV data parsing for big data analytics", 2019). The file is therefore read in blocks of raw
lines, and each block is summarized for both parities. A cumulative sum over the blocks selects the correct one.
Lines that complete an earlier block's record are then assigned to that block, and the remaining work is local.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millage.functions import prevent_pushdown
from millage.functions.csv_fields import split_values
from millage.operators.joins import broadcast_if_small, lookup_join
from millage.sources.scratch import store

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read every raw ``record`` from a CSV file or folder, with its ``file_name`` and 1-based ``record_no``."""
    return assemble_records(spark.read.text(path, lineSep="\n"), "_metadata.file_path")


def assemble_records(
    text_df: DataFrame, file_name_expr: str, **metadata_exprs: str
) -> DataFrame:
    """Assemble CSV records from a text file scan that splits lines on LF only.

    ``file_name_expr`` and any ``metadata_exprs`` are SQL expressions over the scan's metadata. A record's trailing LF
    or CRLF is stripped, while quoted newlines are preserved. Raises ``ValueError`` if a file ends inside quotes.
    """
    # Materialize the lines because a second scan might split the files into different blocks.
    lines = store(
        text_df.selectExpr(
            *(
                f"{expression} AS {name}"
                for name, expression in {
                    "file_name": file_name_expr,
                    **metadata_exprs,
                }.items()
            ),
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS read_no",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
            "value AS line",
        )
    )
    blocks = broadcast_if_small(_compute_block_boundaries(lines))
    if unclosed := blocks.filter("ends_inside").first():
        raise ValueError(f"{unclosed.file_name} ends inside quotes")

    # A run holds the lines of all records that start in one block. Its ID is the number of preceding records.
    run_window = f"OVER (PARTITION BY file_name, run ORDER BY block, read_no {_CUMULATIVE_FRAME})"
    return (
        lookup_join(lines, blocks, ["file_name", "block"])
        .selectExpr("*", "if(read_no >= first_start, own_run, earlier_run) AS run")
        .selectExpr("*", f"(sum(flips) {run_window} - flips) % 2 = 0 AS starts_record")
        .selectExpr("*", f"run + count_if(starts_record) {run_window} AS record_no")
        .groupBy("file_name", *metadata_exprs, "run", "record_no")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(block, read_no, line))).line, '\n') AS record"
            )
        )
        .selectExpr(
            "file_name",
            *metadata_exprs,
            "record_no",
            r"if(endswith(record, '\r'), left(record, length(record) - 1), record) AS record",
        )
    )


def schema_from_header(records: DataFrame) -> StructType:
    """Build an all-string schema from the first file's header."""
    names = (
        records.filter("record_no = 1")
        .select(split_values(F.min_by("record", "file_name")))
        .first()[0]
        or ()
    )
    if not all(names):
        raise ValueError("the header leaves a column without a name")
    return StructType([StructField(name, StringType()) for name in names])


def parse_records(records: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse each non-header record into a ``row`` struct, with its ``file_name`` and 1-based ``record_no``.

    Empty fields become null and quoted empty fields become empty strings. Without a schema, columns are strings named
    from the first header. A header or record that does not match the schema fails the job with an error identifying it.
    Unless there is only one column, blank lines are skipped but still consume a record number.
    """
    validated = validate_records(
        records, schema_from_header(records) if schema is None else schema
    )
    valid_or_raise = F.when(F.col("reason").isNull(), True).otherwise(
        _raise_schema_mismatch()
    )
    return validated.filter(valid_or_raise).select("file_name", "record_no", "row")


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse like ``parse_records``, but keep the raw ``record`` and flag schema mismatches with a ``reason``.

    The reasons are ``field_count`` and ``bad_value``. A misplaced quote still fails the job, since record
    boundaries after it cannot be determined.
    """
    tokenized = records.withColumn("fields", prevent_pushdown(split_values("record")))
    tokenized = tokenized.withColumn("record_no", F.col("record_no") - 1)
    if len(schema) > 1:
        tokenized = tokenized.filter("record <> '' OR record_no = 0")

    raw_values = [F.get("fields", index) for index in range(len(schema))]
    values = [
        raw.try_cast(field.dataType)
        for raw, field in zip(raw_values, schema, strict=True)
    ]
    # Files that quote every field write a missing number as a quoted empty string.
    cast_checks = (
        value.isNotNull() | raw.isNull() | (raw == "")
        for raw, value in zip(raw_values, values, strict=True)
    )
    reason = F.when(F.size("fields") != len(schema), "field_count")
    reason = reason.when(~reduce(operator.and_, cast_checks, F.lit(True)), "bad_value")
    header_error = F.raise_error(
        F.format_string("the header of %s has other columns", "file_name")
    )
    is_data_row = (
        F.when(
            F.col("record_no") == 0,
            F.when(F.col("fields") == F.lit(schema.names), False).otherwise(
                header_error
            ),
        )
        .when(F.col("fields").isNotNull(), True)
        .otherwise(_raise_schema_mismatch())
    )
    row = F.struct(
        *(value.alias(field.name) for value, field in zip(values, schema, strict=True))
    )
    return tokenized.filter(is_data_row).select(
        "file_name", "record_no", "record", reason.alias("reason"), row.alias("row")
    )


def _raise_schema_mismatch() -> Column:
    return F.raise_error(
        F.format_string(
            "record %d of %s does not fit the columns", "record_no", "file_name"
        )
    )


def _compute_block_boundaries(lines: DataFrame) -> DataFrame:
    """For each block, find the line where its first record starts (if any), its run ID and the previous run's ID."""
    block_window = (
        f"OVER (PARTITION BY file_name, block ORDER BY read_no {_CUMULATIVE_FRAME})"
    )
    file_window = f"OVER (PARTITION BY file_name ORDER BY block {_CUMULATIVE_FRAME})"
    preceding_window = "OVER (PARTITION BY file_name ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # A line starts a record if the quote count before it in its block has the same parity as the count before the block.
    parity_cases = (
        f"(count_if(odd = {parity}) AS starts, min(if(odd = {parity}, read_no, NULL)) AS first_start)"
        for parity in (0, 1)
    )
    return (
        lines.selectExpr(
            "file_name",
            "block",
            "read_no",
            "flips",
            f"(sum(flips) {block_window} - flips) % 2 AS odd",
        )
        .groupBy("file_name", "block")
        .agg(
            F.expr("sum(flips) AS flips"),
            F.expr(f"array({', '.join(parity_cases)}) AS cases"),
        )
        .selectExpr(
            "file_name",
            "block",
            "flips",
            f"cases[int((sum(flips) {file_window} - flips) % 2)] AS actual",
        )
        .selectExpr("*", f"sum(actual.starts) {file_window} - actual.starts AS own_run")
        .selectExpr(
            "file_name",
            "block",
            "actual.first_start",
            "own_run",
            f"max(if(actual.starts > 0, own_run, NULL)) {preceding_window} AS earlier_run",
            "sum(flips) OVER (PARTITION BY file_name) % 2 = 1 AS ends_inside",
        )
    )
