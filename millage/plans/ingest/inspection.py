"""Inspect landed files before loading: schema inference and expiry checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.csv_fields import DECIMAL_PATTERN, SAFE_INTEGER_PATTERN
from millage.functions.times import expiry, timestamp_literal
from millage.sources.landed import validate_lines, parse_headers
from millage.sources.tables import read_table


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value per file and column, with the supporting value counts.

    All lines are scanned without sampling. Only lines that cannot be parsed into the header's fields are skipped.
    """
    value = F.col("value")
    type_counts = (
        validate_lines(lines)
        .filter("layout_fault IS NULL")
        .selectExpr("file_name", "posexplode(fields) AS (place, value)")
        .filter("value <> ''")
        .groupBy("file_name", "place")
        .agg(
            F.expr("count(*) AS filled_values"),
            F.count_if(value.rlike(SAFE_INTEGER_PATTERN)).alias("whole_values"),
            F.count_if(value.rlike(DECIMAL_PATTERN)).alias("numeric_values"),
        )
    )
    count_cols = ["filled_values", "whole_values", "numeric_values"]
    return (
        parse_headers(lines)
        .selectExpr("file_name", "posexplode(names) AS (place, column_name)")
        .join(type_counts, ["file_name", "place"], "left")
        .fillna(0, count_cols)
        .selectExpr(
            "file_name",
            "place + 1 AS position",
            "column_name",
            *count_cols,
            """CASE filled_values
                WHEN 0 THEN 'string' WHEN whole_values THEN 'bigint' WHEN numeric_values THEN 'double' ELSE 'string'
            END AS inferred_type""",
        )
    )


def describe_files(lines: DataFrame, config: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Return each landed file's size, expiry time and whether it has expired as of the run time."""
    return (
        lines.groupBy("file_name", "dataset", "landed_at")
        .agg(
            F.expr("count_if(line_no > 1) AS data_lines"),
            F.expr("sum(octet_length(line) + 1L) AS size_bytes"),
        )
        .withColumn("expires_at", expiry("landed_at"))
        .withColumn(
            "expired", F.col("expires_at") <= timestamp_literal(config.run_time)
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file, for extracts that have no declared schema."""
    return infer_column_types(read_table(spark, data_dir, "extract_lines"))


def extract_expiry(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """List the landed files and flag expired ones that need to be fetched again. Nothing is deleted."""
    return describe_files(read_table(spark, data_dir, "extract_lines"), config)
