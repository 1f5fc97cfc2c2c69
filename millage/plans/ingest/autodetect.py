"""Load CSV files that have no declared schema into tables with inferred column types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import quoted_column
from millage.functions.csv_fields import infer_field_type, split_fields
from millage.operators.joins import union_all
from millage.sources.landed import validate_lines, get_header_lines
from millage.sources.schemas import KEY_COLUMNS
from millage.sources.scratch import store
from millage.sources.tables import read_table
from millage.sources.warehouse import Warehouse

# Exceeding this many column names indicates that files were delivered without a header.
MAX_COLUMNS = 10_000

_VALUE_COLUMNS = {"bigint": "whole", "double": "real", "string": "text"}


def load_with_detected_types(
    lines: DataFrame,
    warehouse: Warehouse,
    config: RunConfig = DEFAULT_RUN,
    tables: Mapping[str, str] | None = None,
    key_columns: Collection[str] = KEY_COLUMNS,
) -> DataFrame:
    """Overwrite one table per dataset, named after the dataset by default, and profile the stored columns.

    Every line that parses into its header's fields is loaded. A table has the union of its files' columns.
    Empty and missing fields become null, duplicate header names use the first occurrence, and keys stay strings.
    """
    lines = lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    cell_filter = "(cell, place) -> cell.fields <> '' AND array_position(names, cell.names) = place + 1"
    cells_expr = (
        f"map_from_entries(filter(arrays_zip(names, fields), {cell_filter})) AS cells"
    )
    records = store(
        validate_lines(lines)
        .filter("layout_fault IS NULL")
        .selectExpr("dataset", cells_expr),
        "dataset",
    )

    header_names = get_header_lines(lines).select(
        "dataset", F.explode(split_fields("line")).alias("column_name")
    )
    column_values = union_all(
        [
            records.selectExpr("dataset", "explode(cells) AS (column_name, value)"),
            header_names,
        ]
    )
    column_type = F.when(F.col("column_name").isin(*key_columns), "string").otherwise(
        infer_field_type(F.col("value"))
    )
    inferred_types = store(
        column_values.groupBy("dataset", "column_name").agg(
            column_type.alias("column_type")
        )
    )

    # Add a placeholder cell with a row count of zero so the columns of empty tables still appear in the profile.
    null_exprs = (f"{dtype}(NULL) AS {name}" for dtype, name in _VALUE_COLUMNS.items())
    stored_cells = [inferred_types.selectExpr("*", "0 AS rows", *null_exprs)]
    for dataset, types in _build_schemas(inferred_types).items():
        field_names = _deduplicate_field_names(list(types))
        typed_cols = (
            F.col("cells")[name].cast(dtype).alias(field_names[name])
            for name, dtype in types.items()
        )
        rows = records.filter(F.col("dataset") == dataset).select(*typed_cols)
        table = warehouse.replace(
            (tables or {}).get(dataset, dataset), rows, config.expires_at
        )
        stored_cells.append(_unpivot_to_cells(table, dataset, types, field_names))
    return _profile_cells(union_all(stored_cells))


def csv_autodetect_load(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    tables: Mapping[str, str] | None = None,
    key_columns: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Load the landed files into tables with inferred schemas and return a profile of each column."""
    lines = read_table(spark, data_dir, "extract_lines")
    return load_with_detected_types(
        lines, warehouse or Warehouse(spark), config, tables, key_columns
    )


def _build_schemas(inferred_types: DataFrame) -> dict[str, dict[str, str]]:
    rows = inferred_types.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"the headers name more than {MAX_COLUMNS} columns; nothing was loaded"
        )
    schemas = defaultdict(dict)
    for dataset, name, dtype in sorted(rows):
        schemas[dataset][name] = dtype
    return schemas


def _deduplicate_field_names(names: list[str]) -> dict[str, str]:
    """Append underscores until each name is non-empty and case-insensitively unique, as Spark requires."""
    field_names, used_names = {}, {""}
    for name in names:
        field_names[name] = name
        while (
            field_names[name].lower() in used_names
            or field_names[name] != name
            and field_names[name] in names
        ):
            field_names[name] += "_"
        used_names.add(field_names[name].lower())
    return field_names


def _unpivot_to_cells(
    table: DataFrame,
    dataset: str,
    types: Mapping[str, str],
    field_names: Mapping[str, str],
) -> DataFrame:
    cells = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(column_type).alias("column_type"),
            *(
                (
                    quoted_column(field_names[name])
                    if dtype == column_type
                    else F.lit(None).cast(dtype)
                ).alias(value_col)
                for dtype, value_col in _VALUE_COLUMNS.items()
            ),
        )
        for name, column_type in types.items()
    )
    return table.select(
        F.lit(dataset).alias("dataset"),
        F.lit(1).alias("rows"),
        F.inline(F.array(*cells)),
    )


def _profile_cells(cells: DataFrame) -> DataFrame:
    group_cols = ["dataset", "column_name", "column_type"]
    return (
        cells.groupBy(*group_cols, *_VALUE_COLUMNS.values())
        .agg(F.expr("sum(rows) AS rows"))
        .selectExpr(
            "*",
            "coalesce(whole, real) AS number",
            "number IS NOT NULL OR text IS NOT NULL AS filled",
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(if(filled, rows, 0)) AS filled_values"),
            F.expr("count_if(filled) AS distinct_values"),
            F.expr("min(number) AS least_number"),
            F.expr("max(number) AS greatest_number"),
            F.expr("min(text) AS least_text"),
            F.expr("max(text) AS greatest_text"),
            F.expr("sum(length(text) * rows) AS text_length"),
        )
    )
