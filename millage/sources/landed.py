"""Read, validate and parse landed CSV files line by line.

Each batch is represented as a table of lines (the ``extract_lines`` schema). This keeps every line
traceable to its file and line number, and lets many tasks process one large file in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.functions import prevent_pushdown
from millage.functions.csv_fields import NUMBER_PATTERNS, is_bad_number, split_fields
from millage.operators.joins import broadcast_if_small, lookup_join
from millage.sources.csv_files import with_normalized_keys
from millage.sources.csv_records import assemble_records
from millage.sources.files import HadoopPath
from millage.sources.schemas import DATASETS, SCHEMAS
from millage.sources.scratch import checkpoint


class LandedBatch(NamedTuple):
    """Landed ``lines``, their distinct ``files``, the files' ``headers``, and a ``fingerprint`` of all the lines."""

    lines: DataFrame
    files: DataFrame
    headers: DataFrame
    fingerprint: tuple[int, int | None]


def profile_landed_batch(lines: DataFrame) -> LandedBatch:
    """Compute a batch's file list, headers and fingerprint in one pass. Each task shuffles up to two rows per file."""
    file_stats = checkpoint(
        lines.groupBy(
            "dataset", "file_name", F.expr("if(line_no = 1, line, NULL) AS header")
        ).agg(
            F.expr("count(*) AS size"),
            F.expr("bit_xor(xxhash64(file_name, line_no, dataset, line)) AS digest"),
        )
    )
    return LandedBatch(
        lines,
        file_stats.select("dataset", "file_name").distinct(),
        file_stats.filter("header IS NOT NULL").selectExpr(
            "dataset", "file_name", "1L AS line_no", "header AS line"
        ),
        tuple(
            file_stats.selectExpr("coalesce(sum(size), 0)", "bit_xor(digest)").first()
        ),
    )


def read_landed_files(
    spark: SparkSession, folder: str, quoted_line_ends: bool = False
) -> DataFrame:
    """Read the lines of ``<dataset>*.csv`` and ``<dataset>*/*.csv`` under ``folder``, numbered from 1 per file.

    By default an unclosed quote corrupts only its own line. With ``quoted_line_ends``, quoted fields may span
    lines, so each row is a complete record and a file that ends inside a quoted field is rejected.
    """
    depth = len(
        [
            segment
            for segment in HadoopPath(spark, folder).qualified().split("/")
            if segment
        ]
    )
    path_segments = "array_remove(split(_metadata.file_path, '/'), '')"
    file_name = f"url_decode(replace(array_join(slice({path_segments}, {depth + 1}, size({path_segments})), '/'), '+', '%2B'))"
    dataset_pattern = f"^({'|'.join(DATASETS)})"
    line_sep = "\n" if quoted_line_ends else None
    raw_lines = spark.read.text(
        folder, lineSep=line_sep, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    raw_lines = raw_lines.filter(f"{file_name} RLIKE '{dataset_pattern}'")
    if quoted_line_ends:
        records = assemble_records(
            raw_lines, file_name, landed_at="_metadata.file_modification_time"
        )
        lines = records.withColumnsRenamed({"record_no": "line_no", "record": "line"})
    else:
        lines = _with_line_numbers(raw_lines, file_name)
    return lines.selectExpr(
        "file_name",
        "line_no",
        f"regexp_extract(file_name, '{dataset_pattern}') AS dataset",
        "landed_at",
        "line",
    )


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    return lines.filter("line_no = 1")


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the lines after each file's header."""
    return lines.filter("line_no > 1")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` line and the field metadata parsed from it.

    ``names`` is null if the header cannot be parsed. ``number_types`` holds the type of each numeric
    field, and ``positions`` holds the zero-based field index of each column in the dataset's schema.
    """
    columns, number_types = {}, {}
    for dataset in DATASETS:
        types = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[dataset]
        }
        numeric_entries = (
            f"'{name}', '{dtype}'"
            for name, dtype in types.items()
            if dtype in NUMBER_PATTERNS
        )
        columns[dataset] = f"array({', '.join(map(repr, types))})"
        number_types[dataset] = f"map({', '.join(numeric_entries)})"
    return (
        get_header_lines(lines)
        .withColumn("names", prevent_pushdown(split_fields("line")))
        .withColumns(
            {
                "columns": _case_by_dataset(columns),
                "types": _case_by_dataset(number_types),
            }
        )
        .selectExpr(
            "file_name",
            "line AS header",
            "names",
            "transform(names, name -> try_element_at(types, name)) AS number_types",
            "transform(columns, name -> int(array_position(names, name)) - 1) AS positions",
        )
    )


def validate_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Return the data lines with their ``fields``, header ``names`` and first rejection ``reason``, if any.

    ``layout_fault`` is the same reason, but null if the only error is an invalid number. ``record`` holds the
    fields in the dataset's schema order. Headers are read from ``lines`` unless ``headers`` is provided.
    """
    headers = broadcast_if_small(parse_headers(lines if headers is None else headers))
    layout_fault = """CASE
        WHEN line = '' THEN 'blank'
        WHEN line = header THEN 'header'
        WHEN fields IS NULL THEN 'quoting'
        WHEN names IS NULL OR size(fields) <> size(names) THEN 'field_count'
    END"""
    has_bad_number = F.array_contains(
        F.zip_with("fields", "number_types", is_bad_number), True
    )
    return (
        lookup_join(data_lines(lines), headers, "file_name")
        .withColumn("fields", prevent_pushdown(split_fields("line")))
        .selectExpr(
            "*",
            f"{layout_fault} AS layout_fault",
            "transform(positions, p -> get(fields, p)) AS record",
        )
        .withColumn(
            "reason", F.coalesce("layout_fault", F.when(has_bad_number, "number"))
        )
        .drop("header", "number_types", "positions")
    )


def get_record_field(dataset: str, column: str) -> Column:
    """Return one field of a validated line's ``record`` as a string, or null if it is empty."""
    return F.expr(f"nullif(get(record, {SCHEMAS[dataset].names.index(column)}), '')")


def typed_records(accepted: DataFrame, dataset: str) -> DataFrame:
    """Cast a dataset's accepted lines to its schema and normalize the keys, keeping file name and line number."""
    records = accepted.filter(F.col("dataset") == dataset).selectExpr(
        "file_name",
        "line_no",
        *(
            f"try_cast(nullif(get(record, {position}), '') AS {field.dataType.simpleString()}) AS {field.name}"
            for position, field in enumerate(SCHEMAS[dataset])
        ),
    )
    return with_normalized_keys(records)


def _with_line_numbers(raw_lines: DataFrame, file_name: str) -> DataFrame:
    indexed_lines = checkpoint(
        raw_lines.selectExpr(
            f"{file_name} AS file_name",
            "_metadata.file_block_start AS block",
            "_metadata.file_modification_time AS landed_at",
            "monotonically_increasing_id() AS read_no",
            "value AS line",
        )
    )
    # A task reads each file block sequentially, so lines within a block have consecutive ``read_no`` values.
    offsets = (
        indexed_lines.groupBy("file_name", "block")
        .agg(F.expr("count(*) AS lines"), F.expr("max(read_no) AS last_read"))
        .selectExpr(
            "file_name",
            "block",
            "sum(lines) OVER (PARTITION BY file_name ORDER BY block) - last_read AS shift",
        )
    )
    lines_with_offsets = lookup_join(
        indexed_lines, broadcast_if_small(offsets), ["file_name", "block"]
    )
    return lines_with_offsets.withColumn("line_no", F.expr("read_no + shift"))


def _case_by_dataset(exprs: Mapping[str, str]) -> Column:
    return F.expr(
        f"CASE dataset {' '.join(f'WHEN {name!r} THEN {expr}' for name, expr in exprs.items())} END"
    )
