"""Build per-run source extracts, and store and list assessment roll snapshots."""

from __future__ import annotations

import posixpath
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.operators.joins import union_all
from millage.operators.ordered import with_rank
from millage.plans.billing.parcels import (
    filter_abatements_by_year,
    filter_billed_roll,
    filter_roll_snapshot,
)
from millage.sources.csv_files import LINE_SEPARATOR, read_csv, write_csv
from millage.sources.files import list_committed_folders
from millage.sources.schemas import DATASETS, SCHEMAS
from millage.sources.tables import read_table
from millage.sources.warehouse import VersionedTable, Warehouse

SNAPSHOTS_TABLE = "assessment_snapshots"

# Each extract's columns are a prefix of its source schema.
EXTRACT_COLUMNS = {
    "lots": SCHEMAS["lots"].names[:14],
    "abatements": SCHEMAS["abatements"].names,
    "assessments": SCHEMAS["assessments"].names[:8],
    "districts": SCHEMAS["districts"].names,
}

# The usual row limit for a single download of each dataset. Districts have no limit.
DEFAULT_ROW_CAPS = {
    "lots": 10_000_000,
    "abatements": 10_000_000_000,
    "assessments": 10_000_000,
}


def build_extract(
    source: DataFrame,
    dataset: str,
    config: RunConfig = DEFAULT_RUN,
    row_cap: int | None = None,
) -> DataFrame:
    """Select the source rows and columns that the run needs, leaving values unchanged.

    ``row_cap`` is for trial runs. It keeps the first rows sorted by all columns, so the result is deterministic.
    """
    if dataset == "assessments":
        source = filter_billed_roll(source, config)
    elif dataset == "abatements":
        source = filter_abatements_by_year(source, config)
    extract = source.selectExpr(*EXTRACT_COLUMNS[dataset])
    if row_cap is None:
        return extract
    # Avoid limit(): it only accepts a 32-bit integer and would send all retained rows through a single task.
    return (
        with_rank(extract, [], extract.columns)
        .filter(F.col("rank") <= row_cap)
        .select(*extract.columns)
    )


def export_extract(
    source: DataFrame,
    dataset: str,
    config: RunConfig,
    warehouse: Warehouse | None,
    row_cap: int | None = None,
) -> DataFrame:
    """Overwrite a source's CSV extract and return the rows read back from the files."""
    spark = source.sparkSession
    extract = build_extract(source, dataset, config, row_cap)
    folder = (warehouse or Warehouse(spark)).export(
        f"{dataset}_extract", extract, write_csv
    )
    return read_csv(spark, folder, extract.schema, LINE_SEPARATOR)


def conform_to_source_schema(
    extract: DataFrame, dataset: str, config: RunConfig
) -> DataFrame:
    """Restore the source schema. Assessments get the run's year and period; other missing columns are null."""
    if dataset == "assessments":
        extract = extract.withColumns(
            {"year": F.lit(config.roll_year), "period": F.lit(config.roll_period)}
        )
    return extract.to(SCHEMAS[dataset])


def count_snapshots(assessments: DataFrame) -> DataFrame:
    """Count rows per snapshot. The result has one row per year and period, so it is small at any roll size."""
    return assessments.groupBy("year", "period").agg(F.expr("count(*) AS row_count"))


def read_stored_snapshots(warehouse: Warehouse) -> DataFrame:
    """Read the current version of every snapshot written by ``assessments_snapshot``."""
    versions = list_committed_folders(
        warehouse.spark, warehouse.path(SNAPSHOTS_TABLE), "year=*/period=*/v*"
    )
    current_paths = {
        VersionedTable(warehouse.spark, posixpath.dirname(version)).location()
        for version in versions
    }
    return warehouse.spark.read.schema(SCHEMAS["assessments"]).parquet(
        *sorted(current_paths)
    )


def source_extracts(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    row_cap: int | None = None,
) -> DataFrame:
    """Write the run's four extracts as CSV, then read them back and report their row and column counts.

    ``over_cap`` flags extracts that exceed the row limit for a single download.
    """
    warehouse = warehouse or Warehouse(spark)
    counts = []
    for dataset in DATASETS:
        source = read_table(spark, data_dir, dataset)
        exported = export_extract(source, dataset, config, warehouse, row_cap)
        download_cap = DEFAULT_ROW_CAPS.get(dataset)
        counts.append(
            union_all(
                [
                    source.selectExpr("1 AS in_source"),
                    exported.selectExpr("1 AS in_extract"),
                ]
            ).selectExpr(
                f"'{dataset}' AS dataset",
                "count(in_source) AS source_rows",
                "count(in_extract) AS row_count",
                f"{len(exported.columns)} AS column_count",
                (
                    f"count(in_extract) > {download_cap} AS over_cap"
                    if download_cap
                    else "false AS over_cap"
                ),
            )
        )
    return union_all(counts)


def lots_extract(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh only the lots extract and return the rows read back from the CSV."""
    return export_extract(
        read_table(spark, data_dir, "lots"), "lots", config, warehouse
    )


def abatements_extract(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh only the abatements extract for the run's tax year and return the rows read back from the CSV."""
    return export_extract(
        read_table(spark, data_dir, "abatements"), "abatements", config, warehouse
    )


def assessments_extract(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh only the assessments extract for the run's snapshot and return the rows read back from the CSV."""
    return export_extract(
        read_table(spark, data_dir, "assessments"), "assessments", config, warehouse
    )


def assessments_snapshot(
    spark: SparkSession,
    data_dir: str,
    year: str = "2024",
    period: str = "3",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write one roll snapshot, unchanged, to a table partitioned by year and period.

    Only that snapshot's partition is overwritten; all other partitions are preserved.
    """
    partition = (
        f"{SNAPSHOTS_TABLE}/year={quote(year, safe='')}/period={quote(period, safe='')}"
    )
    table = (warehouse or Warehouse(spark)).table(partition)
    table.replace(
        filter_roll_snapshot(read_table(spark, data_dir, "assessments"), year, period)
    )
    return table.read()


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roll's snapshots, numbered by ascending year and descending period."""
    return count_snapshots(read_table(spark, data_dir, "assessments")).selectExpr(
        "year",
        "period",
        "row_number() OVER (ORDER BY year, period DESC) AS position",
        "row_count",
    )
