"""Dated CSV exports of the bills, and the end-to-end pipeline from landed files to export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.times import timestamp_literal
from millage.operators.joins import union_all
from millage.plans.billing.bills import (
    BILLS_SCHEMA,
    BILLS_TABLE,
    build_bills_table,
    read_bills_table,
)
from millage.plans.billing.parcels import filter_billed_roll
from millage.plans.ingest.extracts import conform_to_source_schema, export_extract
from millage.plans.ingest.loading import (
    load_delivery,
    compute_run_fingerprint,
    resolve_table_names,
)
from millage.plans.ranking.cut_points import CUT_POINTS_TABLE, compute_cut_point_lists
from millage.sources.csv_files import LINE_SEPARATOR, read_csv, write_csv
from millage.sources.landed import read_landed_files, profile_landed_batch
from millage.sources.tables import read_table
from millage.sources.warehouse import Warehouse

SUMMARY_TABLE = "published_summary"
EXTRACT_AUDIT_TABLE = "extract_audit"


def export_name(config: RunConfig) -> str:
    """Return the export name for the run date."""
    return f"bills_{config.run_time:%Y%m%d}"


def read_published_bills(
    warehouse: Warehouse, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Read the export for the run date using the bills schema."""
    return read_csv(
        warehouse.spark,
        warehouse.export_folder(export_name(config)),
        BILLS_SCHEMA,
        LINE_SEPARATOR,
    )


def publish_bills(
    bills: DataFrame,
    warehouse: Warehouse,
    config: RunConfig = DEFAULT_RUN,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite the export for the run date and return its contents. Exports for other dates are unaffected."""
    warehouse.export(export_name(config), bills, write_csv, run_id)
    return read_published_bills(warehouse, config)


def summarize_classes(bills: DataFrame, cut_points: DataFrame) -> DataFrame:
    """Compute counts, totals and the median rate per tax class as a sanity check on the published bills."""
    totals = bills.groupBy("TaxClass").agg(
        F.expr("count(*) AS properties"),
        F.expr("count_if(IsCondoProperty) AS condominiums"),
        F.expr("count(AssemblyDistrict) AS in_district"),
        F.expr("sum(CurrentMarketTotalValue) AS market_value"),
        F.expr("sum(TaxBill) AS tax_total"),
    )
    return totals.join(
        cut_points.selectExpr("TaxClass", "cut_points[50] AS median_rate"),
        "TaxClass",
        "left",
    )


def publish_from_loaded_tables(
    warehouse: Warehouse, config: RunConfig, tables: Mapping[str, str], run_id: str
) -> DataFrame:
    """Compute bills and cut points from the tables loaded by ``run_id``, publish them and return their summary.

    Each stage tags its output with the run fingerprint, so a restart skips completed stages. Bills are
    computed only if every source table is tagged with that fingerprint.
    """

    def compute_bills() -> DataFrame:
        sources = {
            dataset: warehouse.table(name).read() for dataset, name in tables.items()
        }
        if overwritten_tables := [
            name for name in tables.values() if warehouse.written_by(name) != run_id
        ]:
            raise RuntimeError(
                f"another run has replaced {', '.join(overwritten_tables)}; nothing was published"
            )
        return build_bills_table(**sources, config=config)

    bills = warehouse.replace_once(
        BILLS_TABLE, compute_bills, run_id, config.expires_at
    )
    cut_points = warehouse.replace_once(
        CUT_POINTS_TABLE,
        lambda: compute_cut_point_lists(bills),
        run_id,
        config.expires_at,
    )
    summary = summarize_classes(
        publish_bills(bills, warehouse, config, run_id), cut_points
    )
    return warehouse.replace_once(
        SUMMARY_TABLE, lambda: summary, run_id, config.expires_at
    )


def refresh_from_files(
    spark: SparkSession,
    landing_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    tables: Mapping[str, str] | None = None,
    quoted_line_ends: bool = False,
) -> DataFrame:
    """Run a full refresh from a directory of downloaded ``<dataset>*.csv`` or ``<dataset>*/*.csv`` files.

    The roll is usually downloaded one snapshot at a time, so a roll file without a year or period defaults
    to the configured values. If no roll rows are loaded, the job fails without publishing. Each line is parsed
    as one record unless ``quoted_line_ends`` is set to allow multiline values.
    """
    warehouse = warehouse or Warehouse(spark)
    tables = resolve_table_names(tables)
    batch = profile_landed_batch(
        read_landed_files(spark, landing_dir, quoted_line_ends)
    )
    run_id = f"files-{compute_run_fingerprint(batch, config, tables)}"
    load_delivery(batch, warehouse, config, tables, run_id, assume_snapshot=True)
    _require_nonempty_roll(warehouse.table(tables["assessments"]).read(), config)
    return publish_from_loaded_tables(warehouse, config, tables, run_id)


def extract_load_publish(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the run's CSV extracts, load them into the warehouse, and publish the bills computed from them.

    Returns the contents of the dated export. If the configured roll snapshot is empty, the job fails
    before modifying any extract, table or export.
    """
    warehouse = warehouse or Warehouse(spark)
    tables = resolve_table_names(tables)
    _require_nonempty_roll(
        filter_billed_roll(read_table(spark, data_dir, "assessments"), config), config
    )
    loaded = {}
    for dataset, name in tables.items():
        extract = export_extract(
            read_table(spark, data_dir, dataset), dataset, config, warehouse
        )
        loaded[dataset] = warehouse.replace(
            name, conform_to_source_schema(extract, dataset, config), config.expires_at
        )
    row_counts = (
        df.selectExpr(f"'{dataset}' AS dataset", "count(*) AS row_count")
        for dataset, df in loaded.items()
    )
    audit = union_all(row_counts).withColumn(
        "expires_at", timestamp_literal(config.expires_at)
    )
    warehouse.replace(EXTRACT_AUDIT_TABLE, audit, config.expires_at)

    _require_nonempty_roll(loaded["assessments"], config)
    bills = warehouse.replace(
        BILLS_TABLE, build_bills_table(**loaded, config=config), config.expires_at
    )
    return publish_bills(bills, warehouse, config)


def bills_csv_export(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the bills as CSV for the run date, and return them as read back from the files."""
    return publish_bills(
        read_bills_table(spark, data_dir, config), warehouse or Warehouse(spark), config
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the landed files into tables, compute bills and cut points, and publish the export. Safe to restart."""
    warehouse = warehouse or Warehouse(spark)
    tables = resolve_table_names(tables)
    batch = profile_landed_batch(read_table(spark, data_dir, "extract_lines"))
    run_id = compute_run_fingerprint(batch, config, tables)
    load_delivery(batch, warehouse, config, tables, run_id)
    return publish_from_loaded_tables(warehouse, config, tables, run_id)


def _require_nonempty_roll(roll: DataFrame, config: RunConfig) -> None:
    if roll.isEmpty():
        snapshot = f"year {config.roll_year}, period {config.roll_period}"
        raise RuntimeError(f"the roll has no row for {snapshot}; nothing was published")
