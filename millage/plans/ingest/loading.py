"""Load landed CSV files into typed tables and quarantine lines that fail validation."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.times import timestamp_literal
from millage.operators.joins import union_all
from millage.plans.billing.parcels import filter_abatements_by_year
from millage.plans.ingest.extracts import EXTRACT_COLUMNS
from millage.sources.landed import (
    LandedBatch,
    validate_lines,
    get_record_field,
    profile_landed_batch,
    typed_records,
)
from millage.sources.schemas import DATASETS, SCHEMAS
from millage.sources.scratch import store
from millage.sources.tables import read_table
from millage.sources.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_lines"
AUDIT_TABLE = "load_audit"


def resolve_table_names(overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """Map each dataset to its target table, defaulting to the dataset name unless overridden."""
    overrides = overrides or {}
    if unknown := set(overrides) - set(DATASETS):
        raise ValueError(f"unknown datasets: {', '.join(sorted(unknown))}")
    return {dataset: overrides.get(dataset, dataset) for dataset in DATASETS}


def with_outcome(validated: DataFrame, config: RunConfig) -> DataFrame:
    """Label each validated line as ``rejected``, ``filtered`` (out of scope for this run) or ``loaded``.

    The raw text is retained only for rejected lines, and the parsed record only for loaded lines.
    """
    scope_flags = {
        "in_roll_year": get_record_field("assessments", "year") == config.roll_year,
        "in_roll_period": get_record_field("assessments", "period")
        == config.roll_period,
        "in_tax_year": get_record_field("abatements", "taxyr") == config.abatement_year,
    }
    return validated.withColumns(scope_flags).selectExpr(
        "file_name",
        "line_no",
        "dataset",
        "reason",
        """CASE
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN dataset = 'assessments' AND (in_roll_year AND in_roll_period) IS NOT TRUE THEN 'filtered'
            WHEN dataset = 'abatements' AND in_tax_year IS NOT TRUE THEN 'filtered'
            ELSE 'loaded'
        END AS outcome""",
        "if(outcome = 'rejected', line, NULL) AS line",
        "if(outcome = 'loaded', record, NULL) AS record",
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the quarantine rows: each rejected line's source location, rejection reason and raw text."""
    return validated.filter("reason IS NOT NULL").selectExpr(
        "file_name", "line_no", "dataset", "reason", "line"
    )


def compute_run_fingerprint(
    batch: LandedBatch, config: RunConfig, tables: Mapping[str, str]
) -> str:
    """Return a fingerprint that two runs share only if they load the same lines with the same parameters."""
    return hashlib.sha256(
        repr((batch.fingerprint, config, sorted(tables.items()))).encode()
    ).hexdigest()


def load_delivery(
    batch: LandedBatch,
    warehouse: Warehouse,
    config: RunConfig,
    tables: Mapping[str, str],
    run_id: str,
    assume_snapshot: bool = False,
) -> DataFrame:
    """Overwrite the quarantine table and the four source tables, and return the load audit.

    Lines are parsed once and staged by dataset and outcome, so each load reads only its own partition. Tables
    are loaded sequentially, so the first failure stops the job, and a retry with the same ``run_id`` skips
    the tables already written. With ``assume_snapshot``, a roll file missing the year or period column
    defaults to the value in the run config.
    """
    output_tables = (QUARANTINE_TABLE, *tables.values(), AUDIT_TABLE)
    if all(warehouse.written_by(name) == run_id for name in output_tables):
        return [warehouse.register(name) for name in output_tables][-1]

    validated = validate_lines(batch.lines, batch.headers)
    validated = _fill_run_snapshot(validated, config) if assume_snapshot else validated
    staged = store(with_outcome(validated, config), "dataset", "outcome")
    accepted = staged.filter("outcome = 'loaded'")
    rejected = staged.filter("outcome = 'rejected'")
    warehouse.replace_once(
        QUARANTINE_TABLE, lambda: rejected_lines(rejected), run_id, config.expires_at
    )
    audit_inputs = [batch.files, staged.select("dataset", "outcome")]
    for dataset, name in tables.items():
        stored = warehouse.replace_once(
            name, partial(typed_records, accepted, dataset), run_id, config.expires_at
        )
        table_stats = stored.selectExpr(
            f"'{dataset}' AS dataset", "count(*) AS row_count"
        )
        audit_inputs.append(
            table_stats.withColumn(
                "expires_at", timestamp_literal(warehouse.expires_at(name))
            )
        )
    return warehouse.replace_once(
        AUDIT_TABLE, lambda: _audit(union_all(audit_inputs)), run_id, config.expires_at
    )


def ingest_all(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the landed files into four tables, set their expiry and return an audit that covers every line."""
    warehouse = warehouse or Warehouse(spark)
    tables = resolve_table_names(tables)
    batch = profile_landed_batch(read_table(spark, data_dir, "extract_lines"))
    return load_delivery(
        batch, warehouse, config, tables, compute_run_fingerprint(batch, config, tables)
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine landed lines that fail validation and return them with their rejection reasons."""
    rejected = rejected_lines(
        validate_lines(read_table(spark, data_dir, "extract_lines"))
    )
    return (
        (warehouse or Warehouse(spark)).replace(QUARANTINE_TABLE, rejected).drop("line")
    )


def lots_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite only the lots table, preserving keys, postal codes and quoted names."""
    lots = _read_valid_records(spark, data_dir, "lots")
    stored = (warehouse or Warehouse(spark)).replace("lots", lots, config.expires_at)
    return stored.selectExpr("file_name", "line_no", *EXTRACT_COLUMNS["lots"])


def abatements_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite only the abatements table with records for the run's tax year. Column order may vary by file."""
    abatements = filter_abatements_by_year(
        _read_valid_records(spark, data_dir, "abatements"), config
    )
    stored = (warehouse or Warehouse(spark)).replace(
        "abatements", abatements, config.expires_at
    )
    return stored.drop("posted_at")


def _read_valid_records(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    lines = read_table(spark, data_dir, "extract_lines").filter(
        F.col("dataset") == dataset
    )
    return typed_records(validate_lines(lines).filter("reason IS NULL"), dataset)


def _fill_run_snapshot(validated: DataFrame, config: RunConfig) -> DataFrame:
    # A record field is null only when the column is missing from its source file.
    snapshot = {"year": config.roll_year, "period": config.roll_period}
    defaults = F.array(
        *(F.lit(snapshot.get(name)) for name in SCHEMAS["assessments"].names)
    )
    filled = F.zip_with(
        "record", defaults, lambda field, default: F.coalesce(field, default)
    )
    return validated.withColumn(
        "record",
        F.when(F.col("dataset") == "assessments", filled).otherwise(F.col("record")),
    )


def _audit(audit_rows: DataFrame) -> DataFrame:
    return audit_rows.groupBy("dataset").agg(
        F.expr("count(file_name) AS files"),
        F.expr("count(outcome) AS data_lines"),
        F.expr("count_if(outcome = 'rejected') AS rejected_lines"),
        F.expr("count_if(outcome = 'filtered') AS filtered_lines"),
        F.expr("max(row_count) AS row_count"),
        F.expr("max(expires_at) AS expires_at"),
    )
