"""Deduplication, upserts, SCD Type 2 history and parcel lineage for the assessment roll."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.keys import normalize_key
from millage.operators.components import with_component
from millage.operators.joins import broadcast_if_small, lookup_join
from millage.operators.merging import apply_changes, compare_versions
from millage.plans.billing.parcels import filter_roll_snapshot
from millage.plans.ingest.extracts import count_snapshots
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_table
from millage.sources.warehouse import Warehouse

ROLL_TABLE = "roll"
HISTORY_TABLE = "assessment_history"
TENTATIVE_PERIOD = "1"

# A change in any of these columns creates a new version of a parcel.
TRACKED_COLUMNS = ("curtaxclass", "curmkttot", "curtxbtot", "curtxbextot")

# Deduplication keeps the row that sorts highest on these columns per parcel and snapshot. Nulls sort lowest.
DEDUP_ORDER = ("extracted_at", "curmkttot", "curtxbtot", "curtxbextot", "curtaxclass")


def get_latest_assessments(
    assessments: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per parcel and snapshot, with the row count before deduplication in ``source_rows``."""
    return (
        assessments.groupBy(normalize_key("parid").alias("parid"), "year", "period")
        .agg(
            F.expr(f"max(struct({', '.join((*DEDUP_ORDER, *keep))})) AS issue"),
            F.expr("count(*) AS source_rows"),
        )
        .selectExpr(
            "parid",
            "year",
            "period",
            *(f"issue.{name}" for name in (*TRACKED_COLUMNS, "extracted_at", *keep)),
            "source_rows",
        )
    )


def get_snapshot_values(assessments: DataFrame, year: str, period: str) -> DataFrame:
    """Return the tracked columns of a snapshot, deduplicated to one row per parcel."""
    return get_latest_assessments(
        filter_roll_snapshot(assessments, year, period)
    ).selectExpr("parid", *TRACKED_COLUMNS)


def merge_roll(
    snapshot: DataFrame, warehouse: Warehouse, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Atomically merge ``get_snapshot_values`` output into the roll table and return the action for each parcel."""
    target = warehouse.table(ROLL_TABLE).read()
    changes = checkpoint(compare_versions(target, snapshot, "parid", TRACKED_COLUMNS))
    warehouse.replace(
        ROLL_TABLE, apply_changes(target, changes, "parid"), config.expires_at
    )
    return changes.selectExpr(
        "key AS parid",
        "action",
        *(f"new.{name}" for name in TRACKED_COLUMNS),
        "old.curmkttot AS old_curmkttot",
    )


def build_scd2_history(assessments: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, collapsing a parcel's consecutive snapshots with equal values into one version.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    A version is closed when the parcel is missing from a snapshot, even if it reappears with the same values.
    """
    calendar = count_snapshots(assessments).selectExpr(
        "year",
        "period",
        "row_number() OVER (ORDER BY year, period) AS step",
        "year || '-' || period AS snapshot",
        "lead(year || '-' || period) OVER (ORDER BY year, period) AS next_snapshot",
    )
    # ``get_latest_assessments`` leaves one row per parcel and snapshot, regardless of duplicates in the source.
    parcel_window = "OVER (PARTITION BY parid ORDER BY step)"
    values = f"struct({', '.join(TRACKED_COLUMNS)})"
    return (
        get_latest_assessments(assessments)
        .join(broadcast_if_small(calendar), ["year", "period"])
        .selectExpr(
            "*",
            f"(lag(step) {parcel_window} = step - 1 AND lag({values}) {parcel_window} <=> {values}) IS NOT TRUE AS starts",
            f"(lead(step) {parcel_window} = step + 1 AND lead({values}) {parcel_window} <=> {values}) IS NOT TRUE AS ends",
        )
        .selectExpr(
            "parid",
            f"int(count_if(starts) {parcel_window}) AS version_no",
            *TRACKED_COLUMNS,
            f"last(if(starts, snapshot, NULL)) IGNORE NULLS {parcel_window} AS valid_from",
            "next_snapshot AS valid_to",
            "ends",
        )
        .filter("ends")
        .drop("ends")
    )


def trace_lineages(assessments: DataFrame) -> DataFrame:
    """Assign each parcel a lineage: its connected component over condominium numbers shared across all snapshots."""
    pairs = assessments.select(
        normalize_key("parid").alias("parid"),
        normalize_key("condo_number").alias("number"),
    )
    memberships = checkpoint(pairs.distinct())
    parcels = memberships.groupBy("parid").agg(F.expr("min(number) AS first_number"))
    # The vertices are condominium numbers, so only parcels that had more than one number add edges.
    condo_parcels = lookup_join(
        memberships.filter("number IS NOT NULL"), parcels, "parid"
    )
    components = checkpoint(
        with_component(
            condo_parcels, "number", condo_parcels.select("number", "first_number")
        )
    )
    lineages = components.groupBy("component").agg(
        F.expr("min(parid) AS lineage_id"),
        F.expr("count_if(number = first_number) AS lineage_parcels"),
        F.expr("count(DISTINCT number) AS lineage_condo_numbers"),
    )
    members = components.filter("number = first_number").select("parid", "component")
    non_condo_parcels = parcels.filter("first_number IS NULL").selectExpr(
        "parid", "parid AS lineage_id", "1L", "0L"
    )
    return (
        lookup_join(members, lineages, "component")
        .drop("component")
        .union(non_condo_parcels)
    )


def roll_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the roll, keeping the latest record per parcel and snapshot."""
    return get_latest_assessments(read_table(spark, data_dir, "assessments"))


def roll_upsert(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Merge the configured snapshot into the roll table, initializing it from that year's tentative roll if missing."""
    warehouse = warehouse or Warehouse(spark)
    assessments = read_table(spark, data_dir, "assessments")
    if not warehouse.table(ROLL_TABLE).exists():
        tentative = get_snapshot_values(assessments, config.roll_year, TENTATIVE_PERIOD)
        warehouse.replace(ROLL_TABLE, tentative, config.expires_at)
    return merge_roll(
        get_snapshot_values(assessments, config.roll_year, config.roll_period),
        warehouse,
        config,
    )


def assessment_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build each parcel's SCD Type 2 history from all snapshots and overwrite the history table."""
    history = build_scd2_history(read_table(spark, data_dir, "assessments"))
    return (warehouse or Warehouse(spark)).replace(HISTORY_TABLE, history)


def property_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign parcels a lineage ID that links them across condominium renumbering and splits."""
    return trace_lineages(read_table(spark, data_dir, "assessments"))
