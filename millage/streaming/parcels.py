"""Per-parcel tables maintained by streaming aggregations that emit only the keys updated in each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.functions.keys import normalize_key
from millage.plans.history.roll import DEDUP_ORDER, TRACKED_COLUMNS
from millage.sources.tables import stream_table
from millage.sources.warehouse import Warehouse
from millage.streaming.sinks import materialize_aggregate

TOTALS_TABLE = "live_abatement_totals"
LATEST_TABLE = "live_latest_assessments"


def aggregate_by_period(abatements: DataFrame) -> DataFrame:
    """Compute each parcel's abatement count, total and latest posting time by raw tax year and period values."""
    return (
        abatements.dropna(subset=["parid", "taxyr", "period"])
        .groupBy(normalize_key("parid").alias("parid"), "taxyr", "period")
        .agg(
            F.expr("count(*) AS abatement_rows"),
            F.expr("CAST(sum(appliedabt) AS decimal(18,2)) AS abated"),
            F.expr("max(posted_at) AS last_posted_at"),
        )
    )


def get_latest_assessments(assessments: DataFrame) -> DataFrame:
    """Return the latest record in each parcel's latest snapshot. ``max`` makes this independent of arrival order."""
    return (
        assessments.groupBy(normalize_key("parid").alias("parid"))
        .agg(F.expr(f"max(struct(year, period, {', '.join(DEDUP_ORDER)})) AS newest"))
        .selectExpr(
            "parid",
            *(
                f"newest.{name}"
                for name in ("year", "period", *TRACKED_COLUMNS, "extracted_at")
            ),
        )
    )


def stream_abatement_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each parcel's abatement totals as credits are posted."""
    keys = ["parid", "taxyr", "period"]
    totals = aggregate_by_period(stream_table(spark, data_dir, "abatements"))
    return materialize_aggregate(
        totals, keys, warehouse or Warehouse(spark), TOTALS_TABLE, poll_seconds
    )


def stream_latest_assessment(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each parcel's latest assessment from roll records that may arrive out of order."""
    latest = get_latest_assessments(stream_table(spark, data_dir, "assessments"))
    return materialize_aggregate(
        latest, ["parid"], warehouse or Warehouse(spark), LATEST_TABLE, poll_seconds
    )
