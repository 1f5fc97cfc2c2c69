"""Streaming counts of property tax views by day and district, derived from opened permalinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.times import utc_date
from millage.plans.billing.bills import read_district_bills
from millage.plans.billing.lookups import bills_by_key
from millage.plans.search.links import decode_fragments
from millage.sources.scratch import store
from millage.sources.tables import stream_table
from millage.sources.warehouse import Warehouse
from millage.streaming.sinks import materialize_aggregate, landed

VIEWS_TABLE = "live_daily_views"
VIEWS_FOLDER = "property_views"

_GROUP = ("view_date", "AssemblyDistrict")

# Maps each metric to the column whose distinct values it counts.
_COUNTS = {"views": "link_id", "properties": "bbl", "visitors": "visitor_id"}


def count_daily_views(views_df: DataFrame) -> DataFrame:
    """Compute exact distinct counts by day and district.

    Structured Streaming does not support distinct aggregations, so links, properties and visitors are first
    deduplicated per day and district. A crawler or a popular address therefore costs one state row per day.
    """
    map_entries = ", ".join(
        f"'{metric}', string({column})" for metric, column in _COUNTS.items()
    )
    return (
        views_df.withColumn("view_date", utc_date("opened_at"))
        .selectExpr(*_GROUP, f"explode(map({map_entries})) AS (kind, item)")
        .filter("item IS NOT NULL")
        .dropDuplicates()
        .groupBy(*_GROUP)
        .agg(
            *(F.expr(f"count_if(kind = '{metric}') AS {metric}") for metric in _COUNTS)
        )
    )


def stream_property_views(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain counts of views, viewed properties and visitors per UTC day and assembly district."""
    warehouse = warehouse or Warehouse(spark)
    districts_df = store(
        bills_by_key(read_district_bills(spark, data_dir, config), "AssemblyDistrict")
    )
    joined_df = decode_fragments(stream_table(spark, data_dir, "permalinks")).join(
        districts_df, "bbl"
    )
    with landed(joined_df, warehouse, VIEWS_FOLDER, poll_seconds) as (
        views_df,
        upstream_query,
    ):
        return materialize_aggregate(
            count_daily_views(views_df),
            _GROUP,
            warehouse,
            VIEWS_TABLE,
            poll_seconds,
            upstream_query,
        )
