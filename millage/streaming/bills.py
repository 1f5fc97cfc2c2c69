"""Update tax bills incrementally as abatements are posted against a static assessment roll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.keys import normalize_key
from millage.operators.joins import lookup_join
from millage.plans.billing.bills import (
    billed_amounts,
    filter_located,
    build_parcel_ledger,
    roll_up_properties,
)
from millage.plans.billing.parcels import filter_billed_abatements, filter_billed_roll
from millage.sources.schemas import SCHEMAS
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_tables, stream_table
from millage.sources.warehouse import Warehouse
from millage.streaming.sinks import (
    INITIAL_BATCH_ID,
    LiveTable,
    materialize_aggregate,
    landed,
)

BILLS_TABLE = "live_bills"
MEMBERS_TABLE = "bill_members"
CREDITS_FOLDER = "credited_members"


def build_bill_members(
    assessments: DataFrame, lots: DataFrame, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return each billed property's parcels with their multiplicity and the property's value and pre-abatement tax."""
    empty_abatements = lots.sparkSession.createDataFrame(
        [], SCHEMAS["abatements"]
    ).limit(0)
    ledger = checkpoint(
        build_parcel_ledger(
            filter_billed_roll(assessments, config), lots, empty_abatements, config
        )
    )
    properties = filter_located(roll_up_properties(ledger, config), config).selectExpr(
        "property_key",
        "CurrentMarketTotalValue",
        "CAST(net_tax AS decimal(26,6)) AS gross_tax",
    )
    members = ledger.select(
        "BoroughBlockLot", "property_key", "members", "taxed_members"
    )
    return lookup_join(members, properties, "property_key", "inner")


def aggregate_credited_bills(credited_members: DataFrame) -> DataFrame:
    """Aggregate ``build_bill_members`` rows, each with an ``appliedabt``, into one bill per property.

    Credits are summed exactly and the bill is rounded from their total, so rounding errors never accumulate.
    """
    totals = credited_members.groupBy("property_key").agg(
        F.expr("max(CurrentMarketTotalValue) AS CurrentMarketTotalValue"),
        F.expr("max(gross_tax) AS gross_tax"),
        F.expr("CAST(sum(appliedabt * members) AS decimal(28,2)) AS granted"),
        F.expr("CAST(sum(appliedabt * taxed_members) AS decimal(28,2)) AS deducted"),
    )
    amounts = billed_amounts("net_tax", "granted")
    return (
        totals.withColumn("net_tax", F.expr("gross_tax - coalesce(deducted, 0)"))
        .withColumns(amounts)
        .selectExpr(
            "property_key",
            "CAST(round(gross_tax, 2) AS decimal(18,2)) AS initial_bill",
            *amounts,
        )
    )


def stream_bill_updates(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each property's bill and tax rate as abatements arrive."""
    warehouse = warehouse or Warehouse(spark)
    if not warehouse.table(MEMBERS_TABLE).exists():
        warehouse.replace(
            MEMBERS_TABLE,
            build_bill_members(
                *read_tables(spark, data_dir, "assessments", "lots"), config
            ),
        )
    members = warehouse.table(MEMBERS_TABLE).read()
    initial_bills = aggregate_credited_bills(
        members.selectExpr("*", "CAST(NULL AS decimal(18,2)) AS appliedabt")
    )
    LiveTable(warehouse, BILLS_TABLE, initial_bills.schema, ["property_key"]).add(
        initial_bills, INITIAL_BATCH_ID
    )

    abatements = filter_billed_abatements(
        stream_table(spark, data_dir, "abatements"), config
    ).filter("appliedabt IS NOT NULL")
    credits = abatements.select(
        normalize_key("parid").alias("BoroughBlockLot"), "appliedabt"
    )
    with landed(
        credits.join(members, "BoroughBlockLot"),
        warehouse,
        CREDITS_FOLDER,
        poll_seconds,
    ) as (joined, upstream_query):
        return materialize_aggregate(
            aggregate_credited_bills(joined),
            ["property_key"],
            warehouse,
            BILLS_TABLE,
            poll_seconds,
            upstream_query,
        )
