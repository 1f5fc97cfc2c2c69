"""Compute bills from tables bucketed by parcel, so that the joins need no shuffle.

The sources update on different schedules: the lot file yearly, the roll twice a year, the abatements continuously.
Each is therefore pre-aggregated by parcel on arrival and written to a table bucketed by the normalized key. Any
number of runs, with any rates, can then use bucketed joins. Pre-aggregating also prevents bucket skew, since
even a parcel with a third of a source's rows is stored as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import money
from millage.operators.joins import union_all
from millage.plans.billing.bills import (
    BILLS_SCHEMA,
    BILLS_TABLE,
    VALUE_COLUMNS,
    join_parcel_sums,
    filter_located,
    roll_up_properties,
    sum_entries,
    sum_lots,
)
from millage.plans.billing.districts import with_assembly_district
from millage.plans.billing.parcels import (
    filter_billed_abatements,
    filter_billed_roll,
    normalize_roll,
    sum_abatements,
)
from millage.sources.tables import compute_files_fingerprint, read_table
from millage.sources.warehouse import BUCKETS_PROPERTY, ORIGIN_PROPERTY, Warehouse

# Maps each large source to its parcel-bucketed table.
PARCEL_TABLES = {
    "assessments": "parcel_roll",
    "lots": "parcel_lots",
    "abatements": "parcel_abatements",
}


def sum_by_parcel(
    source: DataFrame, dataset: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Pre-aggregate a source's billed rows by ``BoroughBlockLot``. The result is independent of the tax rates."""
    if dataset == "lots":
        return sum_lots(source)
    if dataset == "abatements":
        return sum_abatements(filter_billed_abatements(source, config))
    tax_base = money.tax_base("CurrentTaxableValue", "CurrentExemptionValue")
    return (
        normalize_roll(filter_billed_roll(source, config))
        .groupBy("BoroughBlockLot", "CondoNumber", "TaxClass", "IsCondoUnit")
        .agg(
            F.count("*").alias("roll_rows"),
            F.count(tax_base).alias("based_rows"),
            F.sum(tax_base).alias("base"),
            *(F.sum(column).alias(column) for column in VALUE_COLUMNS),
        )
    )


def write_bucketed_table(
    data_dir: str,
    dataset: str,
    warehouse: Warehouse,
    config: RunConfig = DEFAULT_RUN,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite one source's bucketed table and return its rows.

    ``buckets`` defaults to the bucket count of the warehouse's existing parcel tables or, if there are none, to
    the session's number of shuffle partitions.
    """
    bucket_counts = (
        warehouse.table(table_name).properties().get(BUCKETS_PROPERTY)
        for table_name in PARCEL_TABLES.values()
    )
    buckets = buckets or int(
        next(
            filter(None, bucket_counts),
            warehouse.spark.conf.get("spark.sql.shuffle.partitions"),
        )
    )
    # Compute the fingerprint before reading, so that a file arriving in between marks the table as stale.
    fingerprint = compute_files_fingerprint(warehouse.spark, data_dir, dataset)
    parcel_sums = sum_by_parcel(
        read_table(warehouse.spark, data_dir, dataset), dataset, config
    )
    table_name = PARCEL_TABLES[dataset]
    filter_description = _describe_billing_filter(dataset, config)
    return warehouse.replace_bucketed(
        table_name,
        parcel_sums,
        "BoroughBlockLot",
        buckets,
        config.expires_at,
        filter_description,
        fingerprint,
    )


def find_outdated_sources(
    warehouse: Warehouse, config: RunConfig = DEFAULT_RUN
) -> list[str]:
    """Return the sources whose bucketed table is missing, was built for a different year or period, or has expired."""
    return [
        dataset
        for dataset, table_name in PARCEL_TABLES.items()
        if warehouse.written_by(table_name) != _describe_billing_filter(dataset, config)
        or warehouse.expires_at(table_name) <= config.run_time
    ]


def find_changed_sources(data_dir: str, warehouse: Warehouse) -> list[str]:
    """Return the sources in ``data_dir`` whose file fingerprint differs from the one stored with their bucketed table."""
    fingerprints = {
        dataset: compute_files_fingerprint(warehouse.spark, data_dir, dataset)
        for dataset in PARCEL_TABLES
    }
    return [
        dataset
        for dataset, table_name in PARCEL_TABLES.items()
        if fingerprints[dataset]
        not in (None, warehouse.table(table_name).properties().get(ORIGIN_PROPERTY))
    ]


def read_bucketed_ledger(
    warehouse: Warehouse, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Build the parcel ledger from the bucketed tables. Each task joins matching buckets, so there is no shuffle."""
    if outdated := find_outdated_sources(warehouse, config):
        raise RuntimeError(
            f"{', '.join(outdated)} must first be stored by parcel for this run"
        )
    roll, lots, abatements = (
        warehouse.register(table_name) for table_name in PARCEL_TABLES.values()
    )
    return join_parcel_sums(
        sum_entries(roll, config), lots.hint("merge"), abatements.hint("merge"), config
    )


def parcel_buckets(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
    datasets: Sequence[str] = tuple(PARCEL_TABLES),
    buckets: int | None = None,
) -> DataFrame:
    """Write some or all of the large sources, aggregated and bucketed by parcel, and report bucket skew."""
    warehouse = warehouse or Warehouse(spark)
    reports = []
    for dataset in datasets:
        bucketed_df = write_bucketed_table(
            data_dir, dataset, warehouse, config, buckets
        )
        bucket_sizes = bucketed_df.groupBy(F.col("_metadata.file_name")).count()
        reports.append(
            bucket_sizes.selectExpr(
                f"'{dataset}' AS dataset",
                "coalesce(sum(count), 0) AS row_count",
                "count(*) AS filled_buckets",
                "coalesce(max(count), 0) AS largest_bucket",
            )
        )
    return union_all(reports)


def bucketed_tax_bills(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite the bills table like ``estimated_tax_bills``, but join the sources with shuffle-free bucketed joins.

    A source is read only if its files have changed, or if its bucketed table for the run's year and period is missing
    or expired. A source that is absent from ``data_dir`` is billed from its existing bucketed table.
    """
    warehouse = warehouse or Warehouse(spark)
    for dataset in sorted(
        {
            *find_outdated_sources(warehouse, config),
            *find_changed_sources(data_dir, warehouse),
        }
    ):
        write_bucketed_table(data_dir, dataset, warehouse, config)
    properties = filter_located(
        roll_up_properties(read_bucketed_ledger(warehouse, config), config), config
    )
    bills = with_assembly_district(
        properties, read_table(spark, data_dir, "districts")
    ).select(*BILLS_SCHEMA.names)
    return warehouse.replace(
        BILLS_TABLE, bills.sortWithinPartitions("BoroughBlockLot"), config.expires_at
    )


def _describe_billing_filter(dataset: str, config: RunConfig) -> str:
    """Return a human-readable description of the filter that selects a source's billed rows."""
    return {
        "assessments": f"year {config.roll_year}, period {config.roll_period}",
        "abatements": f"year {config.abatement_year}, period {config.abatement_period}",
        "lots": "all",
    }[dataset]
