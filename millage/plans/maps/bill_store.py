"""Storage for published bills, optimized for data skipping on bounding-box queries and parcel key lookups.

The store is a table of Parquet files. Bills are clustered along a Hilbert curve, so each file covers a compact
area and its min/max coordinate statistics let most viewport queries skip it. Keys are spread across files, but
each file has a Bloom filter on its keys. Any Parquet engine can use both for data skipping.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.geo import Bounds, hilbert_index
from millage.functions.permalinks import DEFAULT_VIEW
from millage.operators.joins import broadcast_if_small
from millage.plans.billing.bills import BILLS_SCHEMA, read_bills_table
from millage.plans.billing.lookups import bills_by_key
from millage.plans.maps.views import view_bounds
from millage.plans.search.links import permalinks_decode
from millage.sources.scratch import store
from millage.sources.skipping import ScanResult, make_clustered_writer, scan_with_filter
from millage.sources.warehouse import VersionedTable, Warehouse

logger = logging.getLogger(__name__)

STORE_TABLE = "bills_by_place"
REPORT_TABLE = "fetch_report"

# Minimum number of data files, unless that would make the files too small.
MIN_PIECES = 200
MIN_PIECE_BILLS, MAX_PIECE_BILLS = 50, 250_000

_PROPERTY_KEY = "coalesce(CondoNumber, BoroughBlockLot) AS property_key"


def store_bills(
    bills: DataFrame, warehouse: Warehouse, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the store with the bills' published columns and return the stored rows."""
    bills = store(bills.select(*BILLS_SCHEMA.names))
    row_count = bills.count()
    rows_per_file = min(
        max(math.ceil(row_count / MIN_PIECES), MIN_PIECE_BILLS), MAX_PIECE_BILLS
    )
    # The property key mitigates skew by letting bills at the same location be split across tasks.
    sort_keys = [hilbert_index("Latitude", "Longitude"), F.expr(_PROPERTY_KEY)]
    writer = make_clustered_writer(
        sort_keys, "BoroughBlockLot", row_count, rows_per_file
    )
    return warehouse.replace(STORE_TABLE, bills, config.expires_at, write=writer)


def fetch_bills_in_box(bills: DataFrame, bounds: Bounds) -> ScanResult:
    """Fetch the stored bills within a bounding box, inclusive of its edges."""
    return scan_with_filter(bills, bounds.contains())


def fetch_bills_for_keys(bills: DataFrame, keys: Iterable[str | None]) -> ScanResult:
    """Fetch one bill per key for a small set of parcel keys. Duplicate, null and unknown keys are ignored."""
    scan = scan_with_filter(
        bills, F.col("BoroughBlockLot").isin(sorted(set(keys) - {None}))
    )
    return scan._replace(rows=_deduplicate_by_key(scan.rows))


def fetch_bills_for_selections(bills: DataFrame, selections: DataFrame) -> ScanResult:
    """Like ``fetch_bills_for_keys``, but for a DataFrame with any number of keys in ``bbl``.

    A semi join on the key column identifies the matching files, and only those are read in full.
    """
    keys = broadcast_if_small(
        selections.selectExpr("bbl AS BoroughBlockLot").dropna().distinct()
    )
    file_name = F.col("_metadata.file_name")
    matched_files = (
        bills.select("BoroughBlockLot", file_name)
        .join(keys, "BoroughBlockLot", "semi")
        .select("file_name")
    )
    # Safe to collect: this is a subset of the file listing that Spark already holds on the driver.
    pruned = bills.filter(
        file_name.isin([row.file_name for row in matched_files.distinct().collect()])
    )
    return ScanResult(
        store(_deduplicate_by_key(pruned.join(keys, "BoroughBlockLot", "semi"))),
        pruned.count(),
    )


def fetch_box(
    spark: SparkSession,
    folder: str,
    south: float,
    north: float,
    west: float,
    east: float,
) -> DataFrame:
    """Fetch bills within a bounding box from the store at ``folder`` and log the number of rows scanned."""
    return _log_fetch(
        fetch_bills_in_box(
            VersionedTable(spark, folder).read(), Bounds(south, north, west, east)
        )
    )


def fetch_keys(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Fetch bills by parcel key from the store at ``folder`` and log the number of rows scanned."""
    return _log_fetch(fetch_bills_for_keys(VersionedTable(spark, folder).read(), keys))


def bills_selective_reads(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the bill store, then query it by the default viewport and by the parcel keys of all permalinks.

    Return each bill with its data file and a flag per query showing whether that query returned it. The
    number of rows scanned and returned by each query is written to ``fetch_report``.
    """
    warehouse = warehouse or Warehouse(spark)
    stored = store_bills(read_bills_table(spark, data_dir, config), warehouse, config)
    scans = {
        "in_view": fetch_bills_in_box(stored, view_bounds(**DEFAULT_VIEW)),
        "linked": fetch_bills_for_selections(
            stored, permalinks_decode(spark, data_dir)
        ),
    }
    report = [
        {"fetch": name, "bills_read": scanned, "bills_returned": df.count()}
        for name, (df, scanned) in scans.items()
    ]
    warehouse.replace(
        REPORT_TABLE,
        spark.createDataFrame(pa.Table.from_pylist(report)),
        config.expires_at,
    )

    # File names consist of a task number, a write ID and a per-task file counter. Drop the write ID.
    file_id_expr = r"regexp_replace(_metadata.file_name, '^(part-[0-9]+)-.*(-c[0-9]+)[.].*', '$1$2') AS piece"
    result = stored.selectExpr(
        _PROPERTY_KEY, "Latitude", "Longitude", "TaxBill", file_id_expr
    )
    for name, scan in scans.items():
        result = result.join(
            scan.rows.selectExpr(_PROPERTY_KEY, f"true AS {name}"),
            "property_key",
            "left",
        )
    return result.fillna(False, list(scans))


def _deduplicate_by_key(bills: DataFrame) -> DataFrame:
    return bills_by_key(bills, *BILLS_SCHEMA.names).drop("bbl")


def _log_fetch(scan: ScanResult) -> DataFrame:
    logger.info("read %d stored bills to return %d", scan.read, scan.rows.count())
    return scan.rows
