"""Write Parquet tables clustered for data skipping, and measure how many rows a filter scans."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millage.sources.scratch import checkpoint
from millage.sources.warehouse import Writer

# At this false positive rate, a ten-key lookup reads about 1 in 10,000 of the files that contain none of the keys.
BLOOM_FILTER_FPP = 1e-5

# Minimum files per task. This limits small files, since each task's last file is only partly full.
_FILES_PER_TASK = 4


class ScanResult(NamedTuple):
    """The ``rows`` matching a filter, and the number of rows the scan ``read`` to find them."""

    rows: DataFrame
    read: int


def make_clustered_writer(
    sort_columns: Sequence[Column], key: str, row_count: int, rows_per_file: int
) -> Writer:
    """Return a writer that clusters ``row_count`` rows into files by ``sort_columns``, with Bloom filters on ``key``.

    Readers can then skip files using Parquet min/max statistics for the sort columns and Bloom filters for the key.
    """
    options = {
        "maxRecordsPerFile": rows_per_file,
        f"parquet.enable.dictionary#{key}": False,
        f"parquet.bloom.filter.enabled#{key}": True,
        # Parquet's Bloom filter sizing ignores the split-block layout, so it undersizes at low false positive rates.
        f"parquet.bloom.filter.expected.ndv#{key}": 2 * rows_per_file,
        f"parquet.bloom.filter.fpp#{key}": BLOOM_FILTER_FPP,
        "parquet.bloom.filter.max.bytes": 2**24,
    }

    def write(df: DataFrame, folder: str) -> None:
        num_partitions = max(1, row_count // (_FILES_PER_TASK * rows_per_file))
        num_partitions = min(
            num_partitions,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        partitioned = df.withColumn(
            "_place", F.struct(*sort_columns)
        ).repartitionByRange(num_partitions, "_place")
        partitioned.sortWithinPartitions("_place").drop("_place").write.options(
            **options
        ).parquet(folder)

    return write


def scan_with_filter(table: DataFrame, condition: Column) -> ScanResult:
    """Filter a Parquet table and report the rows read after data skipping, from the scan's ``numOutputRows`` metric."""
    filtered = table.filter(condition)
    rows = checkpoint(filtered)
    scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
    return ScanResult(rows, scan.metrics().apply("numOutputRows").value())
