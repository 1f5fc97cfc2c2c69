"""Helpers for the few steps that process a partition's rows as arrays."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Below this row count, task startup overhead exceeds the processing time.
_MIN_ROWS_PER_TASK = 25_000


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def compute_task_count(materialized_df: DataFrame, max_rows_per_task: int) -> int:
    """Count the rows and return a task count that respects ``max_rows_per_task`` and uses the available cores."""
    num_rows = materialized_df.count()
    num_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(num_rows / max_rows_per_task),
        min(num_cores, num_rows // _MIN_ROWS_PER_TASK),
    )


def apply_to_slices(
    rows: DataFrame,
    slice_col: str,
    num_slices: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each slice in its own task, using the zero-based ``slice_col`` as the partition ID.

    A plain ``groupBy`` would hash-partition the IDs, giving some tasks several slices and others none.
    """
    return (
        rows.repartitionById(num_slices, slice_col)
        .groupBy(slice_col)
        .applyInArrow(func, schema.toNullable())
    )
