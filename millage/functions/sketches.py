"""Mergeable HyperLogLog (HLL) sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.functions import ColumnOrName

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(col: ColumnOrName) -> Column:
    """Aggregate the non-null values of a column of any type into an HLL sketch."""
    return F.hll_sketch_agg(F.when(F.isnotnull(col), F.xxhash64(col)), _REGISTER_BITS)


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate the distinct count from a sketch."""
    return F.hll_sketch_estimate(sketch)


def merged_estimate(sketch: ColumnOrName) -> Column:
    """Merge sketches across rows and estimate the distinct count of their union."""
    return distinct_estimate(F.hll_union_agg(sketch))
