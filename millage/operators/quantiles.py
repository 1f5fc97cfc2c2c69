"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds a whole group in one task. This module counts equal values first,
aggregates the counts into narrow buckets, and sorts only the buckets that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millage.operators.joins import lookup_join

# Buckets are logarithmic and 0.4% wide. For values with eight decimal places, a group has at most
# several thousand buckets, and a bucket of values below 1 has fewer than 400,000 distinct values.
_BUCKET_SQL = "floor(signum({0}) * log1p(abs({0}) * 1e8) * 256)"


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group and percent, with the ``by`` columns, ``percent``, ``quantile`` and ``group_size``.

    The quantile for percent p is the value at ascending rank max(1, ceil(p * n / 100)), computed
    with integer arithmetic. Null values are ignored; null group keys form their own groups.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by, F.expr(f"{value_col} AS quantile"))
        .agg(F.expr("count(*) AS _rows"))
        .withColumn("_bucket", F.expr(_BUCKET_SQL.format("quantile")))
    )

    group_window = Window.partitionBy(*by)
    ranks = f"""transform(array({", ".join(f"{percent:d}" for percent in percents)}),
        p -> struct(p AS percent, greatest(1, (p * group_size + 99) DIV 100) - (_through - _rows) AS rank))"""
    target_buckets = (
        value_counts.groupBy(*by, "_bucket")
        .agg(F.expr("sum(_rows) AS _rows"))
        .withColumns(
            {
                "group_size": F.sum("_rows").over(group_window),
                "_through": F.sum("_rows").over(group_window.orderBy("_bucket")),
            }
        )
        .selectExpr(
            *by,
            "_bucket",
            "group_size",
            f"filter({ranks}, w -> w.rank >= 1 AND w.rank <= _rows) AS _wanted",
        )
        .filter("size(_wanted) > 0")
    )

    bucket_window = Window.partitionBy(*by, "_bucket").orderBy("quantile")
    return (
        lookup_join(value_counts, target_buckets, [*by, "_bucket"], "inner")
        .withColumn("_through", F.sum("_rows").over(bucket_window))
        .selectExpr(
            *by,
            "explode(filter(_wanted, w -> w.rank > _through - _rows AND w.rank <= _through).percent) AS percent",
            "quantile",
            "group_size",
        )
    )


def exact_medians(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's ``by`` columns, median (the value at rank ceil(n / 2)) as ``output_col``, and ``group_size``."""
    return exact_quantiles(df, by, value_col, [50]).selectExpr(
        *by, f"quantile AS {output_col}", "group_size"
    )
