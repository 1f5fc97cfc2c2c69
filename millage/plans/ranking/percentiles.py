"""Each property's percentile within its tax class, and the fields used to display the comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.operators.joins import lookup_join
from millage.plans.billing.bills import read_bills
from millage.plans.ranking.cut_points import (
    compute_cut_point_lists,
    normalize_stored_cut_points,
)
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_table

# Text colours for rates below and above the class median.
LOWER_COLOUR = "#137900"
HIGHER_COLOUR = "#F12F4D"


def with_comparison(bills: DataFrame, cut_point_lists: DataFrame) -> DataFrame:
    """Add ``position``, ``percentile``, ``direction``, ``share`` and ``comparison_colour``.

    ``position`` is the index of the first of the class's ``cut_points`` at or above the rate, or the
    array length if there is none. The comparison reads "``direction`` than ``share`` percent of the
    class". All five columns are null if the rate is null or the class has no cut points.
    """
    # Binary search the running maximum: it is always sorted and first reaches a rate at the same index as the list.
    search_arrays = cut_point_lists.filter("size(cut_points) > 0").selectExpr(
        "TaxClass",
        "size(cut_points) AS places",
        "transform(cut_points, (c, i) -> coalesce(array_max(slice(cut_points, 1, i + 1)), double('-inf'))) AS maxima",
        "transform(sequence(length(bin(places)) - 1, 0), bit -> shiftleft(1, bit)) AS strides",
    )
    binary_search_sql = """aggregate(strides, 0, (below, stride) ->
        if(get(maxima, below + stride - 1) < EffectiveTaxRate, below + stride, below))"""
    return (
        lookup_join(bills, search_arrays, "TaxClass")
        .selectExpr(
            *bills.columns,
            "places",
            f"if(EffectiveTaxRate IS NULL, NULL, {binary_search_sql}) AS position",
        )
        .selectExpr(
            "*",
            "position / places * 100 AS percentile",
            "CASE WHEN percentile < 50 THEN 'lower' WHEN percentile >= 50 THEN 'higher' END AS direction",
            "int((200L * greatest(position, places - position) + places) DIV (2 * places)) AS share",
            f"CASE direction WHEN 'lower' THEN '{LOWER_COLOUR}' WHEN 'higher' THEN '{HIGHER_COLOUR}' END"
            " AS comparison_colour",
        )
        .drop("places")
    )


def rank_rates(bills: DataFrame) -> DataFrame:
    """Compare every bill's rate with cut points computed from the same bills."""
    rates = checkpoint(bills.selectExpr("property_key", "TaxClass", "EffectiveTaxRate"))
    # Safe to broadcast: a tax class is one digit, so there are at most ten lists of 101 numbers.
    return with_comparison(rates, F.broadcast(compute_cut_point_lists(rates)))


def measure_drift(bills: DataFrame, stored_lists: DataFrame) -> DataFrame:
    """Measure, per class, how property percentiles shift between the stored and recomputed cut points."""
    recomputed = rank_rates(bills).selectExpr(
        "TaxClass",
        "EffectiveTaxRate",
        "percentile AS fresh",
        "direction AS fresh_direction",
    )
    return (
        with_comparison(recomputed, stored_lists)
        .groupBy("TaxClass")
        .agg(
            F.expr("count(fresh, percentile) AS properties"),
            F.expr("avg(abs(fresh - percentile)) AS mean_shift"),
            F.expr("max(abs(fresh - percentile)) AS max_shift"),
            F.expr("count_if(fresh > percentile) AS moved_up"),
            F.expr("count_if(fresh < percentile) AS moved_down"),
            F.expr("count_if(fresh_direction <> direction) AS flipped"),
        )
        .filter("properties > 0")
    )


def rate_percentiles(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Rank every property's rate within its class against recomputed cut points."""
    return rank_rates(read_bills(spark, data_dir, config))


def cut_point_drift(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Measure the drift of the stored cut points against current bills, to show when they need refreshing."""
    stored_lists = normalize_stored_cut_points(
        read_table(spark, data_dir, "stored_cut_points")
    )
    return measure_drift(read_bills(spark, data_dir, config), stored_lists)
