"""Distinct owner counts and per-owner portfolio totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import prevent_pushdown
from millage.functions.keys import borough_digit
from millage.functions.sketches import distinct_sketch, merged_estimate
from millage.functions.text import known_owner
from millage.operators.joins import lookup_join
from millage.operators.ordered import RunningAggregate, with_running_aggregates
from millage.plans.billing.bills import read_bills
from millage.plans.billing.measures import (
    pooled_totals,
    aggregate_with_subtotals,
    filter_valued_bills,
)
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_table


def with_owner_name(df: DataFrame, owner_col: str) -> DataFrame:
    """Add the normalized ``owner_name`` and drop rows with an unknown owner."""
    return df.withColumn("owner_name", prevent_pushdown(known_owner(owner_col))).filter(
        "owner_name IS NOT NULL"
    )


def rank_portfolios(bills: DataFrame) -> DataFrame:
    """Aggregate bills by owner and rank owners by market value. Ties share a rank."""
    owner_totals = checkpoint(
        with_owner_name(filter_valued_bills(bills), "OwnerName")
        .groupBy("owner_name")
        .agg(
            *pooled_totals(),
            F.expr("count(DISTINCT CommunityDistrict) AS community_districts"),
        )
    )
    value_counts = owner_totals.groupBy("market_value").agg(
        F.expr("count(*) AS owners")
    )
    ranks = with_running_aggregates(
        value_counts,
        [],
        ["market_value"],
        {"at_or_above": RunningAggregate("sum", "owners", "onward")},
    )
    return lookup_join(
        owner_totals,
        ranks.selectExpr("market_value", "at_or_above - owners + 1 AS value_rank"),
        "market_value",
    )


def estimate_owner_counts(assessments: DataFrame) -> DataFrame:
    """Estimate distinct owners by year and borough, merging the per-group sketches for subtotals."""
    sketches = (
        with_owner_name(assessments, "owner")
        .groupBy("year", borough_digit("parid").alias("borough_digit"))
        .agg(
            F.expr("count(*) AS roll_rows"),
            distinct_sketch("owner_name").alias("names"),
        )
    )
    return aggregate_with_subtotals(
        sketches,
        "year",
        "borough_digit",
        F.expr("sum(roll_rows) AS roll_rows"),
        merged_estimate("names").alias("owners"),
    )


def owner_portfolios(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compute total holdings and tax for every owner shown on the map."""
    return rank_portfolios(read_bills(spark, data_dir, config))


def distinct_owners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct owners on the assessment roll, with about 1% relative error."""
    return estimate_owner_counts(read_table(spark, data_dir, "assessments"))
