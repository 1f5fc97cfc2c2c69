"""Abatements by quarter, case and programme. Duplicate rows and reversals are always included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.functions import prevent_pushdown
from millage.functions.keys import normalize_key
from millage.functions.times import parse_year
from millage.operators.joins import lookup_join
from millage.operators.ordered import top_k
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_table

QUARTERS = ("1Q", "2Q", "3Q", "4Q")
RECIPIENTS_PER_PROGRAMME = 20


def pivot_quarters(abatements: DataFrame) -> DataFrame:
    """Pivot each parcel's yearly abatements by quarter, flagging those missed when only Q2 is used."""
    quarter_sums = (
        F.expr(
            f"CAST(sum(if(period = '{period}', appliedabt, NULL)) AS decimal(18,2)) AS q{number}"
        )
        for number, period in enumerate(QUARTERS, start=1)
    )
    return (
        abatements.filter("parid IS NOT NULL AND taxyr IS NOT NULL")
        .filter(F.col("period").isin(*QUARTERS))
        .groupBy(normalize_key("parid").alias("parid"), "taxyr")
        .agg(*quarter_sums)
        .selectExpr(
            "*", "coalesce(q2, 0) = 0 AND greatest(q1, q3, q4, 0) > 0 AS missed_by_bill"
        )
    )


def find_consecutive_periods(abatements: DataFrame) -> DataFrame:
    """Find each case's maximal runs of consecutive quarters with a positive net abatement."""
    active_quarters = (
        abatements.filter("parid IS NOT NULL AND case_id IS NOT NULL")
        .filter(F.col("period").isin(*QUARTERS))
        .withColumn(
            "quarter",
            prevent_pushdown(4 * parse_year("taxyr") + F.ascii("period") - ord("1")),
        )
        .filter("quarter IS NOT NULL")
        .groupBy(normalize_key("parid").alias("parid"), "case_id", "quarter")
        .agg(F.expr("sum(appliedabt) AS amount"))
        .filter("amount > 0")
    )

    def format_quarter(quarter_sql: str) -> str:
        return f"lpad({quarter_sql} DIV 4, 4, '0') || '-' || ({quarter_sql} % 4 + 1) || 'Q'"

    # Gaps and islands: each case now has one row per quarter, so quarter minus row number is constant within a run.
    return (
        active_quarters.selectExpr(
            "*",
            "quarter - row_number() OVER (PARTITION BY parid, case_id ORDER BY quarter) AS run",
        )
        .groupBy("parid", "case_id", "run")
        .agg(
            F.expr(f"{format_quarter('min(quarter)')} AS first_quarter"),
            F.expr(f"{format_quarter('max(quarter)')} AS last_quarter"),
            F.expr("int(count(*)) AS quarters"),
            F.expr("CAST(sum(amount) AS decimal(18,2)) AS abated"),
        )
        .drop("run")
    )


def rank_recipients(
    abatements: DataFrame, k: int = RECIPIENTS_PER_PROGRAMME
) -> DataFrame:
    """Return the top ``k`` parcels by abatement amount per programme and year, with their share of the total."""
    programme_keys = ["taxyr", "abatement_code"]
    parcel_totals = checkpoint(
        abatements.dropna(subset=[*programme_keys, "parid", "appliedabt"])
        .groupBy(*programme_keys, normalize_key("parid").alias("parid"))
        .agg(
            F.expr("CAST(sum(appliedabt) AS decimal(18,2)) AS abated"),
            F.expr("count(DISTINCT case_id) AS cases"),
        )
    )
    programme_totals = parcel_totals.groupBy(*programme_keys).agg(
        F.expr("sum(abated) AS programme_total")
    )
    top_recipients = top_k(
        parcel_totals, programme_keys, [F.desc("abated"), "parid"], k, "recipient_rank"
    )
    return lookup_join(top_recipients, programme_totals, programme_keys).selectExpr(
        *programme_keys,
        "recipient_rank",
        "parid",
        "abated",
        "cases",
        "try_divide(double(abated), double(programme_total)) AS programme_share",
    )


def abatement_period_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each parcel's abatements by quarter to show which credits the bills omit."""
    return pivot_quarters(read_table(spark, data_dir, "abatements"))


def abatement_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when each abatement starts, pauses and ends."""
    return find_consecutive_periods(read_table(spark, data_dir, "abatements"))


def top_abatement_recipients(
    spark: SparkSession, data_dir: str, k: int = RECIPIENTS_PER_PROGRAMME
) -> DataFrame:
    """Return the top ``k`` parcels by amount received for each abatement programme and year."""
    return rank_recipients(read_table(spark, data_dir, "abatements"), k)
