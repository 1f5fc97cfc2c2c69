"""Tax bills under proposed class rate schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.money import class_rate
from millage.operators.joins import broadcast_if_small
from millage.plans.billing.bills import class_base_columns, read_bills
from millage.sources.tables import read_table


def compute_rate_changes(
    schedules: DataFrame, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compute the rate change for each schedule and configured tax class. Classes a schedule omits get zero."""
    return (
        schedules.select("schedule_name")
        .distinct()
        .withColumn(
            "tax_class",
            F.explode(F.lit(list(config.class_rates)).cast("array<bigint>")),
        )
        .join(schedules, ["schedule_name", "tax_class"], "left")
        .withColumn(
            "change",
            F.coalesce(F.col("tax_rate") - class_rate("tax_class", config), F.lit(0)),
        )
        .drop("tax_rate")
    )


def compare_schedules(
    bills: DataFrame, schedules: DataFrame, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compare current and proposed tax per schedule and class, counting properties that would pay more or less.

    Tax is linear in the rates, so the sources are joined and aggregated only once: a new bill is the
    unrounded current bill plus the property's tax base in each class times that class's rate change.
    A property joins to each schedule once, on its first taxed class, so tasks only hold the aggregates.
    """
    base_cols = class_base_columns(config)
    change_template = "sum(if(tax_class = {0:d}, change, NULL)) OVER (PARTITION BY schedule_name) AS change_{0:d}"
    changes = compute_rate_changes(schedules, config).selectExpr(
        "schedule_name", "tax_class", *map(change_template.format, base_cols)
    )
    first_taxed_class = F.coalesce(
        *(
            F.expr(f"if({base_col} IS NULL, NULL, {tax_class:d}L)")
            for tax_class, base_col in base_cols.items()
        )
    )
    tax_change_sql = " + ".join(
        f"coalesce({base_col} * change_{tax_class:d}, 0)"
        for tax_class, base_col in base_cols.items()
    )
    return (
        bills.filter("TaxBill IS NOT NULL")
        .withColumn("tax_class", first_taxed_class)
        .join(broadcast_if_small(changes.distinct()), "tax_class")
        .withColumn(
            "new_bill",
            F.expr(f"CAST(round(net_tax + ({tax_change_sql}), 2) AS decimal(18,2))"),
        )
        .groupBy("schedule_name", "TaxClass")
        .agg(
            F.expr("count(*) AS properties"),
            F.expr("sum(TaxBill) AS current_tax"),
            F.expr("sum(new_bill) AS proposed_tax"),
            F.expr("count_if(new_bill > TaxBill) AS paying_more"),
            F.expr("count_if(new_bill < TaxBill) AS paying_less"),
        )
    )


def rate_schedule_impact(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Recompute all bills under each proposed schedule and show who would pay more or less."""
    return compare_schedules(
        read_bills(spark, data_dir, config),
        read_table(spark, data_dir, "rate_schedules"),
        config,
    )
