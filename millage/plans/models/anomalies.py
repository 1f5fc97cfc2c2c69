"""Rank parcels on the assessment roll for manual review, most anomalous first.

Several measures are computed for each parcel and standardized within its tax class using the
median and interdecile range, which are robust to the outliers being detected.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.keys import major_tax_class
from millage.functions.money import class_rate
from millage.functions.times import parse_year
from millage.operators.joins import lookup_join
from millage.operators.ordered import with_rank
from millage.operators.quantiles import exact_quantiles
from millage.plans.billing.parcels import (
    filter_abatements_by_period,
    deduplicate_lots,
    sum_abatements,
)
from millage.plans.history.roll import get_latest_assessments
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_tables


class Measure(NamedTuple):
    """A SQL expression and the minimum spread to use when most parcels in a tax class share the same value."""

    formula: str
    least_spread: float


# Values and changes use a log scale, so halving and doubling are equally anomalous.
MEASURES = {
    "value_per_area": Measure(
        "ln(curmkttot) - coalesce(ln(gross_sqft), ln(bldgarea))", 0.1
    ),
    "assessed_share": Measure("ln(curtxbtot) - ln(curmkttot)", 0.1),
    "exempt_share": Measure("try_divide(curtxbextot, curtxbtot)", 0.25),
    "abated_share": Measure(
        "try_divide(double(coalesce(abated, 0)), curtxbtot * double(rate))", 0.25
    ),
    "market_change": Measure("ln(curmkttot) - ln(earlier.curmkttot)", 0.05),
    "taxable_change": Measure("ln(curtxbtot) - ln(earlier.curtxbtot)", 0.05),
}

# Data quality rules that flag invalid records regardless of the tax class's distribution.
FAULT_RULES = {
    "missing_value": "curmkttot IS NULL OR curtxbtot IS NULL OR curtxbextot IS NULL",
    "negative_value": "least(curmkttot, curtxbtot, curtxbextot) < 0",
    "taxable_above_market": "curtxbtot > curmkttot",
    "exempt_above_taxable": "curtxbextot > curtxbtot",
    "unknown_class": "rate IS NULL",
}

# Both in standard deviations: the penalty for a rule violation, and the scale beyond which deviations grow
# logarithmically. Damping is strictly increasing, so the more anomalous of two parcels still ranks first.
FAULT_DEVIATION = 8.0
DAMPING_SCALE = 25.0

# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_NORMAL_SPREAD = 2.5631


def measure_parcels(
    assessments: DataFrame,
    lots: DataFrame,
    abatements: DataFrame,
    config: RunConfig = DEFAULT_RUN,
) -> DataFrame:
    """Evaluate ``MEASURES`` and ``FAULT_RULES`` on each parcel's latest assessment.

    Changes are relative to the parcel's most recent assessment from an earlier year.
    """
    window = "OVER (PARTITION BY parid ORDER BY year, period)"
    latest = (
        get_latest_assessments(assessments, keep=["gross_sqft"])
        .selectExpr("*", f"lead(year) {window} AS next_year")
        .selectExpr(
            "*",
            f"last(if(next_year > year, (curmkttot, curtxbtot), NULL)) IGNORE NULLS {window} AS earlier",
        )
        .filter("next_year IS NULL")
        .withColumns(
            {
                "TaxClass": major_tax_class("curtaxclass"),
                "credit_year": parse_year("year") - 1,
            }
        )
    )
    period_abatements = filter_abatements_by_period(abatements, config).withColumn(
        "credit_year", parse_year("taxyr")
    )
    abatement_totals = sum_abatements(period_abatements, by=["credit_year"]).selectExpr(
        "BoroughBlockLot AS parid", "credit_year", "SumOfAppliedAbatements AS abated"
    )
    return (
        latest.join(
            deduplicate_lots(lots, "bldgarea").withColumnRenamed("bbl", "parid"),
            "parid",
            "left",
        )
        .join(abatement_totals, ["parid", "credit_year"], "left")
        .withColumn("rate", class_rate("TaxClass", config))
        .selectExpr(
            "parid",
            "year",
            "period",
            "TaxClass",
            *(
                f"rint(({measure.formula}) * 1e4) / 1e4 AS {name}"
                for name, measure in MEASURES.items()
            ),
            *(
                f"({condition}) IS TRUE AS {name}"
                for name, condition in FAULT_RULES.items()
            ),
        )
    )


def score_parcels(parcel_measures: DataFrame) -> DataFrame:
    """Compute each parcel's ``anomaly_score``, ``main_reason`` and 1-based ``review_rank``.

    The score is the Euclidean norm of the parcel's deviations, so 0 is entirely typical.
    """
    parcel_measures = checkpoint(parcel_measures)
    unpivoted = parcel_measures.unpivot("TaxClass", list(MEASURES), "measure", "value")
    # Safe to broadcast: a tax class is a single digit or null, so there are at most 11 small rows.
    class_quantiles = F.broadcast(
        exact_quantiles(unpivoted, ["TaxClass", "measure"], "value", [10, 50, 90])
        .groupBy("TaxClass")
        .agg(
            *(
                F.expr(
                    f"sort_array(collect_list(if(measure = '{name}', quantile, NULL))) AS usual_{name}"
                )
                for name in MEASURES
            )
        )
    )

    def deviation_expr(name: str) -> str:
        spread = f"greatest((usual_{name}[2] - usual_{name}[0]) / {_NORMAL_SPREAD}, {MEASURES[name].least_spread})"
        z_score = f"abs({name} - usual_{name}[1]) / {spread}"
        return f"if({name} IS NULL, 0, {DAMPING_SCALE} * log1p({z_score} / {DAMPING_SCALE})) AS {name}"

    id_cols = ["parid", "year", "period", "TaxClass"]
    reasons = [*MEASURES, *FAULT_RULES]
    sum_of_squares = " + ".join(f"{name} * {name}" for name in reasons)
    reason_structs = ", ".join(
        f"struct({name} AS size, '{name}' AS reason)" for name in reasons
    )
    scored = (
        lookup_join(parcel_measures, class_quantiles, "TaxClass")
        .selectExpr(
            *id_cols,
            *map(deviation_expr, MEASURES),
            *(f"if({c}, {FAULT_DEVIATION}D, 0) AS {c}" for c in FAULT_RULES),
        )
        .selectExpr(
            *id_cols,
            f"round(sqrt({sum_of_squares}), 4) AS anomaly_score",
            f"greatest({reason_structs}).reason AS main_reason",
            "-anomaly_score AS typicality",
        )
    )
    return with_rank(scored, [], ["typicality", "parid"]).selectExpr(
        *id_cols,
        "anomaly_score",
        "if(anomaly_score > 0, main_reason, NULL) AS main_reason",
        "rank AS review_rank",
    )


def assessment_anomaly_scores(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Score each parcel for anomalous values, tax relief and value changes to prioritize manual review."""
    return score_parcels(
        measure_parcels(
            *read_tables(spark, data_dir, "assessments", "lots", "abatements"), config
        )
    )
