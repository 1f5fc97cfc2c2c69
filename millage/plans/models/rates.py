"""Tax rate analysis: regression on property value and age, and clustering of blocks into segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.plans.billing.bills import read_bills
from millage.plans.billing.measures import taxable, filter_valued_bills
from millage.plans.models.lots import EARLIEST_YEAR_BUILT
from millage.sources.scratch import checkpoint

NUM_SEGMENTS = 8
BLOCK_FEATURES = ("mean_log_value", "mean_log_rate", "class_1_share")

# K-means can converge to a poor local optimum, so restart it while the unexplained variance ratio exceeds this.
TARGET_UNEXPLAINED_VARIANCE = 0.35
MAX_INITIALIZATIONS = 8

# Tolerance below which a standard deviation or determinant is treated as floating-point error.
_EPSILON = 1e-10


def regress_rates(bills: DataFrame, year: int) -> DataFrame:
    """Fit an OLS regression of log rate on log market value and age as of ``year``, per residential tax class.

    With two predictors the fit has a closed form in the covariances, so a single aggregation is enough.
    The coefficients are null when there is no unique solution or when all rates are equal.
    """
    samples = (
        taxable(filter_valued_bills(bills))
        .filter(
            f"TaxClass IN (1, 2) AND YearBuilt BETWEEN {EARLIEST_YEAR_BUILT} AND {year:d}"
        )
        .selectExpr(
            "TaxClass",
            "ln(EffectiveTaxRate) AS r",
            "ln(CurrentMarketTotalValue) AS v",
            f"{year:d} - YearBuilt AS a",
        )
    )
    moments = samples.groupBy("TaxClass").agg(
        F.expr("count(*) AS properties"),
        F.expr("min(r) < max(r) AND min(v) < max(v) AND min(a) < max(a) AS all_vary"),
        *(F.expr(f"avg({x}) AS mean_{x}") for x in "rva"),
        *(
            F.expr(f"covar_pop({x}, {y}) AS {x}{y}")
            for x, y in ("rr", "vv", "aa", "va", "vr", "ar")
        ),
    )
    slopes = moments.selectExpr(
        "*",
        f"if(all_vary AND vv * aa - va * va > {_EPSILON} * vv * aa, vv * aa - va * va, NULL) AS determinant",
        "(aa * vr - va * ar) / determinant AS value_slope",
        "(vv * ar - va * vr) / determinant AS age_slope",
    )
    return slopes.selectExpr(
        "TaxClass",
        "properties",
        "mean_r - value_slope * mean_v - age_slope * mean_a AS intercept",
        "value_slope",
        "age_slope",
        "try_divide(value_slope * vr + age_slope * ar, rr) AS r_squared",
    )


def compute_block_features(bills: DataFrame) -> DataFrame:
    """Compute ``BLOCK_FEATURES`` for each block that has at least one bill with a positive rate."""
    return (
        taxable(filter_valued_bills(bills))
        .groupBy("tax_block")
        .agg(
            F.expr("count(*) AS properties"),
            F.expr("avg(ln(CurrentMarketTotalValue)) AS mean_log_value"),
            F.expr("avg(ln(EffectiveTaxRate)) AS mean_log_rate"),
            F.expr("avg(int(TaxClass = 1)) AS class_1_share"),
        )
    )


def cluster_blocks(blocks: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each block a ``segment`` using k-means on its standardized features."""
    blocks = checkpoint(blocks)
    stats = blocks.selectExpr(
        "count(*) AS blocks",
        *(
            f"array(avg({name}), stddev_pop({name})) AS {name}"
            for name in BLOCK_FEATURES
        ),
    ).first()
    standardized = {
        f"z_{name}": (F.col(name) - stats[name][0]) / stats[name][1]
        for name in BLOCK_FEATURES
        if (stats[name][1] or 0) > _EPSILON
    }
    if not standardized:
        return blocks.withColumn("segment", F.lit(0))

    features = VectorAssembler(
        inputCols=list(standardized), outputCol="features"
    ).transform(blocks.withColumns(standardized))
    models = []
    for seed in range(MAX_INITIALIZATIONS):
        models.append(
            KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
                features
            )
        )
        if models[
            -1
        ].summary.trainingCost <= TARGET_UNEXPLAINED_VARIANCE * stats.blocks * len(
            standardized
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).selectExpr(*blocks.columns, "segment")


def rate_driver_regression(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Estimate how residential rates vary with value and age. A negative value slope indicates a regressive tax."""
    return regress_rates(read_bills(spark, data_dir, config), int(config.roll_year))


def block_segments(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster the city's blocks by property value, tax rate and share of class 1 properties (small homes)."""
    return cluster_blocks(
        compute_block_features(read_bills(spark, data_dir, config)), num_segments
    )
