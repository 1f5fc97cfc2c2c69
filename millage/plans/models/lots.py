"""Predict market value and tax class from lot attributes.

Entire blocks are held out of training because spatial correlation between neighbouring lots would bias
the evaluation. The lot file's own value totals duplicate the target, so they are excluded to avoid leakage.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions.keys import major_tax_class
from millage.operators.quantiles import exact_medians
from millage.operators.tasks import compute_task_count
from millage.plans.billing.parcels import deduplicate_lots
from millage.plans.history.roll import get_snapshot_values
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_tables
from millage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

VALUE_REPORT_TABLE = "market_value_model_report"
TAX_CLASS_REPORT_TABLE = "tax_class_model_report"

SIZE_COLUMNS = ("bldgarea", "lotarea", "unitsres", "numfloors")
LOCATION_COLUMNS = ("borough", "cd")
EARLIEST_YEAR_BUILT = 1800

_LOCATION_HASH_BUCKETS = 512
_TRAINING_ROWS_PER_TASK = 500_000


def build_lot_dataset(
    assessments: DataFrame, lots: DataFrame, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Return each lot with its attributes, a ``held_out`` flag and its labels from the assessment roll."""
    snapshot = get_snapshot_values(assessments, config.roll_year, config.roll_period)
    tax_class = major_tax_class("curtaxclass")
    labels = snapshot.select(
        F.expr("parid AS bbl"),
        F.expr("true AS on_roll"),
        F.expr("if(curmkttot > 0, curmkttot, NULL) AS market_value"),
        F.when(tax_class.isin(*config.class_rates), tax_class).alias("known_class"),
    )
    year = config.run_time.year
    lot_attributes = deduplicate_lots(
        lots, *SIZE_COLUMNS, *LOCATION_COLUMNS, "yearbuilt", "condono"
    ).selectExpr(
        "*",
        "substr(bbl, 6, 1) IN ('0', '5') AS held_out",
        f"if(yearbuilt BETWEEN {EARLIEST_YEAR_BUILT} AND {year}, {year} - yearbuilt, NULL) AS age",
    )
    return lot_attributes.join(labels, "bbl", "left")


def predict_market_values(dataset: DataFrame) -> DataFrame:
    """Predict the value of each non-condominium lot on the roll by regressing log value on size, age and location.

    Predictions are clipped to the range of the training values, and are null only if the training set is empty.
    """
    lots = checkpoint(dataset.filter("on_roll AND condono IS NULL"))
    train_filter = "market_value IS NOT NULL AND NOT held_out"
    min_value, max_value = (
        lots.filter(train_filter)
        .selectExpr("min(market_value)", "max(market_value)")
        .first()
    )
    if min_value == max_value:
        predictions = lots.withColumn(
            "predicted_value", F.lit(min_value).cast("double")
        )
    else:
        hasher = FeatureHasher(
            inputCols=list(LOCATION_COLUMNS),
            categoricalCols=list(LOCATION_COLUMNS),
            numFeatures=_LOCATION_HASH_BUCKETS,
            outputCol="place",
        )
        features = _with_features(hasher.transform(lots), "place").withColumn(
            "label", F.log("market_value")
        )
        model = LinearRegression(solver="normal", regParam=1e-3).fit(
            features.filter(train_filter)
        )
        clipped_value = F.expr(
            f"least(greatest(exp(prediction), {min_value}D), {max_value}D)"
        )
        predictions = model.transform(features).withColumn(
            "predicted_value", clipped_value
        )
    return predictions.selectExpr(
        "bbl AS parid", "held_out", "market_value", "predicted_value"
    )


def evaluate_value_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute log error on held-out lots for the model and a training-median baseline."""
    median = exact_medians(
        predictions.filter("NOT held_out"), ["held_out"], "market_value", "median"
    ).select("median")
    return (
        predictions.filter("held_out AND market_value IS NOT NULL")
        .withColumn("baseline", median.scalar())
        .selectExpr(
            "count(*) AS held_out_lots",
            "avg(abs(ln(predicted_value / market_value))) AS model_error",
            "avg(abs(ln(baseline / market_value))) AS baseline_error",
        )
    )


def predict_tax_classes(dataset: DataFrame) -> DataFrame:
    """Predict each lot's tax class with a decision tree on size, age and condominium status.

    Predictions are null only if the training set is empty.
    """
    lots = checkpoint(dataset)
    train_filter = "known_class IS NOT NULL AND NOT held_out"
    if not lots.filter(train_filter).isEmpty():
        features = _with_features(
            lots.withColumn("is_condo", F.isnotnull("condono")), "is_condo"
        )
        # The tree samples split candidates by row position, so partitioning and row order must be deterministic.
        num_partitions = compute_task_count(
            lots.filter(train_filter), _TRAINING_ROWS_PER_TASK
        )
        training = (
            features.filter(train_filter)
            .repartition(num_partitions, "bbl")
            .sortWithinPartitions("bbl")
        )
        tree = DecisionTreeClassifier(
            labelCol="known_class",
            maxDepth=6,
            maxBins=64,
            minInstancesPerNode=5,
            seed=0,
        )
        predictions = tree.fit(training).transform(features)
    else:
        predictions = lots.withColumn("prediction", F.lit(None))
    return predictions.selectExpr(
        "bbl", "held_out", "known_class", "bigint(prediction) AS predicted_class"
    )


def evaluate_class_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the misclassification rate on held-out lots for the model and a majority-class baseline."""
    majority_class = predictions.filter("NOT held_out").select(
        F.mode("known_class", deterministic=True)
    )
    return (
        predictions.filter("held_out AND known_class IS NOT NULL")
        .withColumn("baseline", majority_class.scalar())
        .selectExpr(
            "count(*) AS held_out_lots",
            "avg(int(predicted_class <> known_class)) AS model_error",
            "avg(int(baseline <> known_class)) AS baseline_error",
        )
    )


def market_value_model(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Estimate each lot's market value, for imputing missing values and identifying suspect ones.

    The model and baseline errors on held-out lots are logged and written to ``market_value_model_report``.
    """
    predictions = predict_market_values(
        build_lot_dataset(*read_tables(spark, data_dir, "assessments", "lots"), config)
    )
    _log_and_store_metrics(
        evaluate_value_predictions(predictions),
        VALUE_REPORT_TABLE,
        warehouse or Warehouse(spark),
        config,
    )
    return predictions


def tax_class_model(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict each lot's tax class, primarily for imputing classes missing from the roll.

    The model and baseline errors on held-out lots are logged and written to ``tax_class_model_report``.
    """
    predictions = predict_tax_classes(
        build_lot_dataset(*read_tables(spark, data_dir, "assessments", "lots"), config)
    )
    _log_and_store_metrics(
        evaluate_class_predictions(predictions),
        TAX_CLASS_REPORT_TABLE,
        warehouse or Warehouse(spark),
        config,
    )
    return predictions


def _with_features(lots: DataFrame, *extra_cols: str) -> DataFrame:
    """Add a ``features`` vector of log-transformed size and age, zero and null indicators, and ``extra_cols``."""
    columns = {}
    for name in (*SIZE_COLUMNS, "age"):
        columns[f"log_{name}"] = F.expr(f"log1p(greatest({name}, 0))")
        columns[f"zero_{name}"] = F.expr(f"{name} <=> 0")
        columns[f"missing_{name}"] = F.isnull(name)
    return VectorAssembler(
        inputCols=[*columns, *extra_cols], outputCol="features"
    ).transform(lots.withColumns(columns))


def _log_and_store_metrics(
    metrics: DataFrame, table: str, warehouse: Warehouse, config: RunConfig
) -> None:
    logger.info(
        "%s: %s",
        table,
        warehouse.replace(table, metrics, config.expires_at).first().asDict(),
    )
