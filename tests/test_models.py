"""Tests for model accuracy on held-out data and behaviour on degenerate inputs."""

from collections import defaultdict
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millage.plain_sql import plain_sql
from millage.plans.models import anomalies, lots, rates
from millage.sources.tables import read_tables
from tests.support import frame, rows, run_sql, write_tables


@pytest.fixture
def examples(spark, awkward_dir):
    return lots.build_lot_dataset(
        *read_tables(spark, awkward_dir, "assessments", "lots")
    )


def test_market_value_model_beats_median_baseline_on_held_out_blocks(
    spark, sample_dirs, warehouse
):
    predictions = rows(
        lots.market_value_model(spark, str(sample_dirs / "sf0.1"), warehouse=warehouse)
    )
    median = np.median(
        [label for _, held_out, label, _ in predictions if label and not held_out]
    )
    y_true, y_pred = np.array(
        [
            (label, pred)
            for _, held_out, label, pred in predictions
            if label and held_out
        ]
    ).T
    model_error, baseline_error = (
        np.abs(np.log(pred / y_true)).mean() for pred in (y_pred, median)
    )

    assert model_error <= 0.5 * baseline_error
    reported = rows(warehouse.table(lots.VALUE_REPORT_TABLE).read())
    assert reported == [
        pytest.approx((len(y_true), model_error, baseline_error), rel=1e-3)
    ]


def test_tax_class_model_beats_majority_baseline_on_held_out_blocks(
    spark, sample_dirs, warehouse
):
    predictions = rows(
        lots.tax_class_model(spark, str(sample_dirs / "sf0.1"), warehouse=warehouse)
    )
    y_true, y_pred = np.array(
        [
            (label, pred)
            for _, held_out, label, pred in predictions
            if label and held_out
        ]
    ).T
    model_error = (y_true != y_pred).mean()
    baseline_error = (y_true != 1).mean()

    assert model_error <= 0.25 * baseline_error
    assert rows(warehouse.table(lots.TAX_CLASS_REPORT_TABLE).read()) == [
        pytest.approx((len(y_true), model_error, baseline_error))
    ]


def test_predicts_value_for_every_lot_without_label_leakage(examples):
    altered_df = examples.withColumn(
        "market_value", F.expr("if(held_out, 1, market_value)")
    )
    before, after = (
        dict(rows(lots.predict_market_values(df).select("parid", "predicted_value")))
        for df in (examples, altered_df)
    )
    assert after == pytest.approx(before, rel=1e-9)
    assert all(0 < value < float("inf") for value in before.values())


def test_predicts_class_for_every_lot_without_label_leakage(examples):
    altered_df = examples.withColumn(
        "known_class", F.expr("if(held_out, 3, known_class)")
    )
    before, after = (
        dict(rows(lots.predict_tax_classes(df).select("bbl", "predicted_class")))
        for df in (examples, altered_df)
    )
    assert after == before
    assert set(before.values()) <= {1, 2, 3, 4}


@pytest.mark.parametrize("label", [None, 4])
def test_models_handle_constant_or_null_labels(examples, label):
    constant_label_df = examples.withColumns(
        dict.fromkeys(("market_value", "known_class"), F.lit(label).cast("bigint"))
    )
    assert rows(
        lots.predict_market_values(constant_label_df)
        .select("predicted_value")
        .distinct()
    ) == [(label,)]
    assert rows(
        lots.predict_tax_classes(constant_label_df).select("predicted_class").distinct()
    ) == [(label,)]


def test_models_handle_all_null_features(examples):
    null_features_df = examples.withColumns(
        {
            name: F.lit(None).cast("bigint")
            for name in (*lots.SIZE_COLUMNS, *lots.LOCATION_COLUMNS, "age", "condono")
        }
    )
    predictions_df = lots.predict_market_values(null_features_df)
    assert (
        predictions_df.filter("predicted_value > 0")
        .select("predicted_value")
        .distinct()
        .count()
        == 1
    )
    assert rows(
        lots.predict_tax_classes(null_features_df).select("predicted_class").distinct()
    ) == [(1,)]


def test_regression_recovers_exact_coefficients_and_returns_null_when_collinear(spark):
    noiseless = [
        (1, value, year, np.exp(-2 - 0.01 * (2026 - year)) * value**-0.25)
        for value in (10**5, 10**7)
        for year in (1900, 1990)
    ]
    collinear = [(2, 10**5, 1900, 0.01), (2, 10**6, 1950, 0.02), (2, 10**7, 2000, 0.05)]
    schema = "TaxClass int, CurrentMarketTotalValue bigint, YearBuilt int, EffectiveTaxRate double"
    fits = rows(
        rates.regress_rates(
            frame(spark, schema, noiseless + collinear).selectExpr("*", "1 AS TaxBill"),
            2026,
        )
    )
    assert fits == [
        pytest.approx((1, 4, -2, -0.25, -0.01, 1)),
        (2, 3, None, None, None, None),
    ]


def test_segments_explain_most_variance_between_blocks(spark, sample_dirs):
    data_dir = sample_dirs / "sf0.01"
    blocks = rows(rates.block_segments(spark, str(data_dir)))
    sql = f"""SELECT tax_block, count(*), avg(ln(CurrentMarketTotalValue)), avg(ln(EffectiveTaxRate)),
            avg((TaxClass = 1)::INT)
        FROM ({plain_sql("valued_bills")}) WHERE EffectiveTaxRate > 0 GROUP BY ALL"""
    assert [block[:5] for block in blocks] == [
        pytest.approx(block) for block in rows(run_sql(data_dir, sql))
    ]

    features, segments = np.array([block[2:5] for block in blocks]), np.array(
        [block[5] for block in blocks]
    )
    features /= features.std(axis=0)
    assert set(segments) == set(range(8))
    assert (
        sum(
            features[segments == s].var(axis=0).sum() * (segments == s).mean()
            for s in range(8)
        )
        <= 0.35 * 3
    )


@pytest.mark.parametrize("values", [[], [1.0, 1.0], [1.0, 1.0, 2.0, 5.0]])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, values):
    schema = ", ".join(f"{name} double" for name in rates.BLOCK_FEATURES)
    segments = defaultdict(set)
    for value, *_, segment in rows(
        rates.cluster_blocks(
            frame(spark, schema, [(value, 0.1, 1.0) for value in values])
        )
    ):
        segments[segment].add(value)
    assert sorted(map(list, segments.values())) == [
        [value] for value in sorted(set(values))
    ]


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    rng, assessments = Random(1), {}
    for parcel_id in map(str, range(300)):
        market_value = rng.randint(400_000, 600_000)
        for year in ("2025", "2026"):
            market_value = int(market_value * rng.uniform(1, 1.05))
            values = {
                "curmkttot": market_value,
                "curtxbtot": market_value // 20,
                "curtxbextot": 0,
                "gross_sqft": 2000,
            }
            assessments[parcel_id, year] = {
                "parid": parcel_id,
                "year": year,
                "period": "3",
                "curtaxclass": "1",
                **values,
            }
    assessments["1", "2025"]["curmkttot"] //= 3
    assessments["2", "2026"]["gross_sqft"] = 20
    assessments["3", "2026"]["curtxbextot"] = None
    abatement = {
        "parid": "4",
        "taxyr": "2025",
        "period": "2Q",
        "appliedabt": Decimal(20_000),
    }

    data_dir = write_tables(
        tmp_path, assessments=assessments.values(), lots=[], abatements=[abatement]
    )
    scores_df = anomalies.assessment_anomaly_scores(spark, data_dir)
    top_anomalies_df = scores_df.filter("review_rank <= 4").select(
        "parid", "main_reason"
    )

    assert dict(rows(top_anomalies_df)) == {
        "1": "market_change",
        "2": "value_per_area",
        "3": "missing_value",
        "4": "abated_share",
    }


def test_extreme_anomalies_are_ranked_by_magnitude(spark, tmp_path):
    defaults = {
        "year": "2026",
        "period": "3",
        "curtaxclass": "1",
        "curmkttot": 2000,
        "curtxbtot": 100,
        "curtxbextot": 0,
    }
    assessments = [{"parid": str(parcel_id), **defaults} for parcel_id in range(50)]
    abatements = [
        {
            "parid": str(n),
            "taxyr": "2025",
            "period": "2Q",
            "appliedabt": Decimal(1000**n),
        }
        for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, assessments=assessments, lots=[], abatements=abatements
    )
    top_anomalies_df = anomalies.assessment_anomaly_scores(spark, data_dir).filter(
        "review_rank <= 2"
    )
    assert rows(top_anomalies_df.select("review_rank", "parid")) == [(1, "2"), (2, "1")]


def test_every_parcel_has_finite_score_and_unique_rank(spark, awkward_dir):
    ranked = rows(
        anomalies.assessment_anomaly_scores(spark, awkward_dir).select(
            "review_rank", "anomaly_score"
        )
    )
    ranks, scores = zip(*ranked, strict=True)
    assert ranks == tuple(
        range(1, run_sql(awkward_dir, plain_sql("property_lineage")).num_rows + 1)
    )
    assert list(scores) == sorted(scores, reverse=True)
    assert np.isfinite(scores).all()
