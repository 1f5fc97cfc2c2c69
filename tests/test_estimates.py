"""Check that the approximate jobs match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from millage.plain_sql import plain_sql
from millage.plans.audit.validation import LARGE_SOURCES, source_profile_approx
from millage.plans.equity.districts import district_rate_quantiles_approx
from millage.plans.owners.holdings import distinct_owners_approx
from millage.plans.ranking.cut_points import (
    class_cut_points_approx,
    estimate_cut_points,
)
from millage.sources.schemas import SCHEMAS
from tests.support import rows, run_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, sample_dirs):
    return (
        awkward_dir if request.param == "awkward" else str(sample_dirs / request.param)
    )


def get_sorted_rates(data_dir, *group_columns):
    columns = ", ".join(group_columns)
    not_null_filter = " AND ".join(f"{column} IS NOT NULL" for column in group_columns)
    sql = f"""SELECT {columns}, list_sort(list(EffectiveTaxRate)) FROM ({plain_sql("district_bills")})
        WHERE EffectiveTaxRate > 0 AND {not_null_filter} GROUP BY ALL"""
    return {tuple(key): rates for *key, rates in rows(run_sql(data_dir, sql))}


def rank_error(sorted_rates, rate, target_rank):
    min_rank = bisect_left(sorted_rates, rate) + 1
    max_rank = bisect_right(sorted_rates, rate)
    assert min_rank <= max_rank, f"{rate} is not one of the rates"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_cut_points_within_rank_error_bound(spark, data_dir):
    rates_by_class = get_sorted_rates(data_dir, "TaxClass")
    estimates = rows(class_cut_points_approx(spark, data_dir))
    assert len(estimates) == 101 * len(rates_by_class)
    for tax_class, percentile, row_count, cut_point in estimates:
        rates = rates_by_class[(tax_class,)]
        assert row_count == len(rates)
        tolerance = 0 if percentile in (0, 100) else row_count / 1000 + 1
        assert (
            rank_error(rates, cut_point, max(1, -(-percentile * row_count // 100)))
            <= tolerance
        )


def test_cut_points_within_rank_error_bound_when_class_exceeds_sketch_size(spark):
    row_count = 1_000_003
    rates_df = spark.range(0, row_count, 1, 16).selectExpr(
        "1 AS TaxClass", f"double(1 + id * 7919 % {row_count}) AS EffectiveTaxRate"
    )
    assert all(
        abs(rank - percentile * row_count / 100) <= row_count / 1000
        for _, percentile, _, rank in rows(estimate_cut_points(rates_df))
    )


def test_district_quantiles_within_rank_error_bound(spark, data_dir):
    rates_by_group = get_sorted_rates(data_dir, "AssemblyDistrict", "TaxClass")
    estimates = rows(district_rate_quantiles_approx(spark, data_dir))
    assert len(estimates) == len(rates_by_group)
    for district, tax_class, row_count, p10, p50, p90, p90_p10_ratio in estimates:
        rates = rates_by_group[district, tax_class]
        assert (row_count, p90_p10_ratio) == (len(rates), p90 / p10)
        assert all(
            rank_error(rates, rate, row_count * quantile) <= row_count / 100 + 1
            for rate, quantile in ((p10, 0.1), (p50, 0.5), (p90, 0.9))
        )


def test_distinct_owner_counts_within_tolerance(spark, data_dir):
    sql = r"""SELECT coalesce(year, 'all'), coalesce(borough, 'all'), count(*), count(DISTINCT name)
        FROM (SELECT year, parid[1] AS borough, upper(trim(regexp_replace(owner, '[\s\p{Z}]+', ' ', 'g'))) AS name
            FROM assessments)
        WHERE name NOT IN ('', 'OWNER UNLISTED') GROUP BY CUBE (year, borough)"""
    expected = [
        (*exact_fields, pytest.approx(owner_count, rel=0.05, abs=2))
        for *exact_fields, owner_count in rows(run_sql(data_dir, sql))
    ]
    assert rows(distinct_owners_approx(spark, data_dir)) == expected


def test_source_profile_within_tolerance(spark, data_dir):
    sql = " UNION ALL ".join(
        f"SELECT '{table}', '{column}', count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        for table in LARGE_SOURCES
        for column in SCHEMAS[table].names
    )
    expected = [
        (*exact_fields, pytest.approx(distinct_count, rel=0.05, abs=2))
        for *exact_fields, distinct_count in rows(run_sql(data_dir, sql))
    ]
    assert rows(source_profile_approx(spark, data_dir)) == expected
