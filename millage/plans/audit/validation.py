"""Row-level validation and column profiling for the three large sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import keys
from millage.functions.geo import CITY_BOUNDS
from millage.functions.sketches import distinct_estimate, distinct_sketch
from millage.operators.joins import union_all
from millage.plans.relief.abatements import QUARTERS
from millage.sources.tables import read_table
from millage.sources.warehouse import Warehouse

LARGE_SOURCES = ("assessments", "lots", "abatements")


def build_failure_rules(
    config: RunConfig = DEFAULT_RUN,
) -> dict[str, dict[str, Column]]:
    """Return each source's validation rules, as predicates that are true when a row violates a billing assumption."""

    def is_invalid_key(column: str) -> Column:
        return ~keys.is_valid_key(keys.normalize_key(column))

    has_rate = keys.major_tax_class("curtaxclass").isin(*config.class_rates)
    missing_coordinates = F.expr("latitude IS NULL OR longitude IS NULL")
    return {
        "assessments": {
            "bad_key": is_invalid_key("parid"),
            "unknown_class": ~has_rate.eqNullSafe(True),
            "missing_value": F.expr(
                "curmkttot IS NULL OR curtxbtot IS NULL OR curtxbextot IS NULL"
            ),
            "negative_value": F.expr("least(curmkttot, curtxbtot, curtxbextot) < 0"),
            "exempt_above_taxable": F.expr("curtxbextot > curtxbtot"),
        },
        "lots": {
            "bad_key": is_invalid_key("bbl"),
            "no_point": missing_coordinates,
            "outside_city": ~missing_coordinates
            & ~CITY_BOUNDS.contains("latitude", "longitude"),
        },
        "abatements": {
            "bad_key": is_invalid_key("parid"),
            "bad_period": ~F.col("period").isin(*QUARTERS).eqNullSafe(True),
            "missing_value": F.isnull("appliedabt"),
        },
    }


def find_invalid_rows(source: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that fail any rule, with the rule names in a ``failed_rules`` array."""
    # ``concat_ws`` skips nulls and, unlike ``array_compact``, supports codegen.
    failed_rule_names = F.concat_ws(
        ",", *(F.when(predicate, name) for name, predicate in rules.items())
    )
    return (
        source.withColumn("failed_rules", failed_rule_names)
        .filter("failed_rules <> ''")
        .withColumn("failed_rules", F.split("failed_rules", ","))
    )


def profile_columns(source: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count, in a single pass."""
    column_stats = source.agg(
        F.expr("count(*) AS row_count"),
        *(
            F.struct(
                F.expr(f"count(`{name}`) AS filled"),
                distinct_sketch(name).alias("sketch"),
            ).alias(name)
            for name in source.columns
        ),
    )
    return column_stats.unpivot(
        "row_count", source.columns, "column_name", "profile"
    ).select(
        "column_name",
        "row_count",
        F.expr("row_count - profile.filled AS null_count"),
        distinct_estimate("profile.sketch").alias("distinct_values"),
    )


def source_validation(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write each source's invalid rows to ``<source>_quarantine`` and count the failures by rule."""
    warehouse = warehouse or Warehouse(spark)
    reports = []
    for name, rules in build_failure_rules(config).items():
        source = read_table(spark, data_dir, name)
        quarantine = warehouse.replace(
            f"{name}_quarantine", find_invalid_rows(source, rules), config.expires_at
        )
        counts = union_all(
            [source.selectExpr("1 AS checked"), quarantine.select("failed_rules")]
        ).selectExpr(
            "count(checked) AS checked_rows",
            *(
                f"count_if(array_contains(failed_rules, '{rule}')) AS {rule}"
                for rule in rules
            ),
        )
        counts_by_rule = counts.unpivot(
            "checked_rows", list(rules), "rule", "failed_rows"
        )
        reports.append(
            counts_by_rule.selectExpr(
                f"'{name}' AS table_name", "rule", "checked_rows", "failed_rows"
            )
        )
    return union_all(reports)


def source_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three large sources, for comparison with the previous load."""
    return union_all(
        profile_columns(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in LARGE_SOURCES
    )
