"""Tax bills under proposed rate schedules. All bills and schedules are synthetic."""

from decimal import Decimal

from millage.config import DEFAULT_RUN
from millage.plans.reform.schedules import compare_schedules
from tests.support import frame, physical_plan, rows, make_source_df


def test_compares_schedules_without_grouping_by_property(spark):
    base_columns_ddl = ", ".join(
        f"class_{tax_class}_base bigint" for tax_class in range(1, 5)
    )
    bills = frame(
        spark,
        f"property_key string, TaxClass bigint, TaxBill decimal(18,2), net_tax decimal(28,4), {base_columns_ddl}",
        [
            ("home", 1, Decimal("10.00"), Decimal("10.0049"), 1, None, None, None),
            ("mixed", 2, Decimal("500.00"), Decimal("500"), 1000, 2000, None, 3000),
            ("unbilled", 2, None, None, None, None, None, None),
        ],
    )
    rate_changes = [("shift", 1, "0.0001"), ("shift", 4, "-0.01"), ("same", 2, "0")]
    schedules = [
        {
            "schedule_name": name,
            "tax_class": tax_class,
            "tax_rate": DEFAULT_RUN.class_rates[tax_class] + Decimal(delta),
        }
        for name, tax_class, delta in rate_changes
    ]
    result = compare_schedules(
        bills, make_source_df(spark, "rate_schedules", schedules)
    )
    assert rows(result) == [
        ("same", 1, 1, 10, 10, 0, 0),
        ("same", 2, 1, 500, 500, 0, 0),
        ("shift", 1, 1, 10, Decimal("10.01"), 1, 0),
        ("shift", 2, 1, 500, Decimal("470.10"), 0, 1),
    ]
    aggregates = [
        line for line in physical_plan(result).splitlines() if "Aggregate" in line
    ]
    assert aggregates and not any("property_key" in line for line in aggregates)
