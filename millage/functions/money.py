"""Exact tax arithmetic.

Amounts are decimals throughout. Floating-point sums depend on row order, so a bill
computed with doubles could differ by a cent between runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millage.config import MAX_RATE_PLACES, RunConfig
from millage.functions import ColumnOrName, as_column

# Effective rates are published to this many decimal places.
RATE_PLACES = 8


def exact_decimal_type(config: RunConfig, integer_digits: int) -> str:
    """Return a decimal type with the same scale as the run's rates, so tax amounts stay exact."""
    return f"decimal({integer_digits + config.rate_places},{config.rate_places})"


def class_rate(tax_class: ColumnOrName, config: RunConfig) -> Column:
    """Look up the configured rate for a tax class; null if there is none."""
    rate_type = exact_decimal_type(config, 2)
    entries = (
        f"{class_id:d}L, CAST({rate:f} AS {rate_type})"
        for class_id, rate in config.class_rates.items()
    )
    return F.try_element_at(F.expr(f"map({', '.join(entries)})"), tax_class)


def tax_base(taxable: ColumnOrName, exempt: ColumnOrName) -> Column:
    """Compute the value that the class rate applies to. May be negative; null if either input is null."""
    return as_column(taxable) - as_column(exempt)


def net_tax(base: ColumnOrName, rate: ColumnOrName, abatement: ColumnOrName) -> Column:
    """Compute tax after abatements, without flooring at zero. Only the abatement defaults to 0 when null."""
    return as_column(base) * as_column(rate) - F.coalesce(abatement, F.lit(0))


def effective_rate(tax: ColumnOrName, market_value: ColumnOrName) -> Column:
    """Divide tax by market value, rounding half away from zero to eight places; null if market value is 0.

    Both operands are cast to a lower precision first: Spark reduces the scale to six when dividing a max-precision sum.
    """
    quotient = F.try_divide(
        as_column(tax).cast(f"decimal({20 + MAX_RATE_PLACES},{MAX_RATE_PLACES})"),
        as_column(market_value).cast("decimal(19,0)"),
    )
    return F.round(quotient, RATE_PLACES).cast("double")


def tax_at_rate(market_value: ColumnOrName, rate: ColumnOrName) -> Column:
    """Compute the exact tax on a market value at a published rate.

    The product has precision 37, so adding an amount to it does not make Spark reduce the scale.
    """
    return as_column(market_value).cast("decimal(19,0)") * as_column(rate).cast(
        f"decimal(17,{RATE_PLACES})"
    )


def rate_gap(rate: ColumnOrName, baseline_rate: ColumnOrName) -> Column:
    """Subtract one published rate from another, rounding to remove floating-point error."""
    return F.round(as_column(rate) - as_column(baseline_rate), RATE_PLACES)
