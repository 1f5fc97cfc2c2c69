"""Configuration for a billing run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import Decimal

# Current tax rates by tax class, as a fraction of taxable value.
CLASS_RATES = {
    1: Decimal("0.2031"),
    2: Decimal("0.1227"),
    3: Decimal("0.1276"),
    4: Decimal("0.1065"),
}

# How long a landed file or output table is considered fresh.
RETENTION = timedelta(days=56)

# Spark only guarantees this scale in decimal multiplication, so rates with more places would be rounded.
MAX_RATE_PLACES = 6


@dataclass(frozen=True)
class RunConfig:
    """Settings that select the assessment roll, abatements and tax rates for a run.

    Jobs never read the system clock: all dates derive from ``run_time``, so runs are reproducible.
    The roll's year and period are independent of the abatements' tax year and period. A property
    needs a longitude to be billed, and also a latitude if ``require_latitude`` is set.

    ``stored_bills`` is the path to a materialized bills table. If set, reporting jobs read that
    table instead of recomputing the bills.
    """

    run_time: datetime = datetime(2026, 4, 1, tzinfo=UTC)
    roll_year: str = "2026"
    roll_period: str = "3"
    tax_year: str | None = None
    abatement_period: str = "2Q"
    class_rates: Mapping[int, Decimal] = field(default_factory=CLASS_RATES.copy)
    require_latitude: bool = False
    stored_bills: str | None = None

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        if not self.class_rates or not all(
            isinstance(r, Decimal) for r in self.class_rates.values()
        ):
            raise ValueError("class_rates must map at least one class to a Decimal")
        if self.rate_places > MAX_RATE_PLACES:
            raise ValueError(
                f"class rates may have at most {MAX_RATE_PLACES} decimal places"
            )

    @property
    def abatement_year(self) -> str:
        """The abatement tax year, defaulting to the calendar year before the run."""
        return self.tax_year or str(self.run_time.year - 1)

    @property
    def expires_at(self) -> datetime:
        """The expiry time of the tables written by this run."""
        return self.run_time.astimezone(UTC) + RETENTION

    @property
    def rate_places(self) -> int:
        """The decimal scale that keeps unrounded tax amounts exact: the largest rate scale, and at least four."""
        return max(
            4, *(-rate.as_tuple().exponent for rate in self.class_rates.values())
        )


DEFAULT_RUN = RunConfig()
