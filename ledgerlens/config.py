"""Default dates, cutoffs and thresholds of the payout analysis.

Each rule set is a frozen dataclass so a caller can override one field with
``dataclasses.replace`` and pass the result to an operator.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """Calendar days covered by the daily grids, both ends included."""

    start: dt.date = dt.date(2018, 1, 1)
    end: dt.date = dt.date(2018, 12, 31)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


@dataclass(frozen=True)
class LifecycleRules:
    """Thresholds of the platform adoption lifecycle (amounts in cents).

    ``new_platform_cutoff`` marks platforms without payouts before it as new
    for the curve cohorts; ``cohort_cutoff`` marks the 2018 adoption cohort.
    The rolling window covers the current day and ``window_preceding`` days
    before it.
    """

    new_platform_cutoff: dt.date = dt.date(2018, 3, 1)
    cohort_cutoff: dt.date = dt.date(2018, 2, 1)
    activation_amount: int = 10_000
    establishment_amount: int = 100_000
    min_recipients: int = 5
    window_preceding: int = 28
    slow_activation_days: int = 7
    delayed_activation_before: dt.date = dt.date(2018, 11, 1)
    dormant_as_zero: bool = False


DEFAULT_PERIOD = Period()
DEFAULT_RULES = LifecycleRules()
