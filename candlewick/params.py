"""Screen parameters and their defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class ScreenParams:
    """Thresholds of the two-stage screen.

    The recent period is the ``recent_days`` trading days before ``as_of`` plus
    ``as_of`` itself; the baseline period is the same with ``baseline_days`` and
    therefore contains the recent one.
    """

    recent_days: int = 25
    baseline_days: int = 100
    # recent mean close must exceed price_ratio x baseline mean close
    price_ratio: Decimal = Decimal("1.1")
    # recent mean amount must exceed amount_ratio x baseline mean amount
    amount_ratio: Decimal = Decimal("2")
    # trailing-mean width and the number of consecutive rises that make a streak
    mean_window: int = 3
    streak: int = 3
    # rows of the first-wave peak frame, counted from the spike start
    peak_rows: int = 6
    # the later high must stay strictly below ceiling x peak
    ceiling: Decimal = Decimal("1.2")
    # a candidate must have a bar on this day
    anchor_day: dt.date = dt.date(2024, 1, 2)
    # keep at most this many candidates, smallest codes first; None keeps all
    cap: int | None = 300

    def with_(self, **changes) -> "ScreenParams":
        return replace(self, **changes)


DEFAULT_PARAMS = ScreenParams()

# exchanges whose dividend notices trigger a factor refresh, as spelled in the feed
REFRESH_EXCHANGES = ("SH", "SZ")
