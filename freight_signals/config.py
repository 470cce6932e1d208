"""Tunable parameters of the warehouse build and the reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Weights of the strain index terms, in formula order: ln(1 + TEU), terminal
# dwell, vessel wait, truck turn, 14-day disruption, 7-day weather anomaly.
DEFAULT_WEIGHTS = (0.25, 0.30, 0.25, 0.10, 0.07, 0.03)
# Lower bounds of the medium, high and critical strain buckets.
DEFAULT_BUCKET_BOUNDS = (2.0, 4.0, 6.0)
# Ports shown by the per-port reports.
DEFAULT_PORTS = ("Port of Calder Sound", "Port of Calmora Harbor")


@dataclass(frozen=True)
class StrainConfig:
    """Parameters shared by the marts and reports.

    window_mode: "key" applies day offsets to the integer YYYYMMDD key, so a
        trailing window never reaches into the previous month; "calendar"
        applies them to real dates.
    lag_mode: "rows" compares a trade series with the row 1 and 12 rows back;
        "calendar" with the month exactly 1 and 12 months earlier.
    as_of: report and build date; None means today.
    """

    weights: tuple[float, ...] = DEFAULT_WEIGHTS
    bucket_bounds: tuple[float, float, float] = DEFAULT_BUCKET_BOUNDS
    disruption_days: int = 14
    weather_days: int = 7
    impact_days: int = 14
    window_mode: str = "key"
    lag_mode: str = "rows"
    spine_start: dt.date = dt.date(2020, 1, 1)
    spine_end: dt.date = dt.date(2030, 12, 31)
    ports: tuple[str, ...] = DEFAULT_PORTS
    reporter: str = "USA"
    as_of: dt.date | None = None
    keep_run_date: bool = False

    def __post_init__(self) -> None:
        if self.window_mode not in ("key", "calendar"):
            raise ValueError(f"window_mode must be 'key' or 'calendar', not {self.window_mode!r}")
        if self.lag_mode not in ("rows", "calendar"):
            raise ValueError(f"lag_mode must be 'rows' or 'calendar', not {self.lag_mode!r}")
        if len(self.weights) != 6:
            raise ValueError("weights needs six values")

    def build_date(self) -> dt.date:
        return self.as_of if self.as_of is not None else dt.date.today()
