"""Studies of each port's daily series: lasting changes of level, and forecasts with a backtest.

A series has at most one value a day, so one task holds it whole.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freight_signals.functions.keys import key_to_date

SHORTEST_SEGMENT = 14
HORIZON = 28
SEGMENTS = "port_name string, start_date date, end_date date, day_count long, mean_pressure double, shift double"
FORECASTS = "port_name string, date date, forecast_teu double, test_days long, model_error double, naive_error double"


def best_cut(values: np.ndarray, shortest: int = SHORTEST_SEGMENT) -> list[int]:
    """Where the segments of the cheapest cut begin.

    A cut costs the squared deviations from the segments' means, and for each
    segment three times the noise variance times the logarithm of the length.
    On a tie the fewest segments count, then the earliest beginnings.
    """
    n = len(values)
    # The best cut depends neither on the scale nor on the level.
    x = values / max(np.abs(values).max(), 1e-300)
    x = x - x[0]
    x = x - x.mean()
    penalty = 1.5 * float(np.mean(np.diff(x) ** 2)) * np.log(n) if n > 1 else 0.0
    sums, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x * x)])
    # Costs this close are equal but for rounding.
    noise = 1e-11 * max(squares[-1], penalty)
    # Best cost, number of segments and second beginning of each suffix.
    cost, count, after = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.full(n + 1, n)
    cost[n] = 0.0
    for first in [i for i in range(n - shortest, -1, -1) if i == 0 or i >= shortest] or [0]:
        ends = np.append(np.arange(first + shortest, n - shortest + 1), n)
        total = squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first) + penalty + cost[ends]
        tied = np.flatnonzero(total <= total.min() + noise)
        chosen = tied[np.argmin(count[ends[tied]])]
        cost[first], count[first], after[first] = total[chosen], count[ends[chosen]] + 1, ends[chosen]
    begins = [0]
    while after[begins[-1]] < n:
        begins.append(int(after[begins[-1]]))
    return begins


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date", ignore_index=True)
    begins = best_cut(series["pressure"].to_numpy())
    ends = [*begins[1:], len(series)]
    means = [series["pressure"].iloc[a:b].mean() for a, b in zip(begins, ends, strict=True)]
    return pd.DataFrame({
        "port_name": series["port_name"].iloc[0], "start_date": series["date"].iloc[begins].to_numpy(),
        "end_date": series["date"].iloc[[end - 1 for end in ends]].to_numpy(), "day_count": np.subtract(ends, begins), "mean_pressure": means,
        "shift": pd.array([None, *np.diff(means)], dtype="Float64")})


def strain_change_points(pressure: DataFrame) -> DataFrame:
    """Segments of steady congestion of each port, each with its shift from the segment before.

    ``pressure`` has port_name, date and pressure, one row per port day.
    """
    return pressure.groupBy("port_name").applyInPandas(_segments, SEGMENTS)


def forecast(days: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values at the ``wanted`` day numbers: a smoothed level plus a weekday's usual departure from it.

    The smoothing is the one whose forecasts two weeks ahead missed the known
    values least.
    """
    middle = np.median(values)
    usual = np.zeros(7)
    for weekday in range(7):
        gaps = values[days % 7 == weekday] - middle
        # Few observations say little about a weekday.
        usual[weekday] = gaps.sum() / (len(gaps) + 8)
    steady = values - usual[days % 7]
    best, level = np.inf, float(np.mean(steady))
    for weight in (0.02, 0.05, 0.1, 0.2, 0.4):
        levels = np.empty(len(steady))
        running = levels[0] = np.median(steady[:14])
        for i, value in enumerate(steady):
            running = levels[i] = running + weight * (value - running)
        earlier = np.searchsorted(days, days - 14, side="right") - 1
        known = earlier >= 0
        miss = np.abs(steady[known] - levels[earlier[known]]).mean() if known.any() else np.inf
        if miss < best:
            best, level = miss, running
    return np.clip(np.nan_to_num(level + usual[wanted % 7], nan=0.0, posinf=np.finfo(float).max), 0.0, None)


def _latest_on_weekday(days: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The last value of each wanted day's weekday, or the last value of all."""
    return np.array([values[days % 7 == day % 7][-1] if np.any(days % 7 == day % 7) else values[-1] for day in wanted])


def forecast_port_teu(series: DataFrame, last: dt.date | None) -> DataFrame:
    """Daily throughput of each port for the HORIZON days after ``last``, and how well the method did on the HORIZON days before.

    ``series`` has port_name, date and teu_total, one row per port day and only
    finite values.  model_error and naive_error are mean absolute errors of the
    method and of repeating each weekday's latest value.
    """
    if last is None:
        return series.sparkSession.createDataFrame([], FORECASTS)
    end = (last - dt.date(1970, 1, 1)).days

    def of_port(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        days, values = rows["day"].to_numpy(), rows["teu_total"].to_numpy()
        past = days <= end - HORIZON
        errors, tests = (None, None), int((~past).sum()) if past.any() else 0
        if tests:
            known, wanted = (days[past], values[past]), days[~past]
            errors = tuple(float(np.abs(guess(*known, wanted) - values[~past]).mean()) for guess in (forecast, _latest_on_weekday))
        ahead = end + 1 + np.arange(HORIZON)
        return pd.DataFrame({"port_name": rows["port_name"].iloc[0], "date": ahead.astype("datetime64[D]").astype(object),
                             "forecast_teu": forecast(days, values, ahead), "test_days": tests,
                             "model_error": pd.array([errors[0]] * HORIZON, dtype="Float64"), "naive_error": pd.array([errors[1]] * HORIZON, dtype="Float64")})

    return series.select("port_name", F.unix_date("date").alias("day"), "teu_total").groupBy("port_name").applyInPandas(of_port, FORECASTS)


def throughput(port_groups: DataFrame) -> DataFrame:
    """Each named port's finite daily throughput: port_name, date and teu_total."""
    value = F.col("teu_total")
    return port_groups.where(F.col("port_name").isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))).select(
        "port_name", key_to_date(F.col("date_key")).alias("date"), "teu_total")
