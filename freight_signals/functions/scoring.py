"""Column expressions for the strain index, its buckets and the weather and event scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event root codes whose events weigh double in the disruption score.
SEVERE_EVENT_CODES = ("18", "19", "20")


def strain_index(teu: Column, terminal_dwell: Column, vessel_wait: Column, truck_turn: Column,
                 disruption_14d: Column, weather_7d: Column, weights: Sequence[float]) -> Column:
    """Weighted sum of the six signals; a NULL term counts 0.

    ln(1 + TEU) is NULL, and so counts 0, when TEU <= -1.  NaN propagates.
    The terms are added in formula order.
    """
    terms = [F.log(F.lit(1.0) + teu), terminal_dwell, vessel_wait, truck_turn, disruption_14d, weather_7d]
    total = None
    for w, term in zip(weights, terms):
        part = F.lit(float(w)) * F.coalesce(term.cast("double"), F.lit(0.0))
        total = part if total is None else total + part
    return total


def strain_bucket(index: Column, bounds: Sequence[float]) -> Column:
    """'low' < medium bound <= 'medium' < high bound <= 'high' < critical bound <= 'critical'.

    NaN compares above every number, so a NaN index is 'critical'.
    """
    medium, high, critical = bounds
    return (F.when(index < medium, "low").when(index < high, "medium")
            .when(index < critical, "high").otherwise("critical"))


def storm_flag(wind: Column, precipitation: Column) -> Column:
    """Wind above 15 m/s or precipitation above 50 mm; NULL and NaN count as 0."""
    w = F.nanvl(F.coalesce(wind, F.lit(0.0)), F.lit(0.0))
    p = F.nanvl(F.coalesce(precipitation, F.lit(0.0)), F.lit(0.0))
    return (w > 15) | (p > 50)


def weather_anomaly_score(temp: Column, precipitation: Column, wind: Column, storm: Column) -> Column:
    """0-5: one point each for |temp| > 35, precipitation > 25, wind > 10, two for a storm.

    A NULL measure adds nothing; NaN counts above every bound.
    """
    return (F.when(F.abs(temp) > 35, 1.0).otherwise(0.0)
            + F.when(precipitation > 25, 1.0).otherwise(0.0)
            + F.when(wind > 10, 1.0).otherwise(0.0)
            + F.when(storm, 2.0).otherwise(0.0))


def severity_weight(code: Column) -> Column:
    return F.when(code.isin(*SEVERE_EVENT_CODES), 2.0).otherwise(1.0)
