"""Range aggregates over day keys without a range join.

A trailing or leading window ``[k + lo, k + hi]`` asks, for each target day
k, for the rows of a per-day signal whose day d lies in that range.  Turning
it around, signal day d contributes to the targets ``d - hi .. d - lo``.  Each
signal row is exploded into those (at most ``hi - lo + 1``) targets and the
contributions are summed per target: an explode and a grouped aggregate with
a bounded fan-out instead of a nested-loop join or an unpartitioned window.
Several windows over the same targets share one exchange and one aggregate.

In "key" mode offsets apply to the integer YYYYMMDD key, so a window never
reaches a day of another month (keys jump by 70 or more at a month start);
in "calendar" mode they apply to real dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.functions.keys import date_key, key_to_date


def shift_key(key: Column, days: Column, mode: str) -> Column:
    """The day key ``days`` days after ``key`` (integer arithmetic in key mode)."""
    if mode == "key":
        return (key + days).cast("int")
    if mode == "calendar":
        return date_key(F.date_add(key_to_date(key), days.cast("int")))
    raise ValueError(f"unknown window mode {mode!r}")


@dataclass(frozen=True)
class RangeWindow:
    """Sum signal columns over days ``[k + lo, k + hi]`` into output columns.

    signal: rows keyed by ``date_key`` (usually one per day).
    sums: output column -> signal column.
    """

    signal: DataFrame
    lo: int
    hi: int
    sums: dict


def window_sums(targets: DataFrame, windows: Sequence[RangeWindow], mode: str) -> DataFrame:
    """For each target ``date_key``, every window's sums (NULL when no signal row lies in it)."""
    outputs = [out for w in windows for out in w.sums]
    parts = []
    for w in windows:
        sources = list(dict.fromkeys(w.sums.values()))
        exploded = w.signal.select("date_key", F.explode(F.sequence(F.lit(-w.hi), F.lit(-w.lo))).alias("_offset"),
                                   *[F.col(s).cast("double").alias(s) for s in sources])
        parts.append(exploded.select(
            shift_key(F.col("date_key"), F.col("_offset"), mode).alias("date_key"),
            *[(F.col(w.sums[o]) if o in w.sums else F.lit(None).cast("double")).alias(o) for o in outputs]))
    contributions = reduce(DataFrame.unionByName, parts).groupBy("date_key").agg(
        *[F.sum(o).alias(o) for o in outputs])
    return targets.join(contributions, "date_key", "left")
