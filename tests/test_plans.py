"""Plan shape and properties: no nested-loop joins or Python evaluation, pruned scans, windows equal brute force.

The signal rows of the property test are generated at random and made up.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freight_signals.config import StrainConfig
from freight_signals.operators.windows import RangeWindow, window_sums
from freight_signals.plans.warehouse import Warehouse
from freight_signals.sources import landed, lake

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mode", ["key", "calendar"])
def test_marts_plan_without_nested_loops_or_python(spark, sf0001, mode):
    wh = Warehouse.from_lake(spark, sf0001, StrainConfig(as_of=dt.date(2025, 12, 1), window_mode=mode,
                                                         lag_mode="calendar" if mode == "calendar" else "rows"))
    for name in ("mart_port_strain_daily", "mart_trade_impact_monthly", "mart_event_impact_windows"):
        plan = _plan(wh.model(name))
        assert not [op for op in SLOW_OPERATORS if op in plan], name


def test_strain_mart_reads_only_the_columns_it_uses(spark, sf0001):
    plan = _plan(Warehouse.from_lake(spark, sf0001).mart_port_strain_daily)
    port_scans = [line for line in plan.splitlines() if "port_ops" in line and "ReadSchema" in line]
    assert port_scans
    for line in port_scans:
        schema = line[line.index("ReadSchema"):]
        assert "rail_dwell_days" not in schema and "vessel_calls" not in schema and "source_min_ts" not in schema


def test_load_range_filter_reaches_the_scan(spark, sf0001):
    responses = lake.read_table(spark, sf0001, "landed_responses")
    in_range = responses.where(F.col("request_date").between(F.lit(dt.date(2025, 11, 1)), F.lit(dt.date(2025, 11, 2))))
    plan = _plan(landed.port_records(in_range))
    scan = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "request_date" in scan[scan.index("PushedFilters"):] and "source" in scan[scan.index("PushedFilters"):]


def _key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def _brute(signal: dict[dt.date, float], targets: list[dt.date], lo: int, hi: int, mode: str):
    out = {}
    for t in targets:
        if mode == "key":
            inside = [v for d, v in signal.items() if _key(t) + lo <= _key(d) <= _key(t) + hi]
        else:
            inside = [v for d, v in signal.items() if lo <= (d - t).days <= hi]
        out[_key(t)] = sum(inside) if inside else None
    return out


DAYS = st.dates(min_value=dt.date(2024, 12, 20), max_value=dt.date(2025, 3, 10))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(signal=st.dictionaries(DAYS, st.integers(-5, 20).map(float), max_size=25),
       targets=st.lists(DAYS, min_size=1, max_size=12, unique=True),
       frame=st.sampled_from([(-14, 0), (-7, 0), (-14, -1), (0, 14)]),
       mode=st.sampled_from(["key", "calendar"]))
def test_window_sums_equal_brute_force(spark, signal, targets, frame, mode):
    schema = T.StructType([T.StructField("date_key", T.IntegerType()), T.StructField("v", T.DoubleType())])
    sig = spark.createDataFrame([(_key(d), v) for d, v in signal.items()], schema)
    tgt = spark.createDataFrame([(_key(d),) for d in targets], "date_key int")
    lo, hi = frame
    got = {r.date_key: r.total for r in window_sums(tgt, [RangeWindow(sig, lo, hi, {"total": "v"})], mode).collect()}
    assert got == _brute(signal, targets, lo, hi, mode)


def test_strain_mart_does_not_depend_on_input_partitioning(spark, sf0001):
    base = Warehouse.from_lake(spark, sf0001)
    shuffled = Warehouse(spark, *(base.raw[name].repartition(7) for name in
                                  ("port_ops", "trade_records", "event_daily", "weather_daily", "load_manifests")))

    def rows(wh):
        def index(v):
            return "null" if v is None else "nan" if math.isnan(v) else f"{v:.9f}"
        return sorted((r.date_key, r.port_key, index(r.strain_index), r.strain_bucket)
                      for r in wh.mart_port_strain_daily.collect())
    assert rows(base) == rows(shuffled)
