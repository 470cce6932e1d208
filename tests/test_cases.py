"""Hand-computed cases for the warehouse rules, thresholds and date-key traps.

All tables here are small made-up rows.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from freight_signals.functions.scoring import strain_bucket
from freight_signals.operators import quality
from freight_signals.plans import reports
from freight_signals.plans.warehouse import Warehouse
from tests.tables import D, port_row, warehouse


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dim_port_orders_names_with_null_last(spark):
    wh = warehouse(spark, port_ops=[port_row(D(2025, 1, 1), "B", 1.0), port_row(D(2025, 1, 1), None, 1.0),
                                    port_row(D(2025, 1, 1), "A", 1.0)])
    assert rows(wh.dim_port, "port_key", "port_name") == [(1, "A"), (2, "B"), (3, None)]
    assert rows(wh.fct_port_ops_daily, "port_key") == [(1,), (2,)]


def test_dim_commodity_levels(spark):
    trade = [(202501, "USA", "CHN", code, "import", 1.0, None, None, "") for code in ("01", "847", "8471", "TOTAL")]
    wh = warehouse(spark, trade_records=trade)
    assert rows(wh.dim_commodity, "hs_code", "hs_level") == [("01", 2), ("847", 4), ("8471", 4), ("TOTAL", 6)]


def test_dim_date_iso_week_and_weekday(spark):
    wh = warehouse(spark)
    r = wh.dim_date.where(F.col("date") == F.lit(D(2021, 1, 3))).first()
    assert (r.year, r.week, r.day_of_week, r.is_weekend) == (2021, 53, 7, True)
    assert wh.dim_date.count() == 4018


def test_port_fact_averages(spark):
    wh = warehouse(spark, port_ops=[port_row(D(2025, 1, 1), "P", 100.0), port_row(D(2025, 1, 1), "P", 200.0)])
    assert rows(wh.fct_port_ops_daily, "teu_total") == [(150.0,)]


def test_disruption_fact(spark):
    wh = warehouse(spark, event_daily=[(D(2025, 1, 1), "USA", "18", 1, -10.0), (D(2025, 1, 1), "USA", "18", 9, 0.0)])
    assert rows(wh.fct_disruption_daily, "event_count", "avg_tone", "disruption_score") == [(10, -5.0, 20.0)]


def test_weather_scores_and_renamed_station(spark):
    weather = [(D(2025, 1, 1), "S1", "ONE", 35.0, 25.0, 10.0, False),
               (D(2025, 1, 2), "S1", "ONE", -36.0, 51.0, 16.0, True),
               (D(2025, 1, 3), "S2", "TWO", None, None, None, None)]
    wh = warehouse(spark, weather_daily=weather)
    assert rows(wh.fct_weather_daily, "date_key", "weather_anomaly_score") == [
        (20250101, 0.0), (20250102, 5.0), (20250103, 0.0)]
    renamed = [(D(2025, 1, 1), "S1", "OLD", 1.0, 1.0, 1.0, False), (D(2025, 1, 2), "S1", "NEW", 1.0, 1.0, 1.0, False)]
    wh = warehouse(spark, weather_daily=renamed)
    assert wh.dim_weather_station.count() == 2
    assert wh.fct_weather_daily.count() == 4


@pytest.mark.parametrize("mode,expected", [("key", 1.0), ("calendar", 11.0)])
def test_trailing_disruption_month_boundary(spark, mode, expected):
    events = [(D(2025, 1, 31), "USA", "01", 10, 0.0), (D(2025, 2, 1), "USA", "01", 1, 0.0)]
    wh = warehouse(spark, port_ops=[port_row(D(2025, 2, 2), "P", 1.0)], event_daily=events, window_mode=mode)
    assert rows(wh.trailing_disruption, "disruption_score_14d") == [(expected,)]


def test_trailing_disruption_full_window_holds_fifteen_days(spark):
    events = [(D(2025, 1, d), "USA", "01", 1, 0.0) for d in range(1, 32)]
    wh = warehouse(spark, port_ops=[port_row(D(2025, 1, 20), "P", 1.0)], event_daily=events)
    assert rows(wh.trailing_disruption, "disruption_score_14d") == [(15.0,)]


def test_trailing_weather_weights_station_rows(spark):
    weather = [(D(2025, 1, 10), f"S{i}", "N", 0.0, 0.0, 0.0, False) for i in range(3)]
    weather.append((D(2025, 1, 11), "S9", "N", 40.0, 30.0, 11.0, False))
    wh = warehouse(spark, port_ops=[port_row(D(2025, 1, 11), "P", 1.0)], weather_daily=weather)
    assert rows(wh.trailing_weather, "weather_anomaly_7d") == [(0.75,)]


def test_strain_index_and_bucket(spark):
    ports = [port_row(D(2025, 1, 10), "A", teu=0.0, dwell=2.0, wait=4.0, truck=10.0),
             port_row(D(2025, 1, 10), "B"), port_row(D(2025, 1, 10), "C", teu=-1.0)]
    events = [(D(2025, 1, 10), "USA", "01", 10, 0.0)]
    wh = warehouse(spark, port_ops=ports, event_daily=events)
    mart = {r.port_key: r for r in wh.mart_port_strain_daily.collect()}
    assert math.isclose(mart[1].strain_index, 0.60 + 1.0 + 1.0 + 0.7) and mart[1].strain_bucket == "medium"
    assert math.isclose(mart[2].strain_index, 0.7)
    assert math.isclose(mart[3].strain_index, 0.7)
    checks = {r.check_name: r.failures for r in quality.check_ranges(wh).collect()}
    assert checks["fct_port_ops_daily: negative teu_total"] == 1


def test_strain_index_all_null_is_zero(spark):
    wh = warehouse(spark, port_ops=[port_row(D(2025, 1, 10), "A")])
    r = wh.mart_port_strain_daily.first()
    assert (r.strain_index, r.strain_bucket) == (0.0, "low")


def test_bucket_bounds(spark):
    df = spark.createDataFrame([(1.99,), (2.0,), (4.0,), (6.0,), (float("nan"),)], "x double")
    got = [r.b for r in df.select(strain_bucket(F.col("x"), (2.0, 4.0, 6.0)).alias("b")).collect()]
    assert got == ["low", "medium", "high", "critical", "critical"]


@pytest.mark.parametrize("mode,mom", [("rows", [None, 50.0, 100.0]), ("calendar", [None, 50.0, None])])
def test_trade_growth_lag_modes(spark, mode, mom):
    trade = [(m, "USA", "CHN", "01", "import", v, None, None, "") for m, v in
             ((202501, 100.0), (202502, 150.0), (202504, 300.0))]
    wh = warehouse(spark, trade_records=trade, lag_mode=mode)
    got = [r.trade_value_mom_pct for r in wh.trade_growth.orderBy("month_key").collect()]
    assert got == mom


def test_trade_growth_needs_positive_earlier_value(spark):
    trade = [(m, "USA", "CHN", "01", "import", v, None, None, "") for m, v in
             ((202501, 0.0), (202502, 150.0), (202503, -5.0), (202504, 10.0))]
    wh = warehouse(spark, trade_records=trade)
    got = [r.trade_value_mom_pct for r in wh.trade_growth.orderBy("month_key").collect()]
    assert got[0] is None and got[1] is None and got[3] is None
    assert math.isclose(got[2], (-5.0 - 150.0) / 150.0 * 100.0)


def test_event_windows(spark):
    ports = [port_row(D(2025, 1, 10), "P", truck=20.0), port_row(D(2025, 1, 20), "P", truck=50.0)]
    events = [(D(2025, 1, 15), "USA", "01", 0, 0.0)]
    wh = warehouse(spark, port_ops=ports, event_daily=events)
    r = wh.mart_event_impact_windows.first()
    assert (r.baseline_strain, r.window_strain, r.strain_delta, r.window_end_date_key) == (2.0, 5.0, 3.0, 20250129)


def test_event_windows_key_mode_month_start(spark):
    ports = [port_row(D(2025, 1, 28), "P", truck=20.0), port_row(D(2025, 2, 3), "P", truck=50.0)]
    events = [(D(2025, 2, 1), "USA", "01", 0, 0.0), (D(2025, 1, 25), "USA", "01", 0, 0.0)]
    wh = warehouse(spark, port_ops=ports, event_daily=events)
    got = {r.event_date_key: r for r in wh.mart_event_impact_windows.collect()}
    assert got[20250201].baseline_strain is None and got[20250201].strain_delta is None
    assert got[20250125].window_end_date_key == 20250139
    cal = warehouse(spark, port_ops=ports, event_daily=events, window_mode="calendar")
    got = {r.event_date_key: r for r in cal.mart_event_impact_windows.collect()}
    assert got[20250201].baseline_strain == 2.0 and got[20250125].window_end_date_key == 20250208


def test_load_health_stamps_build_date(spark):
    manifests = [(D(2025, 1, 1), "gdelt", "ok", "2025-01-01", 1, 0, 0.1), (D(2025, 1, 2), "gdelt", "ok", "2025-01-02", 1, 0, 0.1)]
    wh = warehouse(spark, load_manifests=manifests, as_of=D(2025, 12, 1))
    assert rows(wh.mart_load_health, "run_date") == [(D(2025, 12, 1),), (D(2025, 12, 1),)]
    kept = warehouse(spark, load_manifests=manifests, as_of=D(2025, 12, 1), keep_run_date=True)
    assert rows(kept.mart_load_health, "run_date") == [(D(2025, 1, 1),), (D(2025, 1, 2),)]


def test_bucket_distribution_open_upper_bound(spark):
    as_of = D(2025, 12, 1)
    ports = [port_row(as_of - dt.timedelta(days=n), "P", 1.0) for n in (31, 30)] + [port_row(as_of + dt.timedelta(days=1), "P", 1.0)]
    wh = warehouse(spark, port_ops=ports)
    got = reports.bucket_distribution(wh.mart_port_strain_daily, wh.dim_date, as_of).collect()
    assert [(r.strain_bucket, r.days) for r in got] == [("low", 2)]


def test_port_days_outside_spine_leave_the_reports(spark):
    wh = warehouse(spark, port_ops=[port_row(D(2019, 6, 1), "Port of Calder Sound", 1.0)])
    assert wh.mart_port_strain_daily.count() == 1
    assert reports.strain_series(wh.mart_port_strain_daily, wh.dim_date, wh.dim_port, wh.cfg.ports).count() == 0


def test_trade_value_trend_reporter(spark):
    trade = [(202501, "USA", "CHN", "01", "import", 5.0, None, None, ""),
             (202501, "USA", "CHN", "27", "import", 7.0, None, None, "")]
    wh = warehouse(spark, trade_records=trade)
    got = reports.trade_value_trend(wh.mart_trade_impact_monthly, wh.dim_country, wh.dim_commodity, "USA").collect()
    assert sorted((r.month_key, r.commodity_name, r.trade_value_usd) for r in got) == [(202501, None, 5.0), (202501, None, 7.0)]
    assert reports.trade_value_trend(wh.mart_trade_impact_monthly, wh.dim_country, wh.dim_commodity, "FRA").count() == 0


def test_trade_fact_preserves_total_value(spark, sf001):
    wh = Warehouse.from_lake(spark, sf001)
    staged = wh.stg_trade_monthly.agg(F.sum("trade_value_usd")).first()[0]
    fact = wh.fct_trade_monthly.agg(F.sum("trade_value_usd")).first()[0]
    assert math.isclose(staged, fact, rel_tol=1e-9)
