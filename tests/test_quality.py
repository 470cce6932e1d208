"""Quality checks: each one reports zero on clean rows and a count on seeded faults (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from freight_signals.operators import quality
from tests.tables import D, port_row, warehouse

CLEAN = dict(
    port_ops=[port_row(D(2025, 3, 1), "A", teu=10.0, calls=2, count=1),
              port_row(D(2025, 3, 2), "A", teu=12.0, calls=3, count=2)],
    trade_records=[(202502, "USA", "CHN", "01", "import", 5.0, 1.0, 1.0, "kg")],
    event_daily=[(D(2025, 3, 1), "USA", "18", 2, -1.0)],
    weather_daily=[(D(2025, 3, 1), "S1", "ONE", 20.0, 1.0, 3.0, False)],
    load_manifests=[(D(2025, 3, 2), "port_ops", "ok", "2025-03-02", 2, 0, 0.5)],
)


def as_dict(df, value="failures", key="check_name"):
    return {r[key]: r[value] for r in df.collect()}


def faulty():
    bad = {k: list(v) for k, v in CLEAN.items()}
    bad["port_ops"] += [port_row(D(2025, 3, 3), "B", teu=-5.0, calls=-1, count=0),
                        port_row(D(2025, 3, 3), None, teu=1.0)]
    bad["trade_records"] += [(202513, "USA", "DEU", "8471", "export", -2.0, None, None, ""),
                             (202501, None, "DEU", "8471", "sideways", 1.0, None, None, "")]
    bad["event_daily"] += [(D(2025, 3, 2), "US", None, 0, None), (D(2025, 3, 2), "USA", "04", 0, None)]
    bad["weather_daily"] += [(D(2025, 3, 1), "S1", "ONE-RENAMED", 99.9, -0.1, 1.0, False)]
    bad["load_manifests"] += [(D(2025, 3, 2), "port_ops", "OK", None, None, None, None)]
    return bad


def test_clean_warehouse_counts_nothing(spark):
    wh = warehouse(spark, as_of=D(2025, 3, 3), **CLEAN)
    for check in (quality.check_null_keys, quality.check_orphans, quality.check_ranges, quality.check_row_rules,
                  quality.check_grain_and_refs):
        assert set(as_dict(check(wh)).values()) == {0}, check.__name__
    assert set(as_dict(quality.check_unique(wh), key="column_name").values()) == {0}
    assert set(as_dict(quality.check_accepted_values(wh), key="column_name").values()) == {0}
    assert quality.check_date_gaps(wh).count() == 0


def test_seeded_faults_are_counted(spark):
    wh = warehouse(spark, as_of=D(2025, 3, 3), **faulty())
    ranges = as_dict(quality.check_ranges(wh))
    assert ranges["fct_port_ops_daily: negative teu_total"] == 1
    assert ranges["fct_trade_monthly: negative trade_value_usd"] == 1
    rules = as_dict(quality.check_row_rules(wh))
    assert rules["fct_port_ops_daily: vessel_calls >= 0"] == 1
    assert rules["fct_port_ops_daily: source_record_count >= 1"] == 1
    assert rules["fct_trade_monthly: month_key valid"] == 1
    assert rules["fct_disruption_daily: event_count >= 1"] == 1
    assert rules["fct_weather_daily: temp_avg_c between -90 and 60"] == 2  # the renamed station doubles its rows
    assert rules["fct_weather_daily: precipitation_mm >= 0"] == 2
    assert rules["dim_country: iso3 has 3 characters"] == 1
    unique = {(r.model, r.column_name): r.failures for r in quality.check_unique(wh).collect()}
    assert unique[("dim_weather_station", "station_id")] == 1
    assert unique[("dim_port", "port_name")] == 0
    accepted = {(r.model, r.column_name): r.failures for r in quality.check_accepted_values(wh).collect()}
    assert accepted[("fct_trade_monthly", "trade_flow")] == 1
    assert accepted[("mart_load_health", "status")] == 1
    grain = as_dict(quality.check_grain_and_refs(wh))
    assert grain["manifests: repeated (run_date, source_name)"] == 1
    assert grain["fct_trade_monthly: reporter not in dim_country"] == 1
    not_null = {(r.model, r.column_name): r.failures for r in quality.check_not_null(wh).collect()}
    assert len(not_null) == 37
    assert not_null[("stg_port_ops_daily", "port_name")] == 1
    assert not_null[("stg_event_daily", "event_code")] == 1
    assert not_null[("fct_trade_monthly", "reporter_country_key")] == 1


def test_null_keys_and_orphans_on_a_broken_fact(spark):
    wh = warehouse(spark, as_of=D(2025, 3, 3), **CLEAN)
    fact = wh.fct_port_ops_daily
    measures = [c for c in fact.columns if c not in ("date_key", "port_key")]
    broken = fact.unionByName(fact.where("date_key = 20250301").selectExpr(
        "CAST(NULL AS INT) AS date_key", "CAST(99 AS BIGINT) AS port_key", *measures))
    wh._models["fct_port_ops_daily"] = broken
    assert as_dict(quality.check_null_keys(wh))["fct_port_ops_daily: null date_key"] == 1
    assert as_dict(quality.check_orphans(wh))["fct_port_ops_daily: orphan port_key"] == 1


def test_date_gaps_outside_the_spine(spark):
    wh = warehouse(spark, spine_start=D(2025, 3, 2), **CLEAN)
    assert [r.missing_date for r in quality.check_date_gaps(wh).collect()] == [D(2025, 3, 1)]


def test_freshness_and_sla(spark):
    wh = warehouse(spark, **CLEAN)
    fresh = as_dict(quality.check_freshness(wh), value="latest_partition")
    assert fresh == {"freshness: fct_port_ops_daily": 20250302, "freshness: fct_disruption_daily": 20250301,
                     "freshness: fct_weather_daily": 20250301, "freshness: fct_trade_monthly": 202502}
    sla = {r.source_name: r for r in quality.check_freshness_sla(wh, dt.datetime(2025, 3, 3, 12)).collect()}
    assert (sla["port_ops"].age_hours, sla["port_ops"].passed) == (12.0, True)
    assert (sla["gdelt"].age_hours, sla["gdelt"].passed) == (36.0, False)
    assert (sla["noaa"].age_hours, sla["noaa"].passed) == (36.0, True)
    assert (sla["comtrade"].age_hours, sla["comtrade"].passed) == (60.0, True)


def test_sla_of_an_invalid_or_missing_period(spark):
    trade = [(period, "USA", "CHN", "01", "import", 5.0, 1.0, 1.0, "kg") for period in (202510, 202513)]
    data = dict(CLEAN, trade_records=trade, weather_daily=[])
    sla = {r.source_name: r for r in quality.check_freshness_sla(warehouse(spark, **data),
                                                                 dt.datetime(2025, 12, 1)).collect()}
    assert (sla["comtrade"].latest_partition, sla["comtrade"].age_hours, sla["comtrade"].passed) == (202510, 720.0, True)
    assert (sla["noaa"].latest_partition, sla["noaa"].age_hours, sla["noaa"].passed) == (None, None, False)


def test_suite_has_eighteen_rows(spark):
    suite = quality.run_quality_suite(warehouse(spark, **CLEAN))
    assert suite.count() == 18
    assert dict(suite.dtypes)["value"] == "bigint"
