"""Trade and weather payload edge cases on landed responses built here (all bodies are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from freight_signals import schemas
from freight_signals.operators import normalize
from freight_signals.sources import landed

D = dt.date
AT = dt.datetime(2025, 11, 5, 8)


def _responses(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_RESPONSES)


def test_trade_selection_and_unwrapping(spark):
    rows = _responses(spark, [
        (1, "comtrade", D(2025, 10, 1), "reporter=842&flow=M", AT, 200,
         json.dumps({"data": [{"cmdCode": 1, "refYear": 2025, "refMonth": 10}, "not a record",
                              {"cmdCode": "8471", "period": "202510", "flowCode": "RM"}]})),
        (2, "comtrade", D(2025, 10, 1), "reporter=842&flow=X", AT, 200,
         json.dumps([{"cmdCode": "01", "refYear": 2025, "refMonth": 10, "flowCode": "X"}])),
        (3, "comtrade", D(2025, 10, 1), "reporter=999&flow=M", AT, 200, json.dumps([{"cmdCode": "01"}])),
        (4, "comtrade", D(2025, 10, 1), "reporter=842&flow=RM", AT, 200, json.dumps([{"cmdCode": "01"}])),
        (5, "comtrade", D(2025, 9, 1), "reporter=842&flow=M", AT, 200, json.dumps([{"cmdCode": "01"}])),
        (6, "comtrade", D(2025, 10, 1), "reporter=156&flow=M", AT, 200, json.dumps([{"cmdCode": "02"}])),
    ])
    got = landed.read_trade_payloads(rows, 2025, 10).collect()
    assert sorted((r.response_id, r.position, r.reporter_m49, r.flow_code) for r in got) == [
        (1, 0, 842, "M"), (1, 2, 842, "M"), (2, 0, 842, "X")]
    only_one = landed.read_trade_payloads(rows, 2025, 10, hs_codes=["1"]).collect()
    assert [(r.response_id, r.position) for r in only_one] == [(1, 0)]
    both = landed.read_trade_payloads(rows, 2025, 10, reporters=["USA", "CHN", "XXX"]).collect()
    assert {r.response_id for r in both} == {1, 2, 6}

    trade = normalize.normalize_trade(landed.trade_records_of(rows, D(2025, 10, 1))).collect()
    assert sorted((r.period, r.hs_code, r.trade_flow, r.quantity_unit) for r in trade) == [
        (202510, "01", "export", ""), (202510, "1", "export", ""), (202510, "8471", "export", "")]


def test_weather_observations_take_the_requested_station(spark):
    rows = _responses(spark, [
        (1, "noaa", D(2025, 11, 4), "station_id=WS:1", AT, 200, json.dumps({"metadata": {}, "results": [
            {"datatype": "TAVG", "value": 10, "station": "OTHER"}, 7,
            {"datatype": "TAVG", "value": "12", "station_name": "First"},
            {"datatype": "TAVG", "value": None}, {"datatype": "PRCP", "value": 60}]})),
        (2, "noaa", D(2025, 11, 4), "station_id=WS:2", AT, 200, json.dumps({"metadata": {}})),
        (3, "noaa", D(2025, 11, 4), "station_id=WS:3", AT, 200, json.dumps([{"datatype": "TAVG", "value": 1}])),
        (4, "noaa", D(2025, 11, 4), "station_id=WS:4", AT, 500, "{}"),
    ])
    obs = landed.read_weather_payloads(rows).collect()
    assert sorted((r.response_id, r.position, r.station_tag) for r in obs) == [
        (1, 0, "WS:1"), (1, 2, "WS:1"), (1, 3, "WS:1"), (1, 4, "WS:1")]
    pivot = normalize.pivot_weather(landed.weather_observations(rows)).collect()
    assert [(r.station_id, r.station_name, r.temp_avg_c, r.precipitation_mm, r.wind_avg_mps, r.storm_flag)
            for r in pivot] == [("WS:1", "WS:1", 12.0, 60.0, None, True)]
    assert {r.response_id for r in landed.failed_responses(rows, "noaa", must_be_object=True).collect()} == {3, 4}


def test_port_record_coercion(spark):
    records = [
        {"port": "A", "teu_total": "x", "vessel_calls": 3.7},
        {"port_name": None, "port": "B", "teu_total": "1,200", "vessel_calls": "3", "source_record_count": None},
        {"teu_total": "1_000", "vessel_calls": "3.7", "avg_vessel_wait_hours": "", "terminal_dwell_days": "NaN",
         "rail_dwell_days": "2.5e1", "truck_turn_time_min": True, "source_record_count": {"n": 1},
         "source_min_ts": "2025-11-01T10:00:00Z", "source_max_ts": "2025-11-01 12:30:00+02:00"},
        {"port_name": " c ", "teu_total": 5, "source_min_ts": "yesterday", "source_max_ts": "2025-11-01T08:00:00.5"},
    ]
    rows = _responses(spark, [(1, "port_ops", D(2025, 11, 1), "port_id=AAA", AT, 200, json.dumps(records))])
    out = normalize.normalize_port_ops(landed.port_records(rows).orderBy("position")).collect()
    assert [r.port_name for r in out] == ["A", None, "", " c "]
    assert [r.teu_total for r in out][:2] == [None, None] and out[3].teu_total == 5.0
    assert out[2].teu_total is None and out[2].avg_vessel_wait_hours is None
    assert out[2].terminal_dwell_days != out[2].terminal_dwell_days  # NaN text gives NaN
    assert out[2].rail_dwell_days == 25.0 and out[2].truck_turn_time_min is None
    assert [r.vessel_calls for r in out] == [3, 3, None, None]
    assert [r.source_record_count for r in out] == [1, None, None, 1]
    assert out[2].source_min_ts == dt.datetime(2025, 11, 1, 10, 0)
    assert out[2].source_max_ts == dt.datetime(2025, 11, 1, 10, 30)
    assert out[3].source_min_ts is None and out[3].source_max_ts == dt.datetime(2025, 11, 1, 8, 0, 0, 500000)
    assert all(r.date == D(2025, 11, 1) for r in out)
