"""Payload readers and normalization against the plain-Python rules, on the regular and odd tables."""

from __future__ import annotations

import json

import pytest

from freight_signals.operators import normalize
from freight_signals.sources import export, landed, lake
from tests import brute
from tests.oracle import normalized


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _responses(spark, folder):
    return lake.read_table(spark, folder, "landed_responses")


def test_read_port_payloads(spark, folder):
    got = landed.read_port_payloads(_responses(spark, folder)).collect()
    exp = brute.port_records(brute.table(folder, "landed_responses"))

    def key(r):
        return r["response_id"], r["position"]
    got_d = {key(r.asDict()): r for r in got}
    assert set(got_d) == {key(r) for r in exp}
    for r in exp:
        g = got_d[key(r)]
        assert (g.request_date, g.port_id) == (r["request_date"], r["port_id"])
        assert json.loads(g.record) == r["record"]


def test_normalize_port_ops(spark, folder):
    got = normalize.normalize_port_ops(landed.port_records(_responses(spark, folder)))
    exp = [brute.normalize_port(r) for r in brute.port_records(brute.table(folder, "landed_responses"))]
    assert normalized([tuple(r) for r in got.collect()]) == normalized(exp)


def test_conform_to_schema_keeps_every_record(spark, folder):
    records = landed.port_records(_responses(spark, folder))
    conformed = normalize.conform_to_schema(records)
    assert conformed.count() == records.count()
    assert conformed.columns[:2] == ["response_id", "position"]


def test_read_trade_payloads_and_normalize(spark, folder):
    responses = _responses(spark, folder)
    first, last = landed.landed_month_range(responses)
    months = set()
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        months.add((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    exp = brute.trade_records(brute.table(folder, "landed_responses"), months)
    recs = landed.trade_records_of(responses, first, last)
    got = recs.select("response_id", "reporter_m49", "flow_code", "position", "record").collect()
    assert sorted((g.response_id, g.position, g.reporter_m49, g.flow_code) for g in got) == sorted(
        (r["response_id"], r["position"], r["reporter_m49"], r["flow_code"]) for r in exp)
    rows = normalize.normalize_trade(recs)
    exp_rows = [x for x in (brute.normalize_trade_row(r["record"]) for r in exp) if x is not None]
    assert normalized([tuple(r) for r in rows.collect()]) == normalized(exp_rows)


def test_read_event_export_and_aggregate(spark, folder):
    lines = lake.read_table(spark, folder, "export_lines")
    exp = brute.export_rows(brute.table(folder, "export_lines"))
    rows = export.read_event_export(lines)
    assert normalized([tuple(r) for r in rows.collect()]) == normalized(exp)
    agg = normalize.aggregate_events(rows)
    assert normalized([tuple(r) for r in agg.collect()]) == normalized(brute.aggregate(exp))
    assert normalized([tuple(r) for r in normalize.normalize_events(agg).collect()]) == normalized(brute.aggregate(exp))
    one_pass = export.event_counts(export.line_groups(lines))
    assert normalized([tuple(r) for r in one_pass.collect()]) == normalized(brute.aggregate(exp))


def test_pivot_weather(spark, folder):
    got = normalize.pivot_weather(landed.weather_observations(_responses(spark, folder)))
    exp = brute.weather(brute.table(folder, "landed_responses"))
    assert normalized([tuple(r) for r in got.collect()]) == normalized(exp)
