"""Ordered reports come back in the order of their reference SQL (compared on their sort keys)."""

from __future__ import annotations

import math

import pytest

from freight_signals.plans import from_tables
from freight_signals.plans import warehouse_sql as sql
from tests.oracle import run_sql

# Report -> (reference SQL, the columns that define its order).
ORDERED = {
    "strain_series": (sql.STRAIN_SERIES_SQL, ["date", "port_name"]),
    "bucket_distribution": (sql.BUCKET_DISTRIBUTION_SQL, ["days", "strain_bucket"]),
    "strain_components": (sql.STRAIN_COMPONENTS_SQL, ["date", "port_name"]),
    "disruption_vs_strain": (sql.DISRUPTION_VS_STRAIN_SQL, ["date"]),
    "weather_vs_strain": (sql.WEATHER_VS_STRAIN_SQL, ["date", "port_name"]),
    "top_disruption_types": (sql.TOP_DISRUPTION_TYPES_SQL, ["score", "event_label"]),
    "trade_value_trend": (sql.TRADE_VALUE_TREND_SQL, ["month_key"]),
    "trade_volatility": (sql.TRADE_VOLATILITY_SQL, ["month_key"]),
    "impact_leaderboard": (sql.IMPACT_LEADERBOARD_SQL, ["strain_delta", "event_date", "event_label"]),
    "strain_heatmap": (sql.STRAIN_HEATMAP_SQL, ["month_key", "port_name"]),
    "load_health_report": (sql.LOAD_HEALTH_REPORT_SQL, ["run_date", "source_name"]),
}


def _key(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_order(spark, sf001, name):
    text, keys = ORDERED[name]
    got = getattr(from_tables, name)(spark, sf001).collect()
    expected = run_sql(sf001, text)
    positions = [expected.columns.index(k) for k in keys]
    exp_keys = [tuple(_key(row[p]) for p in positions) for row in expected.rows]
    got_keys = [tuple(_key(row[k]) for k in keys) for row in got]
    assert got_keys == exp_keys
