"""Lake scans and event-export readers equal their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from freight_signals.plans import from_tables
from freight_signals.plans import sources_sql as sql
from tests.oracle import assert_same, run_sql

CASES = {
    "scan_lake": sql.SCAN_LAKE_SQL,
    "partition_keys": sql.PARTITION_KEYS_SQL,
    "flag_storms": sql.FLAG_STORMS_SQL,
    "read_event_export": sql.READ_EVENT_EXPORT_SQL,
    "aggregate_events": sql.AGGREGATE_EVENTS_SQL,
    "normalize_events": sql.AGGREGATE_EVENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_source_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    got = getattr(from_tables, name)(spark, tables)
    assert_same(got, run_sql(tables, CASES[name]))
