"""Every quality check equals its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from freight_signals.plans import from_tables
from freight_signals.plans import quality_sql as sql
from tests.oracle import assert_same, run_sql

CASES = {
    "check_null_keys": sql.CHECK_NULL_KEYS_SQL,
    "check_orphans": sql.CHECK_ORPHANS_SQL,
    "check_ranges": sql.CHECK_RANGES_SQL,
    "check_freshness": sql.CHECK_FRESHNESS_SQL,
    "check_row_counts": sql.CHECK_ROW_COUNTS_SQL,
    "run_quality_suite": sql.RUN_QUALITY_SUITE_SQL,
    "check_row_rules": sql.CHECK_ROW_RULES_SQL,
    "check_grain_and_refs": sql.CHECK_GRAIN_AND_REFS_SQL,
    "check_date_gaps": sql.CHECK_DATE_GAPS_SQL,
    "check_freshness_sla": sql.CHECK_FRESHNESS_SLA_SQL,
    "check_not_null": sql.CHECK_NOT_NULL_SQL,
    "check_unique": sql.CHECK_UNIQUE_SQL,
    "check_accepted_values": sql.CHECK_ACCEPTED_VALUES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    got = getattr(from_tables, name)(spark, tables)
    assert_same(got, run_sql(tables, CASES[name]))
