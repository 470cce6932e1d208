"""Reference SQL (DuckDB dialect) for the quality checks.

Each constant is one standalone query over the raw tables registered as views
under their own names, built on the model SQL of ``warehouse_sql``.  The
checks run over the warehouse built with report date 2025-12-01; the freshness
limits are judged at 2025-12-01 00:00.
"""

from __future__ import annotations

from freight_signals.operators.quality import ACCEPTED_VALUES, NOT_NULL_COLUMNS, UNIQUE_COLUMNS
from freight_signals.plans import warehouse_sql as w

_key_date = w._key_date

# Every model as a named query.
_MODELS = dict(
    stg_port_ops_daily=w.STG_PORT_OPS_DAILY_SQL,
    stg_trade_monthly=w.STG_TRADE_MONTHLY_SQL,
    stg_event_daily=w.STG_EVENT_DAILY_SQL,
    stg_weather_daily=w.STG_WEATHER_DAILY_SQL,
    dim_date=w.DIM_DATE_SQL,
    dim_country=w.DIM_COUNTRY_SQL,
    dim_port=w.DIM_PORT_SQL,
    dim_commodity=w.DIM_COMMODITY_SQL,
    dim_event_type=w.DIM_EVENT_TYPE_SQL,
    dim_weather_station=w.DIM_WEATHER_STATION_SQL,
    fct_port_ops_daily=w.FCT_PORT_OPS_DAILY_SQL,
    fct_trade_monthly=w.FCT_TRADE_MONTHLY_SQL,
    fct_disruption_daily=w.FCT_DISRUPTION_DAILY_SQL,
    fct_weather_daily=w.FCT_WEATHER_DAILY_SQL,
    mart_port_strain_daily=w.MART_PORT_STRAIN_DAILY_SQL,
    mart_trade_impact_monthly=w.MART_TRADE_IMPACT_MONTHLY_SQL,
    mart_event_impact_windows=w.MART_EVENT_IMPACT_WINDOWS_SQL,
    mart_load_health=w.MART_LOAD_HEALTH_SQL,
)


def _with(*names: str) -> str:
    return w._with(**{name: _MODELS[name] for name in names})


def _row(name: str, value: str, source: str, value_col: str = "failures") -> str:
    return f"SELECT '{name}' AS check_name, CAST({value} AS BIGINT) AS {value_col} FROM {source}"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


_NULL_KEYS = [
    _row("fct_port_ops_daily: null date_key", "count(*) FILTER (WHERE date_key IS NULL)", "fct_port_ops_daily"),
    _row("fct_port_ops_daily: null port_key", "count(*) FILTER (WHERE port_key IS NULL)", "fct_port_ops_daily"),
    _row("fct_trade_monthly: null month_key", "count(*) FILTER (WHERE month_key IS NULL)", "fct_trade_monthly"),
    _row("fct_disruption_daily: null date_key", "count(*) FILTER (WHERE date_key IS NULL)", "fct_disruption_daily"),
    _row("fct_weather_daily: null date_key", "count(*) FILTER (WHERE date_key IS NULL)", "fct_weather_daily"),
]

_ORPHANS = [
    _row("fct_port_ops_daily: orphan port_key",
         "count(*) FILTER (WHERE port_key IS NULL OR port_key NOT IN (SELECT port_key FROM dim_port))",
         "fct_port_ops_daily"),
    _row("fct_disruption_daily: orphan event_type_key",
         "count(*) FILTER (WHERE event_type_key IS NULL OR event_type_key NOT IN "
         "(SELECT event_type_key FROM dim_event_type))", "fct_disruption_daily"),
]

_RANGES = [
    _row("fct_port_ops_daily: negative teu_total", "count(*) FILTER (WHERE teu_total < 0)", "fct_port_ops_daily"),
    _row("fct_trade_monthly: negative trade_value_usd", "count(*) FILTER (WHERE trade_value_usd < 0)",
         "fct_trade_monthly"),
    _row("mart_port_strain_daily: strain_index out of range", "count(*) FILTER (WHERE strain_index < 0)",
         "mart_port_strain_daily"),
]

_FRESHNESS = [
    _row(f"freshness: {fact}", f"max({key})", fact, "latest_partition")
    for fact, key in (("fct_port_ops_daily", "date_key"), ("fct_disruption_daily", "date_key"),
                      ("fct_weather_daily", "date_key"), ("fct_trade_monthly", "month_key"))
]

_ROW_COUNTS = [_row(f"row_count: {dim}", "count(*)", dim, "cnt")
               for dim in ("dim_date", "dim_country", "dim_port", "dim_commodity")]

_FACTS_AND_MART = ("dim_date", "dim_country", "dim_port", "dim_commodity", "dim_event_type", "dim_weather_station",
                   "fct_port_ops_daily", "fct_trade_monthly", "fct_disruption_daily", "fct_weather_daily",
                   "mart_port_strain_daily")

CHECK_NULL_KEYS_SQL = _with(*_FACTS_AND_MART) + _union(_NULL_KEYS)
CHECK_ORPHANS_SQL = _with(*_FACTS_AND_MART) + _union(_ORPHANS)
CHECK_RANGES_SQL = _with(*_FACTS_AND_MART) + _union(_RANGES)
CHECK_FRESHNESS_SQL = _with(*_FACTS_AND_MART) + _union(_FRESHNESS)
CHECK_ROW_COUNTS_SQL = _with(*_FACTS_AND_MART) + _union(_ROW_COUNTS)

RUN_QUALITY_SUITE_SQL = _with(*_FACTS_AND_MART) + "SELECT check_name, CAST(v AS BIGINT) AS value FROM (\n" + _union(
    [f"SELECT check_name, failures AS v FROM ({q})" for q in _NULL_KEYS + _ORPHANS + _RANGES]
    + [f"SELECT check_name, latest_partition AS v FROM ({q})" for q in _FRESHNESS]
    + [f"SELECT check_name, cnt AS v FROM ({q})" for q in _ROW_COUNTS]) + "\n)"

CHECK_ROW_RULES_SQL = _with(*_FACTS_AND_MART) + _union([
    _row("fct_port_ops_daily: vessel_calls >= 0", "count(*) FILTER (WHERE vessel_calls < 0)", "fct_port_ops_daily"),
    _row("fct_port_ops_daily: source_record_count >= 1", "count(*) FILTER (WHERE source_record_count < 1)",
         "fct_port_ops_daily"),
    _row("fct_trade_monthly: month_key valid",
         "count(*) FILTER (WHERE NOT (month_key BETWEEN 200001 AND 209912 AND month_key % 100 BETWEEN 1 AND 12))",
         "fct_trade_monthly"),
    _row("fct_disruption_daily: event_count >= 1", "count(*) FILTER (WHERE event_count < 1)", "fct_disruption_daily"),
    _row("fct_disruption_daily: disruption_score >= 0", "count(*) FILTER (WHERE disruption_score < 0)",
         "fct_disruption_daily"),
    _row("fct_weather_daily: temp_avg_c between -90 and 60",
         "count(*) FILTER (WHERE NOT (temp_avg_c BETWEEN -90 AND 60))", "fct_weather_daily"),
    _row("fct_weather_daily: precipitation_mm >= 0", "count(*) FILTER (WHERE precipitation_mm < 0)",
         "fct_weather_daily"),
    _row("dim_date: is_weekend matches day_of_week in (6, 7)",
         "count(*) FILTER (WHERE is_weekend <> (day_of_week IN (6, 7)))", "dim_date"),
    _row("dim_country: iso3 has 3 characters", "count(*) FILTER (WHERE length(iso3) <> 3)", "dim_country"),
    _row("dim_commodity: hs_level in (2, 4, 6)", "count(*) FILTER (WHERE hs_level NOT IN (2, 4, 6))", "dim_commodity"),
])

CHECK_GRAIN_AND_REFS_SQL = _with(*_FACTS_AND_MART) + _union([
    _row("fct_port_ops_daily: repeated (date_key, port_key)", "count(*)",
         "(SELECT 1 FROM fct_port_ops_daily GROUP BY date_key, port_key HAVING count(*) > 1)"),
    _row("manifests: repeated (run_date, source_name)", "count(*)",
         "(SELECT 1 FROM load_manifests GROUP BY run_date, source_name HAVING count(*) > 1)"),
    _row("fct_trade_monthly: reporter not in dim_country",
         "count(*) FILTER (WHERE reporter_country_key IS NULL OR reporter_country_key NOT IN "
         "(SELECT country_key FROM dim_country))", "fct_trade_monthly"),
    _row("mart_port_strain_daily: port not in dim_port",
         "count(*) FILTER (WHERE port_key IS NULL OR port_key NOT IN (SELECT port_key FROM dim_port))",
         "mart_port_strain_daily"),
])

CHECK_DATE_GAPS_SQL = _with(*_FACTS_AND_MART) + f"""SELECT CAST(d AS DATE) AS missing_date
FROM (SELECT min(k) AS lo, max(k) AS hi FROM (SELECT date_key AS k FROM fct_port_ops_daily
      UNION ALL SELECT date_key FROM fct_disruption_daily UNION ALL SELECT date_key FROM fct_weather_daily)) p,
  LATERAL (SELECT unnest(generate_series({_key_date('p.lo')}, {_key_date('p.hi')}, INTERVAL 1 DAY)) AS d) s
WHERE p.lo IS NOT NULL AND CAST(d AS DATE) NOT IN (SELECT date FROM dim_date)"""


def _sla(source: str, fact: str, key: str, limit: float) -> str:
    if key == "date_key":
        end = f"CAST({_key_date('lp')} + INTERVAL 1 DAY AS TIMESTAMP)"
    else:
        end = f"CAST({_key_date('lp * 100 + 1')} + INTERVAL 1 MONTH AS TIMESTAMP)"
    months = "WHERE month_key BETWEEN 200001 AND 209912 AND month_key % 100 BETWEEN 1 AND 12"
    age = f"CAST(date_diff('microsecond', {end}, TIMESTAMP '2025-12-01 00:00:00') AS DOUBLE) / 3600000000"
    return f"""SELECT '{source}' AS source_name, lp AS latest_partition, {age} AS age_hours,
  CAST({limit} AS DOUBLE) AS limit_hours, coalesce({age} < {limit}, false) AS passed
FROM (SELECT CAST(max({key}) AS INTEGER) AS lp FROM {fact} {months if key == 'month_key' else ''})"""


CHECK_FRESHNESS_SLA_SQL = _with(*_FACTS_AND_MART) + _union([
    _sla("port_ops", "fct_port_ops_daily", "date_key", 24.0),
    _sla("gdelt", "fct_disruption_daily", "date_key", 24.0),
    _sla("noaa", "fct_weather_daily", "date_key", 48.0),
    _sla("comtrade", "fct_trade_monthly", "month_key", 1080.0),
])

CHECK_NOT_NULL_SQL = _with(*_MODELS) + _union([
    f"SELECT '{model}' AS model, '{col}' AS column_name, CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) "
    f"AS failures FROM {model}"
    for model, cols in NOT_NULL_COLUMNS for col in cols])

CHECK_UNIQUE_SQL = _with(*_FACTS_AND_MART) + _union([
    f"SELECT '{model}' AS model, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS failures "
    f"FROM (SELECT {col} FROM {model} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
    for model, cols in UNIQUE_COLUMNS for col in cols])

CHECK_ACCEPTED_VALUES_SQL = _with(*_MODELS) + _union([
    f"SELECT '{model}' AS model, '{col}' AS column_name, CAST(count(DISTINCT {col}) FILTER (WHERE {col} NOT IN "
    f"({', '.join(repr(v) for v in values)})) AS BIGINT) AS failures FROM {model}"
    for model, col, values in ACCEPTED_VALUES])
