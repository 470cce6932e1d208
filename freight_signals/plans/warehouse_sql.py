"""Reference SQL (DuckDB dialect) for the warehouse models, reports and checks.

Each constant is one standalone query over the raw tables registered as views
under their own names.  They state what the DataFrame jobs compute in plain
set-oriented SQL (range conditions as correlated subqueries, lags as window
functions) and serve as the independent answer in tests.  The report date is
2025-12-01 and the chosen ports are the defaults of ``StrainConfig``.
"""

from __future__ import annotations


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items()) + "\n"


def _day_key(col: str) -> str:
    return f"CAST(year({col}) * 10000 + month({col}) * 100 + day({col}) AS INTEGER)"


def _key_date(col: str) -> str:
    return f"CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE)"


STG_PORT_OPS_DAILY_SQL = f"""SELECT {_day_key('date')} AS date_key, port_name, teu_total, vessel_calls,
  avg_vessel_wait_hours, terminal_dwell_days, rail_dwell_days, truck_turn_time_min, source_record_count,
  source_min_ts, source_max_ts FROM port_ops"""

STG_TRADE_MONTHLY_SQL = """SELECT CAST(period AS INTEGER) AS month_key, reporter_iso3, partner_iso3, hs_code, trade_flow,
  CAST(trade_value_usd AS DOUBLE) AS trade_value_usd, CAST(net_weight_kg AS DOUBLE) AS net_weight_kg,
  CAST(quantity AS DOUBLE) AS quantity, quantity_unit FROM trade_records"""

STG_EVENT_DAILY_SQL = f"""SELECT {_day_key('date')} AS date_key, country_iso3, event_code,
  CAST(event_count AS INTEGER) AS event_count, CAST(avg_tone AS DOUBLE) AS avg_tone FROM event_daily"""

STG_WEATHER_DAILY_SQL = f"""SELECT {_day_key('date')} AS date_key, station_id, station_name, temp_avg_c,
  precipitation_mm, wind_avg_mps, storm_flag FROM weather_daily"""

DIM_DATE_SQL = f"""SELECT {_day_key('d')} AS date_key, CAST(d AS DATE) AS date,
  CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week, CAST(isodow(d) AS INTEGER) AS day_of_week,
  isodow(d) IN (6, 7) AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d)"""

DIM_COUNTRY_SQL = """SELECT CAST(row_number() OVER (ORDER BY iso3) AS BIGINT) AS country_key,
  CAST(NULL AS VARCHAR) AS iso2, iso3, iso3 AS country_name, CAST(NULL AS VARCHAR) AS region,
  CAST(NULL AS VARCHAR) AS subregion
FROM (SELECT country_iso3 AS iso3 FROM event_daily WHERE country_iso3 IS NOT NULL
      UNION SELECT reporter_iso3 FROM trade_records WHERE reporter_iso3 IS NOT NULL
      UNION SELECT partner_iso3 FROM trade_records WHERE partner_iso3 IS NOT NULL)"""

DIM_PORT_SQL = """SELECT CAST(row_number() OVER (ORDER BY port_name ASC NULLS LAST) AS BIGINT) AS port_key, port_name,
  CAST(NULL AS VARCHAR) AS port_code, CAST(NULL AS INTEGER) AS country_key, CAST(NULL AS DOUBLE) AS latitude,
  CAST(NULL AS DOUBLE) AS longitude, CAST(NULL AS VARCHAR) AS timezone
FROM (SELECT DISTINCT port_name FROM port_ops)"""

DIM_COMMODITY_SQL = """SELECT CAST(row_number() OVER (ORDER BY hs_code) AS BIGINT) AS commodity_key, hs_code,
  CAST(CASE WHEN length(hs_code) <= 2 THEN 2 WHEN length(hs_code) <= 4 THEN 4 ELSE 6 END AS INTEGER) AS hs_level,
  CAST(NULL AS VARCHAR) AS commodity_name
FROM (SELECT DISTINCT hs_code FROM trade_records WHERE hs_code IS NOT NULL)"""

DIM_EVENT_TYPE_SQL = """SELECT CAST(row_number() OVER (ORDER BY event_code ASC NULLS LAST) AS BIGINT) AS event_type_key,
  'gdelt' AS source_system, event_code, 'event_' || event_code AS event_label,
  CASE WHEN event_code IN ('18', '19', '20') THEN 2.0 ELSE 1.0 END::DOUBLE AS severity_weight
FROM (SELECT DISTINCT event_code FROM event_daily)"""

DIM_WEATHER_STATION_SQL = """SELECT CAST(row_number() OVER (ORDER BY station_id ASC NULLS LAST, station_name ASC NULLS LAST)
  AS BIGINT) AS station_key, station_id, station_name, CAST(NULL AS INTEGER) AS country_key,
  CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM (SELECT DISTINCT station_id, station_name FROM weather_daily)"""

FCT_PORT_OPS_DAILY_SQL = _with(stg=STG_PORT_OPS_DAILY_SQL, dim_port=DIM_PORT_SQL) + """
SELECT s.date_key, d.port_key, avg(teu_total) AS teu_total, avg(vessel_calls) AS vessel_calls,
  avg(avg_vessel_wait_hours) AS avg_vessel_wait_hours, avg(terminal_dwell_days) AS terminal_dwell_days,
  avg(rail_dwell_days) AS rail_dwell_days, avg(truck_turn_time_min) AS truck_turn_time_min,
  max(source_record_count) AS source_record_count, min(source_min_ts) AS source_min_ts,
  max(source_max_ts) AS source_max_ts
FROM stg s JOIN dim_port d ON s.port_name = d.port_name
GROUP BY s.date_key, d.port_key"""

FCT_TRADE_MONTHLY_SQL = _with(stg=STG_TRADE_MONTHLY_SQL, dim_country=DIM_COUNTRY_SQL, dim_commodity=DIM_COMMODITY_SQL) + """
SELECT s.month_key, r.country_key AS reporter_country_key, p.country_key AS partner_country_key,
  c.commodity_key, s.trade_flow, sum(s.trade_value_usd) AS trade_value_usd, sum(s.net_weight_kg) AS net_weight_kg,
  sum(s.quantity) AS quantity, max(s.quantity_unit) AS quantity_unit
FROM stg s LEFT JOIN dim_country r ON s.reporter_iso3 = r.iso3
  LEFT JOIN dim_country p ON s.partner_iso3 = p.iso3
  LEFT JOIN dim_commodity c ON s.hs_code = c.hs_code
GROUP BY 1, 2, 3, 4, 5"""

FCT_DISRUPTION_DAILY_SQL = _with(stg=STG_EVENT_DAILY_SQL, dim_country=DIM_COUNTRY_SQL, dim_event_type=DIM_EVENT_TYPE_SQL) + """
SELECT s.date_key, c.country_key, e.event_type_key, CAST(sum(s.event_count) AS BIGINT) AS event_count,
  avg(s.avg_tone) AS avg_tone, CAST(sum(s.event_count * e.severity_weight) AS DOUBLE) AS disruption_score
FROM stg s LEFT JOIN dim_country c ON s.country_iso3 = c.iso3
  JOIN dim_event_type e ON s.event_code = e.event_code
GROUP BY 1, 2, 3"""

FCT_WEATHER_DAILY_SQL = _with(stg=STG_WEATHER_DAILY_SQL, dim_station=DIM_WEATHER_STATION_SQL) + """
SELECT s.date_key, d.station_key, s.temp_avg_c, s.precipitation_mm, s.wind_avg_mps, s.storm_flag,
  CAST((CASE WHEN abs(s.temp_avg_c) > 35 THEN 1 ELSE 0 END) + (CASE WHEN s.precipitation_mm > 25 THEN 1 ELSE 0 END)
   + (CASE WHEN s.wind_avg_mps > 10 THEN 1 ELSE 0 END) + (CASE WHEN s.storm_flag THEN 2 ELSE 0 END) AS DOUBLE)
   AS weather_anomaly_score
FROM stg s JOIN dim_station d ON s.station_id = d.station_id"""


def _in_window(inner: str, outer: str, lo: int, hi: int, calendar: bool) -> str:
    if calendar:
        return (f"{_key_date(inner)} BETWEEN {_key_date(outer)} + INTERVAL ({lo}) DAY "
                f"AND {_key_date(outer)} + INTERVAL ({hi}) DAY")
    return f"{inner} BETWEEN {outer} + ({lo}) AND {outer} + ({hi})"


def _facts() -> dict[str, str]:
    return dict(fct_port=FCT_PORT_OPS_DAILY_SQL, fct_dis=FCT_DISRUPTION_DAILY_SQL, fct_weather=FCT_WEATHER_DAILY_SQL)


def _trailing_disruption(calendar: bool) -> str:
    return f"""SELECT k.date_key, (SELECT sum(d.disruption_score) FROM fct_dis d
  WHERE {_in_window('d.date_key', 'k.date_key', -14, 0, calendar)}) AS disruption_score_14d
FROM (SELECT DISTINCT date_key FROM fct_port) k"""


def _trailing_weather(calendar: bool) -> str:
    return f"""SELECT k.date_key, (SELECT avg(w.weather_anomaly_score) FROM fct_weather w
  WHERE {_in_window('w.date_key', 'k.date_key', -7, 0, calendar)}) AS weather_anomaly_7d
FROM (SELECT DISTINCT date_key FROM fct_port) k"""


TRAILING_DISRUPTION_SQL = _with(**_facts()) + _trailing_disruption(False)
TRAILING_WEATHER_SQL = _with(**_facts()) + _trailing_weather(False)


def _mart(calendar: bool) -> str:
    return f"""SELECT f.date_key, f.port_key, f.teu_total, f.terminal_dwell_days, f.avg_vessel_wait_hours,
  f.truck_turn_time_min, td.disruption_score_14d, tw.weather_anomaly_7d, x.strain_index,
  CASE WHEN x.strain_index < 2 THEN 'low' WHEN x.strain_index < 4 THEN 'medium'
       WHEN x.strain_index < 6 THEN 'high' ELSE 'critical' END AS strain_bucket
FROM fct_port f
LEFT JOIN ({_trailing_disruption(calendar)}) td ON td.date_key = f.date_key
LEFT JOIN ({_trailing_weather(calendar)}) tw ON tw.date_key = f.date_key,
LATERAL (SELECT
  0.25 * coalesce(CASE WHEN f.teu_total > -1 THEN ln(1 + f.teu_total) END, 0)
  + 0.30 * coalesce(f.terminal_dwell_days, 0) + 0.25 * coalesce(f.avg_vessel_wait_hours, 0)
  + 0.10 * coalesce(f.truck_turn_time_min, 0) + 0.07 * coalesce(td.disruption_score_14d, 0)
  + 0.03 * coalesce(tw.weather_anomaly_7d, 0) AS strain_index) x"""


MART_PORT_STRAIN_DAILY_SQL = _with(**_facts()) + _mart(False)
MART_PORT_STRAIN_DAILY_CALENDAR_SQL = _with(**_facts()) + _mart(True)
STRAIN_INDEX_SQL = _with(**_facts(), mart=_mart(False)) + "SELECT date_key, port_key, strain_index FROM mart"
STRAIN_BUCKET_SQL = _with(**_facts(), mart=_mart(False)) + (
    "SELECT date_key, port_key, strain_index, strain_bucket FROM mart")


def _prev_month(m: str, n: int) -> str:
    return (f"CASE WHEN {m} % 100 BETWEEN 1 AND 12 THEN CAST(strftime(make_date(CAST({m} // 100 AS BIGINT), "
            f"CAST({m} % 100 AS BIGINT), 1) - INTERVAL {n} MONTH, '%Y%m') AS INTEGER) END")


_GROWTH_VALUES = """SELECT month_key, reporter_country_key, commodity_key, sum(trade_value_usd) AS trade_value_usd
FROM fct_trade GROUP BY 1, 2, 3"""


def _growth(calendar: bool) -> str:
    if calendar:
        prev = f"""SELECT v.*, p1.trade_value_usd AS p1, p12.trade_value_usd AS p12 FROM v
LEFT JOIN v p1 ON p1.month_key = {_prev_month('v.month_key', 1)}
  AND p1.reporter_country_key IS NOT DISTINCT FROM v.reporter_country_key
  AND p1.commodity_key IS NOT DISTINCT FROM v.commodity_key
LEFT JOIN v p12 ON p12.month_key = {_prev_month('v.month_key', 12)}
  AND p12.reporter_country_key IS NOT DISTINCT FROM v.reporter_country_key
  AND p12.commodity_key IS NOT DISTINCT FROM v.commodity_key"""
    else:
        prev = """SELECT *, lag(trade_value_usd, 1) OVER w AS p1, lag(trade_value_usd, 12) OVER w AS p12 FROM v
WINDOW w AS (PARTITION BY reporter_country_key, commodity_key ORDER BY month_key)"""
    return f"""SELECT month_key, reporter_country_key, commodity_key, trade_value_usd,
  CASE WHEN p1 > 0 THEN (trade_value_usd - p1) / p1 * 100 END AS trade_value_mom_pct,
  CASE WHEN p12 > 0 THEN (trade_value_usd - p12) / p12 * 100 END AS trade_value_yoy_pct
FROM ({prev}) g"""


TRADE_GROWTH_SQL = _with(fct_trade=FCT_TRADE_MONTHLY_SQL, v=_GROWTH_VALUES) + _growth(False)
TRADE_GROWTH_CALENDAR_SQL = _with(fct_trade=FCT_TRADE_MONTHLY_SQL, v=_GROWTH_VALUES) + _growth(True)

_CONTEXT = """SELECT coalesce(s.month_key, d.month_key) AS month_key, s.avg_strain_index_month, d.disruption_score_month
FROM (SELECT CAST(date_key // 100 AS INTEGER) AS month_key, avg(strain_index) AS avg_strain_index_month
      FROM mart GROUP BY 1) s
FULL OUTER JOIN (SELECT CAST(date_key // 100 AS INTEGER) AS month_key, sum(disruption_score) AS disruption_score_month
      FROM fct_dis GROUP BY 1) d ON s.month_key = d.month_key"""

MONTHLY_CONTEXT_SQL = _with(**_facts(), mart=_mart(False)) + _CONTEXT

_TRADE_IMPACT = """SELECT g.month_key, g.reporter_country_key, g.commodity_key, g.trade_value_usd, g.trade_value_mom_pct,
  g.trade_value_yoy_pct, c.avg_strain_index_month, c.disruption_score_month
FROM growth g LEFT JOIN context c ON c.month_key = g.month_key"""

MART_TRADE_IMPACT_MONTHLY_SQL = _with(
    **_facts(), mart=_mart(False), fct_trade=FCT_TRADE_MONTHLY_SQL, v=_GROWTH_VALUES, growth=_growth(False),
    context=_CONTEXT) + _TRADE_IMPACT


def _event_windows(calendar: bool) -> str:
    end = (f"CAST(strftime({_key_date('e.date_key')} + INTERVAL 14 DAY, '%Y%m%d') AS INTEGER)" if calendar
           else "e.date_key + 14")
    return f"""SELECT e.date_key AS event_date_key, e.country_key, e.event_type_key, 14 AS window_days,
  CAST({end} AS INTEGER) AS window_end_date_key, b.v AS baseline_strain, w.v AS window_strain,
  w.v - b.v AS strain_delta, CAST(NULL AS DOUBLE) AS baseline_trade_value, CAST(NULL AS DOUBLE) AS window_trade_value,
  CAST(NULL AS DOUBLE) AS trade_delta_pct
FROM fct_dis e,
LATERAL (SELECT avg(s.s) AS v FROM daily s WHERE {_in_window('s.date_key', 'e.date_key', -14, -1, calendar)}) b,
LATERAL (SELECT avg(s.s) AS v FROM daily s WHERE {_in_window('s.date_key', 'e.date_key', 0, 14, calendar)}) w"""


_DAILY_STRAIN = "SELECT date_key, avg(strain_index) AS s FROM mart GROUP BY 1"
MART_EVENT_IMPACT_WINDOWS_SQL = _with(**_facts(), mart=_mart(False), daily=_DAILY_STRAIN) + _event_windows(False)
MART_EVENT_IMPACT_WINDOWS_CALENDAR_SQL = _with(**_facts(), mart=_mart(True), daily=_DAILY_STRAIN) + _event_windows(True)

MART_LOAD_HEALTH_SQL = """SELECT DATE '2025-12-01' AS run_date, source_name, status, last_partition_loaded, rows_loaded,
  error_count, latency_hours FROM load_manifests"""

_PORTS = "('Port of Calder Sound', 'Port of Calmora Harbor')"
_REPORT_BASE = dict(**_facts(), mart=_mart(False), dim_date=DIM_DATE_SQL, dim_port=DIM_PORT_SQL)

STRAIN_SERIES_SQL = _with(**_REPORT_BASE) + f"""SELECT d.date, p.port_name, m.strain_index
FROM mart m JOIN dim_date d ON d.date_key = m.date_key JOIN dim_port p ON p.port_key = m.port_key
WHERE p.port_name IN {_PORTS} ORDER BY d.date, p.port_name"""

BUCKET_DISTRIBUTION_SQL = _with(**_REPORT_BASE) + """SELECT m.strain_bucket, count(*) AS days
FROM mart m JOIN dim_date d ON d.date_key = m.date_key WHERE d.date >= DATE '2025-12-01' - INTERVAL 30 DAY
GROUP BY 1 ORDER BY days DESC, strain_bucket"""

STRAIN_COMPONENTS_SQL = _with(**_REPORT_BASE) + f"""SELECT d.date, p.port_name, m.terminal_dwell_days,
  m.avg_vessel_wait_hours, m.truck_turn_time_min
FROM mart m JOIN dim_date d ON d.date_key = m.date_key JOIN dim_port p ON p.port_key = m.port_key
WHERE p.port_name IN {_PORTS} ORDER BY d.date, p.port_name"""

DISRUPTION_VS_STRAIN_SQL = _with(**_REPORT_BASE) + """SELECT d.date, m.port_key, m.strain_index,
  m.disruption_score_14d AS disruption_roll
FROM mart m JOIN dim_date d ON d.date_key = m.date_key ORDER BY d.date, m.port_key"""

WEATHER_VS_STRAIN_SQL = _with(**_REPORT_BASE) + f"""SELECT d.date, p.port_name, m.weather_anomaly_7d, m.strain_index
FROM mart m JOIN dim_date d ON d.date_key = m.date_key JOIN dim_port p ON p.port_key = m.port_key
WHERE p.port_name IN {_PORTS} ORDER BY d.date, p.port_name"""

TOP_DISRUPTION_TYPES_SQL = _with(fct_dis=FCT_DISRUPTION_DAILY_SQL, dim_date=DIM_DATE_SQL,
                                 dim_event_type=DIM_EVENT_TYPE_SQL) + """SELECT t.event_label,
  CAST(sum(f.event_count) AS BIGINT) AS events, sum(f.disruption_score) AS score
FROM fct_dis f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_event_type t ON t.event_type_key = f.event_type_key
WHERE d.date >= DATE '2025-12-01' - INTERVAL 90 DAY
GROUP BY 1 ORDER BY score DESC NULLS LAST, event_label LIMIT 10"""

_TRADE_REPORT_BASE = dict(**_facts(), mart=_mart(False), fct_trade=FCT_TRADE_MONTHLY_SQL, v=_GROWTH_VALUES,
                          growth=_growth(False), context=_CONTEXT, impact=_TRADE_IMPACT, dim_country=DIM_COUNTRY_SQL,
                          dim_commodity=DIM_COMMODITY_SQL)

TRADE_VALUE_TREND_SQL = _with(**_TRADE_REPORT_BASE) + """SELECT i.month_key, c.commodity_name, i.trade_value_usd
FROM impact i LEFT JOIN dim_commodity c ON c.commodity_key = i.commodity_key
WHERE i.reporter_country_key IN (SELECT country_key FROM dim_country WHERE iso3 = 'USA') ORDER BY i.month_key"""

TRADE_VOLATILITY_SQL = _with(**_TRADE_REPORT_BASE) + """SELECT i.month_key, c.commodity_name, i.trade_value_mom_pct,
  i.trade_value_yoy_pct
FROM impact i LEFT JOIN dim_commodity c ON c.commodity_key = i.commodity_key
WHERE i.reporter_country_key IN (SELECT country_key FROM dim_country WHERE iso3 = 'USA') ORDER BY i.month_key"""

IMPACT_LEADERBOARD_SQL = _with(**_facts(), mart=_mart(False), daily=_DAILY_STRAIN, windows=_event_windows(False),
                               dim_date=DIM_DATE_SQL, dim_event_type=DIM_EVENT_TYPE_SQL) + """SELECT d.date AS event_date,
  t.event_label, w.strain_delta, w.trade_delta_pct
FROM windows w JOIN dim_date d ON d.date_key = w.event_date_key JOIN dim_event_type t ON t.event_type_key = w.event_type_key
WHERE w.window_days = 14 ORDER BY w.strain_delta DESC NULLS LAST, event_date, t.event_label LIMIT 20"""

STRAIN_HEATMAP_SQL = _with(**_REPORT_BASE) + """SELECT CAST(m.date_key // 100 AS INTEGER) AS month_key, p.port_name,
  avg(m.strain_index) AS avg_strain
FROM mart m JOIN dim_port p ON p.port_key = m.port_key GROUP BY 1, 2 ORDER BY 1, 2"""

LOAD_HEALTH_REPORT_SQL = f"""SELECT run_date, source_name, status, latency_hours, rows_loaded, error_count
FROM ({MART_LOAD_HEALTH_SQL}) ORDER BY run_date DESC, source_name"""
