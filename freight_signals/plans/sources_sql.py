"""Reference SQL (DuckDB dialect) for the lake scans and the event-export readers.

Each constant is one standalone query over the raw tables registered as views
under their own names.  Fields of an export line are its tab-separated parts;
DuckDB lists are 1-based, so 0-based field n is element n + 1.
"""

from __future__ import annotations

from freight_signals.sources.export import CODE_FIELD, COUNTRY_FIELD, MIN_FIELDS, TONE_FIELD, TONE_TEXT

SCAN_LAKE_SQL = """SELECT date, port_name, teu_total, vessel_calls, avg_vessel_wait_hours, terminal_dwell_days,
  rail_dwell_days, truck_turn_time_min, source_record_count, source_min_ts, source_max_ts FROM port_ops"""

PARTITION_KEYS_SQL = """SELECT date, CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key,
  CAST(year(date) * 100 + month(date) AS INTEGER) AS month_key, strftime(date, '%Y-%m-%d') AS dt,
  strftime(date, '%Y-%m') AS month FROM port_ops"""


def _zero_if_missing(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR isnan({col}) THEN 0 ELSE {col} END)"


FLAG_STORMS_SQL = f"""SELECT date, station_id, wind_avg_mps, precipitation_mm,
  {_zero_if_missing('wind_avg_mps')} > 15 OR {_zero_if_missing('precipitation_mm')} > 50 AS storm FROM weather_daily"""

_CODE = f"f[{CODE_FIELD + 1}]"
_COUNTRY = f"f[{COUNTRY_FIELD + 1}]"
_TONE = f"f[{TONE_FIELD + 1}]"

READ_EVENT_EXPORT_SQL = f"""WITH split AS (
  SELECT file_name, file_date, line_no, string_split(line, chr(9)) AS f FROM export_lines),
accepted AS (SELECT file_name FROM split GROUP BY file_name HAVING max(len(f)) >= {MIN_FIELDS})
SELECT file_name, file_date, line_no,
  CASE WHEN {_CODE} IS NULL OR trim({_CODE}) = '' THEN '' WHEN length({_CODE}) = 1 THEN '0' || {_CODE}
       ELSE {_CODE} END AS event_code,
  CASE WHEN {_COUNTRY} IS NULL OR trim({_COUNTRY}) = '' THEN NULL ELSE {_COUNTRY} END AS country_iso3,
  CASE WHEN regexp_full_match({_TONE}, '{TONE_TEXT}') THEN TRY_CAST(trim({_TONE}) AS DOUBLE) END AS avg_tone
FROM split WHERE file_name IN (SELECT file_name FROM accepted)"""

AGGREGATE_EVENTS_SQL = f"""SELECT file_date AS date, country_iso3, event_code, CAST(count(*) AS INTEGER) AS event_count,
  avg(avg_tone) AS avg_tone
FROM ({READ_EVENT_EXPORT_SQL}) WHERE country_iso3 IS NOT NULL GROUP BY 1, 2, 3"""
