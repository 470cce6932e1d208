"""Declared schemas of the raw lake tables and of landed inputs."""

from __future__ import annotations

from pyspark.sql import types as T

PORT_OPS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("port_name", T.StringType()),
    T.StructField("teu_total", T.DoubleType()),
    T.StructField("vessel_calls", T.IntegerType()),
    T.StructField("avg_vessel_wait_hours", T.DoubleType()),
    T.StructField("terminal_dwell_days", T.DoubleType()),
    T.StructField("rail_dwell_days", T.DoubleType()),
    T.StructField("truck_turn_time_min", T.DoubleType()),
    T.StructField("source_record_count", T.IntegerType()),
    T.StructField("source_min_ts", T.TimestampNTZType()),
    T.StructField("source_max_ts", T.TimestampNTZType()),
])

TRADE_RECORDS = T.StructType([
    T.StructField("period", T.IntegerType()),
    T.StructField("reporter_iso3", T.StringType()),
    T.StructField("partner_iso3", T.StringType()),
    T.StructField("hs_code", T.StringType()),
    T.StructField("trade_flow", T.StringType()),
    T.StructField("trade_value_usd", T.DoubleType()),
    T.StructField("net_weight_kg", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("quantity_unit", T.StringType()),
])

EVENT_DAILY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country_iso3", T.StringType()),
    T.StructField("event_code", T.StringType()),
    T.StructField("event_count", T.IntegerType()),
    T.StructField("avg_tone", T.DoubleType()),
])

WEATHER_DAILY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("temp_avg_c", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("wind_avg_mps", T.DoubleType()),
    T.StructField("storm_flag", T.BooleanType()),
])

LOAD_MANIFESTS = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("last_partition_loaded", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("error_count", T.LongType()),
    T.StructField("latency_hours", T.DoubleType()),
])

LANDED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_date", T.DateType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

EXPORT_ARCHIVES = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_date", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

PORT_LIST = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("port_code", T.StringType()),
    T.StructField("port_name", T.StringType()),
    T.StructField("other_names", T.ArrayType(T.StringType())),
    T.StructField("country_iso3", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
])

HS_NOMENCLATURE = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("hs_code", T.StringType()),
    T.StructField("description", T.StringType()),
])

# Raw lake tables, their schema and the column that names their partition.
LAKE_TABLES = {
    "port_ops": PORT_OPS,
    "trade_records": TRADE_RECORDS,
    "event_daily": EVENT_DAILY,
    "weather_daily": WEATHER_DAILY,
    "load_manifests": LOAD_MANIFESTS,
}

INPUT_TABLES = {
    "landed_responses": LANDED_RESPONSES,
    "export_lines": EXPORT_LINES,
    "export_archives": EXPORT_ARCHIVES,
    "port_list": PORT_LIST,
    "hs_nomenclature": HS_NOMENCLATURE,
}

ALL_TABLES = {**LAKE_TABLES, **INPUT_TABLES}
