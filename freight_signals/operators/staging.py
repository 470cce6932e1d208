"""Staging models: raw lake rows with integer day keys, every row kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freight_signals.functions.keys import date_key


def stg_port_ops_daily(port_ops: DataFrame) -> DataFrame:
    return port_ops.select(
        date_key(F.col("date")).alias("date_key"),
        "port_name", "teu_total", "vessel_calls", "avg_vessel_wait_hours", "terminal_dwell_days",
        "rail_dwell_days", "truck_turn_time_min", "source_record_count", "source_min_ts", "source_max_ts",
    )


def stg_trade_monthly(trade_records: DataFrame) -> DataFrame:
    return trade_records.select(
        F.col("period").cast("int").alias("month_key"),
        "reporter_iso3", "partner_iso3", "hs_code", "trade_flow",
        F.col("trade_value_usd").cast("double").alias("trade_value_usd"),
        F.col("net_weight_kg").cast("double").alias("net_weight_kg"),
        F.col("quantity").cast("double").alias("quantity"),
        "quantity_unit",
    )


def stg_event_daily(event_daily: DataFrame) -> DataFrame:
    return event_daily.select(
        date_key(F.col("date")).alias("date_key"),
        "country_iso3", "event_code",
        F.col("event_count").cast("int").alias("event_count"),
        F.col("avg_tone").cast("double").alias("avg_tone"),
    )


def stg_weather_daily(weather_daily: DataFrame) -> DataFrame:
    return weather_daily.select(
        date_key(F.col("date")).alias("date_key"),
        "station_id", "station_name",
        F.col("temp_avg_c").cast("double").alias("temp_avg_c"),
        F.col("precipitation_mm").cast("double").alias("precipitation_mm"),
        F.col("wind_avg_mps").cast("double").alias("wind_avg_mps"),
        F.col("storm_flag").cast("boolean").alias("storm_flag"),
    )
