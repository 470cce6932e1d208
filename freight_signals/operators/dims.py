"""Dimensions: distinct members of the staged feeds with 1-based surrogate keys.

Keys follow ascending code-point order of the natural key with NULL last, so
dimensions and facts must be rebuilt together whenever a member is added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freight_signals.functions.keys import date_key
from freight_signals.functions.ranking import number_members
from freight_signals.functions.scoring import severity_weight


def dim_date(spark: SparkSession, start: dt.date = dt.date(2020, 1, 1), end: dt.date = dt.date(2030, 12, 31)) -> DataFrame:
    """One row per calendar day from start to end, with ISO week and ISO weekday (Monday = 1)."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    dow = (F.weekday("date") + 1).cast("int")
    return days.select(
        date_key(F.col("date")).alias("date_key"),
        F.col("date"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("week"),
        dow.alias("day_of_week"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def dim_country(stg_event: DataFrame, stg_trade: DataFrame) -> DataFrame:
    """Every non-NULL country code of events, reporters and partners, as exact text."""
    codes = (stg_event.select(F.col("country_iso3").alias("iso3"))
             .unionByName(stg_trade.select(F.explode(F.array("reporter_iso3", "partner_iso3")).alias("iso3")))
             .where(F.col("iso3").isNotNull())
             .distinct())
    numbered = number_members(codes, [F.col("iso3").asc()], "country_key")
    return numbered.select(
        "country_key", F.lit(None).cast("string").alias("iso2"), "iso3",
        F.col("iso3").alias("country_name"),
        F.lit(None).cast("string").alias("region"), F.lit(None).cast("string").alias("subregion"),
    )


def dim_port(stg_port: DataFrame) -> DataFrame:
    """Distinct port names, a NULL name being one member numbered last."""
    names = stg_port.select("port_name").distinct()
    numbered = number_members(names, [F.col("port_name").asc_nulls_last()], "port_key")
    return numbered.select(
        "port_key", "port_name",
        F.lit(None).cast("string").alias("port_code"), F.lit(None).cast("int").alias("country_key"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("string").alias("timezone"),
    )


def dim_commodity(stg_trade: DataFrame) -> DataFrame:
    """Distinct non-NULL HS codes; level 2, 4 or 6 by code length."""
    codes = stg_trade.select("hs_code").where(F.col("hs_code").isNotNull()).distinct()
    numbered = number_members(codes, [F.col("hs_code").asc()], "commodity_key")
    n = F.length("hs_code")
    return numbered.select(
        "commodity_key", "hs_code",
        F.when(n <= 2, 2).when(n <= 4, 4).otherwise(6).cast("int").alias("hs_level"),
        F.lit(None).cast("string").alias("commodity_name"),
    )


def dim_event_type(stg_event: DataFrame) -> DataFrame:
    """Distinct event codes, NULL kept and numbered last, with label and severity weight."""
    codes = stg_event.select("event_code").distinct()
    numbered = number_members(codes, [F.col("event_code").asc_nulls_last()], "event_type_key")
    return numbered.select(
        "event_type_key", F.lit("gdelt").alias("source_system"), "event_code",
        F.concat(F.lit("event_"), F.col("event_code")).alias("event_label"),
        severity_weight(F.col("event_code")).alias("severity_weight"),
    )


def dim_weather_station(stg_weather: DataFrame) -> DataFrame:
    """Distinct (station_id, station_name) pairs; a renamed station gives two members."""
    pairs = stg_weather.select("station_id", "station_name").distinct()
    numbered = number_members(
        pairs, [F.col("station_id").asc_nulls_last(), F.col("station_name").asc_nulls_last()], "station_key")
    return numbered.select(
        "station_key", "station_id", "station_name",
        F.lit(None).cast("int").alias("country_key"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
    )
