"""Fact tables.

Each aggregated fact is built in two steps.  First the staged rows are
grouped once at the fact's grain on natural keys (``*_groups``), NULL keys
kept as groups of their own; partial (map-side) aggregation absorbs hot keys
such as a port holding a large share of all records.  The dimensions take
their members from these groups too: a published build checkpoints the groups
once, so one scan of each raw table feeds both the dimensions and the fact
(in a single lazy plan the optimizer instead gives the dimensions a scan of
just their key columns).  Then the groups are joined to the dimensions:
natural keys map one to one onto surrogate keys, so the groups stay the same
while the joins see one row per group instead of one per raw record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freight_signals.functions.scoring import severity_weight, weather_anomaly_score

PORT_MEASURES = ("teu_total", "vessel_calls", "avg_vessel_wait_hours", "terminal_dwell_days",
                 "rail_dwell_days", "truck_turn_time_min")
TRADE_GRAIN = ("month_key", "reporter_iso3", "partner_iso3", "hs_code", "trade_flow")
EVENT_GRAIN = ("date_key", "country_iso3", "event_code")


def port_day_groups(stg_port: DataFrame) -> DataFrame:
    """Per (date_key, port_name), a NULL name included: mean measures, max record count, min and max times."""
    return stg_port.groupBy("date_key", "port_name").agg(
        *[F.avg(c).alias(c) for c in PORT_MEASURES],
        F.max("source_record_count").alias("source_record_count"),
        F.min("source_min_ts").alias("source_min_ts"),
        F.max("source_max_ts").alias("source_max_ts"))


def trade_month_groups(stg_trade: DataFrame) -> DataFrame:
    """Per month, reporter, partner, code and flow (NULLs as groups): summed measures and the greatest unit."""
    return stg_trade.groupBy(*TRADE_GRAIN).agg(
        F.sum("trade_value_usd").alias("trade_value_usd"),
        F.sum("net_weight_kg").alias("net_weight_kg"),
        F.sum("quantity").alias("quantity"),
        F.max("quantity_unit").alias("quantity_unit"))


def event_day_groups(stg_event: DataFrame) -> DataFrame:
    """Per day, country and code (NULLs as groups): total count and the unweighted mean tone."""
    return stg_event.groupBy(*EVENT_GRAIN).agg(
        F.sum("event_count").cast("long").alias("event_count"),
        F.avg("avg_tone").alias("avg_tone"))


def fct_port_ops_daily(port_groups: DataFrame, dim_port: DataFrame) -> DataFrame:
    """Per day and port: mean of the six measures, max record count, min and max timestamps; NULL names drop out."""
    return port_groups.join(dim_port.select("port_key", "port_name"), "port_name").select(
        "date_key", "port_key", *PORT_MEASURES, "source_record_count", "source_min_ts", "source_max_ts")


def fct_trade_monthly(trade_groups: DataFrame, dim_country: DataFrame, dim_commodity: DataFrame) -> DataFrame:
    """Sums per month, reporter, partner, commodity and flow; the unit is the greatest unit text."""
    reporters = dim_country.select(F.col("iso3").alias("reporter_iso3"), F.col("country_key").alias("reporter_country_key"))
    partners = dim_country.select(F.col("iso3").alias("partner_iso3"), F.col("country_key").alias("partner_country_key"))
    commodities = dim_commodity.select("hs_code", "commodity_key")
    joined = (trade_groups.join(reporters, "reporter_iso3", "left")
              .join(partners, "partner_iso3", "left")
              .join(commodities, "hs_code", "left"))
    return joined.select("month_key", "reporter_country_key", "partner_country_key", "commodity_key", "trade_flow",
                         "trade_value_usd", "net_weight_kg", "quantity", "quantity_unit")


def fct_disruption_daily(event_groups: DataFrame, dim_country: DataFrame, dim_event_type: DataFrame) -> DataFrame:
    """Per day, country and event type: total count, unweighted mean tone, count x severity; NULL codes drop out."""
    countries = dim_country.select(F.col("iso3").alias("country_iso3"), "country_key")
    types = dim_event_type.select("event_code", "event_type_key", "severity_weight")
    joined = event_groups.join(countries, "country_iso3", "left").join(types, "event_code")
    return joined.select(
        "date_key", "country_key", "event_type_key", "event_count", "avg_tone",
        (F.col("event_count") * F.col("severity_weight")).alias("disruption_score"))


def fct_weather_daily(stg_weather: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Each staged row per station member with its id, scored 0-5 for anomalies."""
    joined = stg_weather.join(dim_station.select("station_id", "station_key"), "station_id")
    return joined.select(
        "date_key", "station_key", "temp_avg_c", "precipitation_mm", "wind_avg_mps", "storm_flag",
        weather_anomaly_score(F.col("temp_avg_c"), F.col("precipitation_mm"), F.col("wind_avg_mps"),
                              F.col("storm_flag")).alias("weather_anomaly_score"))


def daily_disruption(event_groups: DataFrame) -> DataFrame:
    """Per day: the total disruption score, i.e. fct_disruption_daily summed per day.

    Taken straight from the grouped events (NULL codes drop out, as at the
    fact's event-type join; the country join changes no total), so a day's
    signal needs no dimension.  Columns: date_key, score.
    """
    scored = event_groups.where(F.col("event_code").isNotNull()).select(
        "date_key", (F.col("event_count") * severity_weight(F.col("event_code"))).alias("_score"))
    return scored.groupBy("date_key").agg(F.sum("_score").alias("score"))


def station_names(stg_weather: DataFrame) -> DataFrame:
    """Per station: station_id and the number of names it has had."""
    return stg_weather.select("station_id", "station_name").distinct().groupBy("station_id").agg(F.count(F.lit(1)).alias("names"))


def daily_weather(stg_weather: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Per day: sum and number of anomaly scores over the rows of fct_weather_daily.

    A staged row appears in the fact once per name its station has, so it
    counts with that multiplicity.  ``names`` are the station names of all
    staged rows, where ``stg_weather`` is only a part of them.  Columns:
    date_key, score_sum, score_n.
    """
    if names is None:
        names = station_names(stg_weather)
    score = weather_anomaly_score(F.col("temp_avg_c"), F.col("precipitation_mm"), F.col("wind_avg_mps"),
                                  F.col("storm_flag"))
    # One row per station day before the join, so a station with many rows costs no more than its days.
    days = stg_weather.groupBy("date_key", "station_id").agg(F.sum(score).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return days.join(names, "station_id").groupBy("date_key").agg(
        F.sum(F.col("_s") * F.col("names")).alias("score_sum"),
        F.sum(F.col("_n") * F.col("names")).cast("double").alias("score_n"))
