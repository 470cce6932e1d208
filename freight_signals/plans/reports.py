"""Dashboard reports over the marts, facts and dimensions.

Every report is a DataFrame; the date-bounded reports take the report date
``as_of`` instead of reading the clock, and keep the open upper bound (later
days count too).  Top-k reports break ties by label and date so their output
is deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freight_signals.functions.keys import key_to_date


def _on_spine(mart: DataFrame, dim_date: DataFrame, key: str = "date_key") -> DataFrame:
    """Rows whose day key is in the date dimension, with the real date added."""
    return mart.join(dim_date.select(F.col("date_key").alias(key), "date"), key)


def _key_since(table: DataFrame, as_of: dt.date, days: int, key: str = "date_key") -> DataFrame:
    """Rows whose day key is on or after ``as_of - days``.

    On the date spine this equals the filter on the real date, but stated on
    the key column it reaches the Parquet scan of the table itself.
    """
    first = as_of - dt.timedelta(days=days)
    return table.where(F.col(key) >= F.lit(first.year * 10000 + first.month * 100 + first.day))


def _ports(mart: DataFrame, dim_port: DataFrame, ports: Sequence[str]) -> DataFrame:
    chosen = dim_port.select("port_key", "port_name").where(F.col("port_name").isin(*ports))
    return mart.join(chosen, "port_key")


def strain_series(mart: DataFrame, dim_date: DataFrame, dim_port: DataFrame, ports: Sequence[str]) -> DataFrame:
    """Daily strain index of the chosen ports, by date."""
    rows = _ports(_on_spine(mart, dim_date), dim_port, ports)
    return rows.select("date", "port_name", "strain_index").orderBy("date", "port_name")


def bucket_distribution(mart: DataFrame, dim_date: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Port days per strain bucket dated on or after ``as_of - days``, largest first."""
    rows = _on_spine(_key_since(mart, as_of, days), dim_date).where(F.col("date") >= F.date_sub(F.lit(as_of), days))
    return (rows.groupBy("strain_bucket").agg(F.count(F.lit(1)).alias("days"))
            .orderBy(F.col("days").desc(), F.col("strain_bucket").asc()))


def strain_components(mart: DataFrame, dim_date: DataFrame, dim_port: DataFrame, ports: Sequence[str]) -> DataFrame:
    """Terminal dwell, vessel wait and truck turn of the chosen ports, by date."""
    rows = _ports(_on_spine(mart, dim_date), dim_port, ports)
    return rows.select("date", "port_name", "terminal_dwell_days", "avg_vessel_wait_hours",
                       "truck_turn_time_min").orderBy("date", "port_name")


def disruption_vs_strain(mart: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each port day's strain index beside the same day's 14-day disruption total."""
    return (_on_spine(mart, dim_date)
            .select("date", "port_key", "strain_index", F.col("disruption_score_14d").alias("disruption_roll"))
            .orderBy("date", "port_key"))


def top_disruption_types(fct_disruption: DataFrame, dim_event_type: DataFrame, dim_date: DataFrame,
                         as_of: dt.date, days: int = 90, limit: int = 10) -> DataFrame:
    """The event types with the highest disruption score dated on or after ``as_of - days``."""
    rows = (_on_spine(_key_since(fct_disruption, as_of, days), dim_date)
            .where(F.col("date") >= F.date_sub(F.lit(as_of), days))
            .join(dim_event_type.select("event_type_key", "event_label"), "event_type_key"))
    totals = rows.groupBy("event_label").agg(F.sum("event_count").alias("events"),
                                             F.sum("disruption_score").alias("score"))
    return totals.orderBy(F.col("score").desc_nulls_last(), F.col("event_label").asc_nulls_last()).limit(limit)


def weather_vs_strain(mart: DataFrame, dim_date: DataFrame, dim_port: DataFrame, ports: Sequence[str]) -> DataFrame:
    """Seven-day weather anomaly beside the strain index of the chosen ports, by date."""
    rows = _ports(_on_spine(mart, dim_date), dim_port, ports)
    return rows.select("date", "port_name", "weather_anomaly_7d", "strain_index").orderBy("date", "port_name")


def _reporter_rows(mart_trade: DataFrame, dim_country: DataFrame, dim_commodity: DataFrame, reporter: str) -> DataFrame:
    chosen = dim_country.where(F.col("iso3") == reporter).select(F.col("country_key").alias("reporter_country_key"))
    rows = mart_trade.join(chosen, "reporter_country_key", "left_semi")
    return rows.join(dim_commodity.select("commodity_key", "commodity_name", "hs_code"), "commodity_key", "left")


def trade_value_trend(mart_trade: DataFrame, dim_country: DataFrame, dim_commodity: DataFrame,
                      reporter: str = "USA", include_hs_code: bool = False) -> DataFrame:
    """One reporter's trade value per month and commodity."""
    rows = _reporter_rows(mart_trade, dim_country, dim_commodity, reporter)
    cols = ["month_key", "commodity_name"] + (["hs_code"] if include_hs_code else []) + ["trade_value_usd"]
    return rows.select(*cols).orderBy("month_key")


def trade_volatility(mart_trade: DataFrame, dim_country: DataFrame, dim_commodity: DataFrame,
                     reporter: str = "USA", include_hs_code: bool = False) -> DataFrame:
    """One reporter's month-over-month and year-over-year change per month and commodity."""
    rows = _reporter_rows(mart_trade, dim_country, dim_commodity, reporter)
    cols = (["month_key", "commodity_name"] + (["hs_code"] if include_hs_code else [])
            + ["trade_value_mom_pct", "trade_value_yoy_pct"])
    return rows.select(*cols).orderBy("month_key")


def impact_leaderboard(mart_event: DataFrame, dim_date: DataFrame, dim_event_type: DataFrame,
                       window_days: int = 14, limit: int = 20) -> DataFrame:
    """The event windows with the largest rise in port strain."""
    rows = (_on_spine(mart_event.where(F.col("window_days") == window_days), dim_date, "event_date_key")
            .join(dim_event_type.select("event_type_key", "event_label"), "event_type_key"))
    return (rows.select(F.col("date").alias("event_date"), "event_label", "strain_delta", "trade_delta_pct")
            .orderBy(F.col("strain_delta").desc_nulls_last(), F.col("event_date").asc(),
                     F.col("event_label").asc_nulls_last())
            .limit(limit))


def strain_heatmap(mart: DataFrame, dim_port: DataFrame) -> DataFrame:
    """Mean strain index per month and port, in long form."""
    rows = mart.join(dim_port.select("port_key", "port_name"), "port_key")
    return (rows.groupBy((F.col("date_key") / 100).cast("int").alias("month_key"), "port_name")
            .agg(F.avg("strain_index").alias("avg_strain"))
            .orderBy("month_key", F.col("port_name").asc_nulls_last()))


def port_strain_rollup(mart: DataFrame, dim_port: DataFrame) -> DataFrame:
    """Port days, mean strain index and share of critical days per ISO week and port name.

    Weeks belong to the ISO 8601 week-numbering year, so they run across year ends.
    """
    day = key_to_date(F.col("date_key"))
    rows = mart.join(dim_port.select("port_key", "port_name"), "port_key").select(
        F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("iso_year"), F.weekofyear(day).alias("iso_week"), "port_name",
        "strain_index", "strain_bucket")
    return rows.groupBy("iso_year", "iso_week", "port_name").agg(
        F.count(F.lit(1)).alias("port_days"), F.avg("strain_index").alias("avg_strain_index"),
        F.avg(F.coalesce(F.col("strain_bucket") == "critical", F.lit(False)).cast("int")).alias("critical_share"))


def load_health_report(mart_health: DataFrame) -> DataFrame:
    """Load runs, newest first, then by source."""
    return (mart_health.select("run_date", "source_name", "status", "latency_hours", "rows_loaded", "error_count")
            .orderBy(F.col("run_date").desc_nulls_last(), F.col("source_name").asc_nulls_last()))
