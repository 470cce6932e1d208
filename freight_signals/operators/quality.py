"""Data-quality checks over the built warehouse.

Each check returns a small report DataFrame (one row per rule) and never
raises; the caller decides whether a non-zero count fails a run.  Counts
over one table are computed in a single aggregation pass per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freight_signals.functions.keys import key_to_date


def _one_pass(table: DataFrame, checks: Sequence[tuple[str, Column]], name_col: str = "check_name",
              value_col: str = "failures") -> DataFrame:
    """Evaluate several aggregate expressions over ``table`` in one pass, one output row each."""
    agg = table.agg(*[expr.alias(f"_c{i}") for i, (_, expr) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(name).alias(name_col), F.col(f"_c{i}").alias(value_col))
                     for i, (name, _) in enumerate(checks)])
    return agg.select(F.inline(rows))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL conditions pass."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def check_null_keys(wh) -> DataFrame:
    return _union([
        _one_pass(wh.fct_port_ops_daily, [
            ("fct_port_ops_daily: null date_key", _count_if(F.col("date_key").isNull())),
            ("fct_port_ops_daily: null port_key", _count_if(F.col("port_key").isNull()))]),
        _one_pass(wh.fct_trade_monthly, [("fct_trade_monthly: null month_key", _count_if(F.col("month_key").isNull()))]),
        _one_pass(wh.fct_disruption_daily, [
            ("fct_disruption_daily: null date_key", _count_if(F.col("date_key").isNull()))]),
        _one_pass(wh.fct_weather_daily, [("fct_weather_daily: null date_key", _count_if(F.col("date_key").isNull()))]),
    ])


def _orphans(fact: DataFrame, dim: DataFrame, key: str, name: str, spark: SparkSession) -> DataFrame:
    missing = fact.select(key).join(dim.select(key), key, "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures")


def check_orphans(wh) -> DataFrame:
    return _union([
        _orphans(wh.fct_port_ops_daily, wh.dim_port, "port_key", "fct_port_ops_daily: orphan port_key", wh.spark),
        _orphans(wh.fct_disruption_daily, wh.dim_event_type, "event_type_key",
                 "fct_disruption_daily: orphan event_type_key", wh.spark),
    ])


def check_ranges(wh) -> DataFrame:
    return _union([
        _one_pass(wh.fct_port_ops_daily, [("fct_port_ops_daily: negative teu_total", _count_if(F.col("teu_total") < 0))]),
        _one_pass(wh.fct_trade_monthly, [
            ("fct_trade_monthly: negative trade_value_usd", _count_if(F.col("trade_value_usd") < 0))]),
        _one_pass(wh.mart_port_strain_daily, [
            ("mart_port_strain_daily: strain_index out of range", _count_if(F.col("strain_index") < 0))]),
    ])


def check_freshness(wh) -> DataFrame:
    def latest(table: DataFrame, name: str, key: str) -> DataFrame:
        return _one_pass(table, [(f"freshness: {name}", F.max(key).cast("int"))], value_col="latest_partition")
    return _union([
        latest(wh.fct_port_ops_daily, "fct_port_ops_daily", "date_key"),
        latest(wh.fct_disruption_daily, "fct_disruption_daily", "date_key"),
        latest(wh.fct_weather_daily, "fct_weather_daily", "date_key"),
        latest(wh.fct_trade_monthly, "fct_trade_monthly", "month_key"),
    ])


def check_row_counts(wh) -> DataFrame:
    return _union([
        _one_pass(wh.model(name), [(f"row_count: {name}", F.count(F.lit(1)).cast("long"))], value_col="cnt")
        for name in ("dim_date", "dim_country", "dim_port", "dim_commodity")
    ])


# Columns each model declares as never NULL.
NOT_NULL_COLUMNS = (
    ("stg_port_ops_daily", ("date_key", "port_name")),
    ("stg_trade_monthly", ("month_key", "reporter_iso3")),
    ("stg_event_daily", ("date_key", "event_code")),
    ("stg_weather_daily", ("date_key", "station_id")),
    ("dim_date", ("date_key", "date")),
    ("dim_country", ("country_key", "iso3")),
    ("dim_port", ("port_key", "port_name")),
    ("dim_commodity", ("commodity_key", "hs_code")),
    ("dim_event_type", ("event_type_key", "event_code")),
    ("dim_weather_station", ("station_key", "station_id")),
    ("fct_port_ops_daily", ("date_key", "port_key")),
    ("fct_trade_monthly", ("month_key", "reporter_country_key")),
    ("fct_disruption_daily", ("date_key", "event_type_key")),
    ("fct_weather_daily", ("date_key", "station_key")),
    ("mart_port_strain_daily", ("date_key", "port_key")),
    ("mart_trade_impact_monthly", ("month_key", "reporter_country_key", "commodity_key")),
    ("mart_event_impact_windows", ("event_date_key", "event_type_key")),
    ("mart_load_health", ("run_date", "source_name")),
)

# Dimension columns each model declares unique.
UNIQUE_COLUMNS = (
    ("dim_date", ("date_key",)),
    ("dim_country", ("country_key", "iso3")),
    ("dim_port", ("port_key", "port_name")),
    ("dim_commodity", ("commodity_key",)),
    ("dim_event_type", ("event_type_key", "event_code")),
    ("dim_weather_station", ("station_key", "station_id")),
)

# Declared value domains.
ACCEPTED_VALUES = (
    ("fct_trade_monthly", "trade_flow", ("import", "export")),
    ("mart_port_strain_daily", "strain_bucket", ("low", "medium", "high", "critical")),
    ("mart_load_health", "status", ("ok", "warn", "fail")),
)


def _model_rows(model: str, checks: Sequence[tuple[str, Column]], table: DataFrame) -> DataFrame:
    return _one_pass(table, checks, name_col="column_name").select(
        F.lit(model).alias("model"), "column_name", "failures")


def check_not_null(wh) -> DataFrame:
    return _union([
        _model_rows(model, [(c, _count_if(F.col(c).isNull())) for c in cols], wh.model(model))
        for model, cols in NOT_NULL_COLUMNS
    ])


def check_unique(wh) -> DataFrame:
    parts = []
    for model, cols in UNIQUE_COLUMNS:
        table = wh.model(model)
        for c in cols:
            repeated = (table.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_n") > 1))
            parts.append(repeated.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
                F.lit(model).alias("model"), F.lit(c).alias("column_name"), "failures"))
    return _union(parts)


def check_accepted_values(wh) -> DataFrame:
    return _union([
        _model_rows(model, [(c, F.count_distinct(F.when(~F.col(c).isin(*values), F.col(c))).cast("long"))],
                    wh.model(model))
        for model, c, values in ACCEPTED_VALUES
    ])


def _is_month(key: Column) -> Column:
    """Is the YYYYMM key a month of the years 2000 to 2099?"""
    return key.between(200001, 209912) & (key % 100).between(1, 12)


def check_row_rules(wh) -> DataFrame:
    """Row-level expectations; NULL passes, NaN counts above every number."""
    return _union([
        _one_pass(wh.fct_port_ops_daily, [
            ("fct_port_ops_daily: vessel_calls >= 0", _count_if(F.col("vessel_calls") < 0)),
            ("fct_port_ops_daily: source_record_count >= 1", _count_if(F.col("source_record_count") < 1))]),
        _one_pass(wh.fct_trade_monthly, [
            ("fct_trade_monthly: month_key valid",
             _count_if(~_is_month(F.col("month_key"))))]),
        _one_pass(wh.fct_disruption_daily, [
            ("fct_disruption_daily: event_count >= 1", _count_if(F.col("event_count") < 1)),
            ("fct_disruption_daily: disruption_score >= 0", _count_if(F.col("disruption_score") < 0))]),
        _one_pass(wh.fct_weather_daily, [
            ("fct_weather_daily: temp_avg_c between -90 and 60", _count_if(~F.col("temp_avg_c").between(-90, 60))),
            ("fct_weather_daily: precipitation_mm >= 0", _count_if(F.col("precipitation_mm") < 0))]),
        _one_pass(wh.dim_date, [
            ("dim_date: is_weekend matches day_of_week in (6, 7)",
             _count_if(F.col("is_weekend") != F.col("day_of_week").isin(6, 7)))]),
        _one_pass(wh.dim_country, [("dim_country: iso3 has 3 characters", _count_if(F.length("iso3") != 3))]),
        _one_pass(wh.dim_commodity, [("dim_commodity: hs_level in (2, 4, 6)", _count_if(~F.col("hs_level").isin(2, 4, 6)))]),
    ])


def _repeated(table: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    groups = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return groups.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(F.lit(name).alias("check_name"), "failures")


def check_grain_and_refs(wh) -> DataFrame:
    return _union([
        _repeated(wh.fct_port_ops_daily, ["date_key", "port_key"], "fct_port_ops_daily: repeated (date_key, port_key)"),
        _repeated(wh.raw["load_manifests"], ["run_date", "source_name"], "manifests: repeated (run_date, source_name)"),
        _orphans(wh.fct_trade_monthly.select(F.col("reporter_country_key").alias("country_key")), wh.dim_country,
                 "country_key", "fct_trade_monthly: reporter not in dim_country", wh.spark),
        _orphans(wh.mart_port_strain_daily, wh.dim_port, "port_key", "mart_port_strain_daily: port not in dim_port",
                 wh.spark),
    ])


def check_date_gaps(wh) -> DataFrame:
    """Days of the loaded period (all day-grain facts together) missing from the date dimension."""
    keys = (wh.fct_port_ops_daily.select("date_key")
            .unionByName(wh.fct_disruption_daily.select("date_key"))
            .unionByName(wh.fct_weather_daily.select("date_key")))
    period = keys.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    days = period.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(key_to_date(F.col("lo")), key_to_date(F.col("hi")))).alias("missing_date"))
    return days.join(wh.dim_date.select(F.col("date").alias("missing_date")), "missing_date", "left_anti")


# Freshness limits in hours per source and the fact that carries it.
FRESHNESS_LIMITS = (
    ("port_ops", "fct_port_ops_daily", "date_key", 24.0),
    ("gdelt", "fct_disruption_daily", "date_key", 24.0),
    ("noaa", "fct_weather_daily", "date_key", 48.0),
    ("comtrade", "fct_trade_monthly", "month_key", 1080.0),
)


def check_freshness_sla(wh, as_of: dt.datetime) -> DataFrame:
    """Age of each source's latest loaded period, measured from the end of that period.

    Month keys that are no month, such as 202513, are passed over.
    """
    parts = []
    for source, fact, key, limit in FRESHNESS_LIMITS:
        loaded = wh.model(fact)
        if key == "month_key":
            loaded = loaded.where(_is_month(F.col(key)))
        latest = loaded.agg(F.max(key).cast("int").alias("latest_partition"))
        if key == "date_key":
            end = F.date_add(key_to_date(F.col("latest_partition")), 1)
        else:
            first_day = key_to_date(F.col("latest_partition") * 100 + 1)
            end = F.add_months(first_day, 1)
        end_ts = end.cast("timestamp_ntz")
        age = F.timestamp_diff("MICROSECOND", end_ts, F.lit(as_of).cast("timestamp_ntz")) / 3.6e9
        parts.append(latest.select(
            F.lit(source).alias("source_name"), "latest_partition", age.alias("age_hours"),
            F.lit(limit).alias("limit_hours"),
            F.coalesce(age < limit, F.lit(False)).alias("passed")))
    return _union(parts)


def run_quality_suite(wh) -> DataFrame:
    """The eighteen executable checks in one report of (check_name, value)."""
    def as_value(df: DataFrame, col: str) -> DataFrame:
        return df.select("check_name", F.col(col).cast("long").alias("value"))
    return _union([
        as_value(check_null_keys(wh), "failures"),
        as_value(check_orphans(wh), "failures"),
        as_value(check_ranges(wh), "failures"),
        as_value(check_freshness(wh), "latest_partition"),
        as_value(check_row_counts(wh), "cnt"),
    ])
