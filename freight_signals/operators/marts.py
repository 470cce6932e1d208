"""Marts: the daily port strain score, trade growth with context, the event study and load health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freight_signals.config import StrainConfig
from freight_signals.functions.keys import month_ordinal
from freight_signals.functions.scoring import strain_bucket, strain_index
from freight_signals.operators.windows import RangeWindow, shift_key, window_sums


def _disruption_window(disruption_by_day: DataFrame, cfg: StrainConfig) -> RangeWindow:
    return RangeWindow(disruption_by_day, -cfg.disruption_days, 0, {"disruption_score_14d": "score"})


def _weather_window(weather_by_day: DataFrame, cfg: StrainConfig) -> RangeWindow:
    return RangeWindow(weather_by_day, -cfg.weather_days, 0, {"_wsum": "score_sum", "_wn": "score_n"})


def _weather_mean() -> F.Column:
    return F.try_divide(F.col("_wsum"), F.col("_wn")).alias("weather_anomaly_7d")


def trailing_disruption(fct_port: DataFrame, disruption_by_day: DataFrame,
                        cfg: StrainConfig = StrainConfig()) -> DataFrame:
    """Per port day: total disruption score over days ``[k - 14, k]`` (NULL when none).

    ``disruption_by_day``: date_key and that day's total score (see facts.daily_disruption).
    """
    targets = fct_port.select("date_key").distinct()
    return window_sums(targets, [_disruption_window(disruption_by_day, cfg)], cfg.window_mode)


def trailing_weather(fct_port: DataFrame, weather_by_day: DataFrame, cfg: StrainConfig = StrainConfig()) -> DataFrame:
    """Per port day: mean anomaly score of all station rows dated ``[k - 7, k]`` (NULL when none).

    ``weather_by_day``: date_key, score_sum and score_n of the weather fact rows (see facts.daily_weather).
    """
    targets = fct_port.select("date_key").distinct()
    sums = window_sums(targets, [_weather_window(weather_by_day, cfg)], cfg.window_mode)
    return sums.select("date_key", _weather_mean())


def day_signals(fct_port: DataFrame, disruption_by_day: DataFrame, weather_by_day: DataFrame,
                cfg: StrainConfig = StrainConfig()) -> DataFrame:
    """Both shared signals for every port day, one row per day, from one exchange."""
    targets = fct_port.select("date_key").distinct()
    sums = window_sums(targets, [_disruption_window(disruption_by_day, cfg), _weather_window(weather_by_day, cfg)],
                       cfg.window_mode)
    return sums.select("date_key", "disruption_score_14d", _weather_mean())


def mart_port_strain_daily(fct_port: DataFrame, disruption_by_day: DataFrame, weather_by_day: DataFrame,
                           cfg: StrainConfig = StrainConfig()) -> DataFrame:
    """Port facts beside the day's shared signals, with strain index and bucket.

    The signals have one row per day, so the join to the port facts is a
    day-grain lookup that adaptive execution turns into a broadcast once the
    measured size allows it.
    """
    signals = day_signals(fct_port, disruption_by_day, weather_by_day, cfg)
    joined = fct_port.join(signals, "date_key", "left")
    index = strain_index(F.col("teu_total"), F.col("terminal_dwell_days"), F.col("avg_vessel_wait_hours"),
                         F.col("truck_turn_time_min"), F.col("disruption_score_14d"), F.col("weather_anomaly_7d"),
                         cfg.weights)
    return joined.select(
        "date_key", "port_key", "teu_total", "terminal_dwell_days", "avg_vessel_wait_hours", "truck_turn_time_min",
        "disruption_score_14d", "weather_anomaly_7d", index.alias("strain_index"),
    ).withColumn("strain_bucket", strain_bucket(F.col("strain_index"), cfg.bucket_bounds))


def _month_ordinal(month: F.Column) -> F.Column:
    """Months since year 0 of a valid YYYYMM key, so calendar months are consecutive; NULL for an invalid key."""
    valid = (month % 100 >= 1) & (month % 100 <= 12)
    return F.when(valid, month_ordinal(month))


def trade_growth(fct_trade: DataFrame, cfg: StrainConfig = StrainConfig()) -> DataFrame:
    """Trade value per (month, reporter, commodity) with percent change 1 and 12 back.

    lag_mode "rows" compares with the series row 1 and 12 rows back, so a
    missing month shifts the comparison; "calendar" compares with the month
    exactly 1 and 12 months earlier.  NULL unless the earlier value is > 0.
    """
    series = ["reporter_country_key", "commodity_key"]
    v = fct_trade.groupBy("month_key", *series).agg(F.sum("trade_value_usd").alias("trade_value_usd"))
    if cfg.lag_mode == "rows":
        w = Window.partitionBy(*series).orderBy("month_key")
        prev1 = F.lag("trade_value_usd", 1).over(w)
        prev12 = F.lag("trade_value_usd", 12).over(w)
    else:
        # A one-month range frame holds the series' value of exactly that
        # earlier month, if the series has it; invalid month keys compare
        # with nothing.
        ordinal = _month_ordinal(F.col("month_key"))
        w = Window.partitionBy(*series).orderBy(ordinal)
        prev1 = F.when(ordinal.isNotNull(), F.max("trade_value_usd").over(w.rangeBetween(-1, -1)))
        prev12 = F.when(ordinal.isNotNull(), F.max("trade_value_usd").over(w.rangeBetween(-12, -12)))
    with_prev = v.select("*", prev1.alias("_p1"), prev12.alias("_p12"))

    def pct(p: str) -> F.Column:
        return F.when(F.col(p) > 0, (F.col("trade_value_usd") - F.col(p)) / F.col(p) * 100.0)

    return with_prev.select("month_key", *series, "trade_value_usd",
                            pct("_p1").alias("trade_value_mom_pct"), pct("_p12").alias("trade_value_yoy_pct"))


def monthly_context(mart_strain: DataFrame, disruption_by_day: DataFrame) -> DataFrame:
    """Per month: mean strain over all port days and total disruption score."""
    strain = mart_strain.groupBy((F.col("date_key") / 100).cast("int").alias("month_key")).agg(
        F.avg("strain_index").alias("avg_strain_index_month"))
    disruption = disruption_by_day.groupBy((F.col("date_key") / 100).cast("int").alias("month_key")).agg(
        F.sum("score").alias("disruption_score_month"))
    return strain.join(disruption, "month_key", "full").select(
        "month_key", "avg_strain_index_month", "disruption_score_month")


def mart_trade_impact_monthly(growth: DataFrame, context: DataFrame) -> DataFrame:
    """Every growth row beside its month's strain and disruption context."""
    return growth.join(context, "month_key", "left").select(
        "month_key", "reporter_country_key", "commodity_key", "trade_value_usd", "trade_value_mom_pct",
        "trade_value_yoy_pct", "avg_strain_index_month", "disruption_score_month")


def mart_event_impact_windows(fct_disruption: DataFrame, mart_strain: DataFrame,
                              cfg: StrainConfig = StrainConfig()) -> DataFrame:
    """Event study: mean daily strain in ``[k-14, k-1]`` against ``[k, k+14]`` per event row.

    Days are weighted equally: the port days are first reduced to one mean
    per day.  Every event on a day shares that day's windows.
    """
    n = cfg.impact_days
    daily = mart_strain.groupBy("date_key").agg(F.avg("strain_index").alias("s")).withColumn(
        "one", F.lit(1.0))
    event_days = fct_disruption.select("date_key").distinct()
    windows = window_sums(event_days, [RangeWindow(daily, -n, -1, {"_bs": "s", "_bn": "one"}),
                                       RangeWindow(daily, 0, n, {"_ws": "s", "_wn": "one"})], cfg.window_mode)
    windows = windows.select(
        "date_key",
        F.try_divide(F.col("_bs"), F.col("_bn")).alias("baseline_strain"),
        F.try_divide(F.col("_ws"), F.col("_wn")).alias("window_strain"))
    events = fct_disruption.select("date_key", "country_key", "event_type_key").join(windows, "date_key", "left")
    return events.select(
        F.col("date_key").alias("event_date_key"), "country_key", "event_type_key",
        F.lit(n).cast("int").alias("window_days"),
        shift_key(F.col("date_key"), F.lit(n), cfg.window_mode).alias("window_end_date_key"),
        "baseline_strain", "window_strain",
        (F.col("window_strain") - F.col("baseline_strain")).alias("strain_delta"),
        F.lit(None).cast("double").alias("baseline_trade_value"),
        F.lit(None).cast("double").alias("window_trade_value"),
        F.lit(None).cast("double").alias("trade_delta_pct"))


def mart_load_health(manifests: DataFrame, cfg: StrainConfig = StrainConfig()) -> DataFrame:
    """Every manifest row; run_date is the build date unless keep_run_date is set."""
    run_date = F.col("run_date") if cfg.keep_run_date else F.lit(cfg.build_date()).cast("date")
    return manifests.select(run_date.alias("run_date"), "source_name", "status", "last_partition_loaded",
                            "rows_loaded", "error_count", "latency_hours")

