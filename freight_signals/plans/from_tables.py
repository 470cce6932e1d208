"""Runnable jobs over a folder of tables.

Each function takes a session and the folder that holds the raw lake tables
and landed inputs (``<folder>/<table>.parquet`` or ``<folder>/<table>/``),
builds what it names with the default parameters, and returns a DataFrame.
Models that the warehouse publishes as tables are written to one folder per
lake under the session's checkpoint folder, replacing the previous build there,
and read back.  Reports limit the raw tables to the days, ports or reporter that
they show, so the limits reach the scans.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freight_signals.config import StrainConfig
from freight_signals.operators import marts, normalize, quality
from freight_signals.plans import port_diversion, port_names, port_series, reconcile, reports, studies
from freight_signals.plans.warehouse import Warehouse
from freight_signals.session import checkpoint_root, work_folder
from freight_signals.sources import export, lake, landed

# Report and build date of the jobs below.
REPORT_DATE = dt.date(2025, 12, 1)


def _warehouse(spark: SparkSession, tables_dir: str, **overrides) -> Warehouse:
    cfg = StrainConfig(as_of=REPORT_DATE, **overrides)
    return Warehouse.from_lake(spark, tables_dir, cfg)


def _published(wh: Warehouse, name: str, tables_dir: str) -> DataFrame:
    """Write one model as a table, replacing the previous build over the same lake, and read it back."""
    lake_id = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    path = wh.publish(f"{checkpoint_root(wh.spark).rstrip('/')}/warehouse-{lake_id}", [name])[name]
    return wh.spark.read.parquet(path)


# staging


def stg_port_ops_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw port rows with an integer day key."""
    return _warehouse(spark, tables_dir).stg_port_ops_daily


def stg_trade_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trade rows with the period as month key."""
    return _warehouse(spark, tables_dir).stg_trade_monthly


def stg_event_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event rows with an integer day key."""
    return _warehouse(spark, tables_dir).stg_event_daily


def stg_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather rows with an integer day key."""
    return _warehouse(spark, tables_dir).stg_weather_daily


# dimensions and facts


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country code seen in events and trade, numbered in code order."""
    return _warehouse(spark, tables_dir).dim_country


def dim_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct port names numbered in name order, a NULL name last."""
    return _warehouse(spark, tables_dir).dim_port


def dim_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct HS codes with their level, numbered in code order."""
    return _warehouse(spark, tables_dir).dim_commodity


def dim_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event codes with label and severity weight."""
    return _warehouse(spark, tables_dir).dim_event_type


def dim_weather_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct station id and name pairs, numbered by id then name."""
    return _warehouse(spark, tables_dir).dim_weather_station


def fct_port_ops_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port measures averaged per day and port."""
    return _warehouse(spark, tables_dir).fct_port_ops_daily


def fct_trade_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade summed per month, reporter, partner, commodity and flow."""
    return _warehouse(spark, tables_dir).fct_trade_monthly


def fct_disruption_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts, mean tone and weighted disruption per day, country and event type."""
    return _warehouse(spark, tables_dir).fct_disruption_daily


def fct_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged weather row with its 0-5 anomaly score."""
    return _warehouse(spark, tables_dir).fct_weather_daily


# signals and marts


def trailing_disruption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disruption total over the 14-day window ending on each port day."""
    return _warehouse(spark, tables_dir).trailing_disruption


def trailing_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weather anomaly over the 7-day window ending on each port day."""
    return _warehouse(spark, tables_dir).trailing_weather


def strain_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strain index of each port day."""
    return _warehouse(spark, tables_dir).mart_port_strain_daily.select("date_key", "port_key", "strain_index")


def strain_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strain index and its bucket for each port day."""
    return _warehouse(spark, tables_dir).mart_port_strain_daily.select(
        "date_key", "port_key", "strain_index", "strain_bucket")


def mart_port_strain_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily port strain mart, published as a table and read back."""
    return _published(_warehouse(spark, tables_dir), "mart_port_strain_daily", tables_dir)


def mart_port_strain_daily_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily port strain mart with windows counted in calendar days."""
    return _warehouse(spark, tables_dir, window_mode="calendar").mart_port_strain_daily


def trade_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month and year-over-year change per reporter and commodity, by series rows."""
    return _warehouse(spark, tables_dir).trade_growth


def trade_growth_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade change against the calendar month one and twelve months earlier."""
    return _warehouse(spark, tables_dir, lag_mode="calendar").trade_growth


def monthly_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean strain and total disruption per month."""
    return _warehouse(spark, tables_dir).monthly_context


def mart_trade_impact_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade growth beside its month's strain and disruption, published and read back."""
    return _published(_warehouse(spark, tables_dir), "mart_trade_impact_monthly", tables_dir)


def mart_event_impact_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily strain before and after each event day."""
    return _warehouse(spark, tables_dir).with_stored_groups(("port_day_groups", "event_day_groups")).mart_event_impact_windows


def mart_event_impact_windows_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event study over calendar-day windows."""
    return _warehouse(spark, tables_dir, window_mode="calendar").mart_event_impact_windows


def mart_load_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load manifest row stamped with the build date, published and read back."""
    return _published(_warehouse(spark, tables_dir), "mart_load_health", tables_dir)


# reports


def strain_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily strain index of the chosen ports."""
    wh = _warehouse(spark, tables_dir).for_ports()
    return reports.strain_series(wh.mart_port_strain_daily, wh.dim_date, wh.dim_port, wh.cfg.ports)


def bucket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port days per strain bucket since 30 days before the report date."""
    wh = _warehouse(spark, tables_dir).since(30)
    return reports.bucket_distribution(wh.mart_port_strain_daily, wh.dim_date, wh.cfg.build_date())


def strain_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell, wait and truck-turn components of the chosen ports by date."""
    wh = _warehouse(spark, tables_dir).for_ports()
    return reports.strain_components(wh.mart_port_strain_daily, wh.dim_date, wh.dim_port, wh.cfg.ports)


def disruption_vs_strain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each port day's strain beside that day's 14-day disruption total."""
    wh = _warehouse(spark, tables_dir)
    return reports.disruption_vs_strain(wh.mart_port_strain_daily, wh.dim_date)


def top_disruption_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten event types with the most disruption since 90 days before the report date."""
    wh = _warehouse(spark, tables_dir).since(90)
    return reports.top_disruption_types(wh.fct_disruption_daily, wh.dim_event_type, wh.dim_date, wh.cfg.build_date())


def weather_vs_strain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day weather anomaly beside the strain of the chosen ports."""
    wh = _warehouse(spark, tables_dir).for_ports()
    return reports.weather_vs_strain(wh.mart_port_strain_daily, wh.dim_date, wh.dim_port, wh.cfg.ports)


def trade_value_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default reporter's trade value per month and commodity."""
    wh = _warehouse(spark, tables_dir).for_reporter()
    return reports.trade_value_trend(wh.trade_growth, wh.dim_country, wh.dim_commodity, wh.cfg.reporter)


def trade_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default reporter's monthly and yearly trade change per commodity."""
    wh = _warehouse(spark, tables_dir).for_reporter()
    return reports.trade_volatility(wh.trade_growth, wh.dim_country, wh.dim_commodity, wh.cfg.reporter)


def impact_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty event windows with the largest rise in strain."""
    wh = _warehouse(spark, tables_dir).with_stored_groups(("port_day_groups", "event_day_groups"))
    return reports.impact_leaderboard(wh.mart_event_impact_windows, wh.dim_date, wh.dim_event_type)


def strain_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean strain per month and port."""
    wh = _warehouse(spark, tables_dir)
    return reports.strain_heatmap(wh.mart_port_strain_daily, wh.dim_port)


def port_strain_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean strain and share of critical days per ISO week and port."""
    wh = _warehouse(spark, tables_dir)
    return reports.port_strain_rollup(wh.mart_port_strain_daily, wh.dim_port)


def publish_sql_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eighteen models published for SQL users, with their row counts."""
    return _warehouse(spark, tables_dir).publish_sql(work_folder(spark, "sql-models"))


def load_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load runs, newest first."""
    return reports.load_health_report(_warehouse(spark, tables_dir).mart_load_health)


# studies


def trade_mirror_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imports that countries report against the exports that their partners report."""
    return studies.trade_mirror_gaps(lake.read_table(spark, tables_dir, "trade_records"))


def import_disruption_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each country's imports depend on partners hit by disruption."""
    wh = _warehouse(spark, tables_dir)
    return studies.import_disruption_exposure(wh.raw["trade_records"], wh.event_day_groups)


def weather_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each station day's weather is for the station and the season."""
    return studies.weather_departures(lake.read_table(spark, tables_dir, "weather_daily"))


def disruption_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each port's congestion with disruption up to 14 days earlier."""
    wh = _warehouse(spark, tables_dir)
    return studies.disruption_lag_profile(wh.port_day_groups, wh.daily_disruption)


def strain_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which each port's own congestion moved to a lasting new level."""
    return port_series.strain_change_points(studies.port_pressure(_warehouse(spark, tables_dir).port_day_groups))


def forecast_port_teu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each port's daily throughput for the next four weeks, with a backtest on the last four."""
    wh = _warehouse(spark, tables_dir)
    last = wh.raw["port_ops"].agg(F.max("date")).first()[0]
    return port_series.forecast_port_teu(port_series.throughput(wh.port_day_groups), last)


def disruption_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's episodes of unusually strong disruption."""
    return studies.disruption_episodes(_warehouse(spark, tables_dir).with_stored_groups(["event_day_groups"]).event_day_groups)


def strain_input_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the newest successful load of each strain input on every port day."""
    return studies.strain_input_age(*(lake.read_table(spark, tables_dir, name) for name in ("port_ops", "load_manifests")))


def vessel_wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and extreme vessel waits per port and period, from stored daily summaries."""
    path = f"{work_folder(spark, 'wait-summaries')}/days"
    studies.daily_wait_summaries(lake.read_table(spark, tables_dir, "port_ops")).write.parquet(path)
    return studies.vessel_wait_percentiles(spark.read.parquet(path))


def trade_dependency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much world trade in each commodity depends on each country."""
    return studies.trade_dependency_rank(lake.read_table(spark, tables_dir, "trade_records"))


def commodity_tree_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trade of each country at every level of the commodity tree."""
    return studies.commodity_tree_trade(*(lake.read_table(spark, tables_dir, name) for name in ("trade_records", "hs_nomenclature")))


def resolve_port_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed port behind every spelling of a port name in the feed."""
    return port_names.resolve_port_names(*(lake.read_table(spark, tables_dir, name) for name in ("port_ops", "port_list")))


def port_diversion_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest less strained ports for every port day with critical strain."""
    wh = _warehouse(spark, tables_dir).with_stored_groups(["port_day_groups", "event_day_groups"])
    # Names serve as keys here, so ports need no numbering.
    named = wh.port_day_groups.where("port_name IS NOT NULL").withColumnRenamed("port_name", "port_key")
    strain = marts.mart_port_strain_daily(named, wh.daily_disruption, wh.daily_weather, wh.cfg)
    # Both the ports and their strain are looked up by name, so the names are resolved once and stored.
    return port_diversion.port_diversion_options(
        strain.select("date_key", F.col("port_key").alias("port_name"), "strain_index"), resolve_port_names(spark, tables_dir).checkpoint(),
        lake.read_table(spark, tables_dir, "port_list"))


# quality


def check_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL keys in the facts."""
    return quality.check_null_keys(_warehouse(spark, tables_dir))


def check_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose port or event-type key has no dimension member."""
    return quality.check_orphans(_warehouse(spark, tables_dir))


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative TEU, trade values and strain."""
    return quality.check_ranges(_warehouse(spark, tables_dir))


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest day or month key in each fact."""
    return quality.check_freshness(_warehouse(spark, tables_dir))


def check_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the date, country, port and commodity dimensions."""
    return quality.check_row_counts(_warehouse(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in every column declared not null."""
    return quality.check_not_null(_warehouse(spark, tables_dir).with_stored_groups())


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values in the dimension columns declared unique."""
    return quality.check_unique(_warehouse(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values outside each declared domain."""
    return quality.check_accepted_values(_warehouse(spark, tables_dir))


def check_row_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the written row-level rules."""
    return quality.check_row_rules(_warehouse(spark, tables_dir))


def check_grain_and_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated grains and broken references."""
    return quality.check_grain_and_refs(_warehouse(spark, tables_dir).with_stored_groups())


def check_date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the loaded period missing from the date dimension."""
    return quality.check_date_gaps(_warehouse(spark, tables_dir))


def check_freshness_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's freshness against its latency limit at the report date."""
    return quality.check_freshness_sla(_warehouse(spark, tables_dir),
                                       dt.datetime.combine(REPORT_DATE, dt.time()))


def run_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eighteen executable checks as one report."""
    return quality.run_quality_suite(_warehouse(spark, tables_dir).with_stored_groups())


# lake


def scan_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the raw port lake table."""
    return lake.scan_lake(spark, tables_dir, "port_ops")


def reconcile_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landed rows each source and partition still lacks in the lake."""
    return reconcile.reconcile_lake(*(lake.read_table(spark, tables_dir, name) for name in (
        "landed_responses", "export_lines", "port_ops", "weather_daily", "event_daily", "trade_records")))


# sources and normalization


def _input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return lake.read_table(spark, tables_dir, name)


def _reported(problems: DataFrame, view: str) -> None:
    """Count problems now and keep the counts as a view, so that a reader can judge what the result lacks."""
    checkpoint_root(problems.sparkSession)
    problems.checkpoint(eager=True).createOrReplaceTempView(view)


def read_port_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed port responses flattened into one row per record; failures per day in the view failed_port_responses."""
    responses = _input(spark, tables_dir, "landed_responses")
    _reported(landed.failed_counts_by_day(responses, "port_ops"), "failed_port_responses")
    return landed.read_port_payloads(responses)


def read_weather_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed weather responses unwrapped into one row per observation; failures per day in the view failed_weather_responses."""
    responses = _input(spark, tables_dir, "landed_responses")
    _reported(landed.failed_counts_by_day(responses, "noaa", must_be_object=True), "failed_weather_responses")
    return landed.read_weather_payloads(responses)


def read_trade_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records of every landed month for the default reporter; failures per month in the view failed_trade_responses."""
    responses = _input(spark, tables_dir, "landed_responses")
    first, last = landed.landed_month_range(responses)
    _reported(landed.failed_trade_responses(responses, first, last).groupBy("request_date").agg(
        F.count(F.lit(1)).alias("failed_responses")), "failed_trade_responses")
    return landed.trade_records_of(responses, first, last).select(
        "response_id", "reporter_m49", "flow_code", "position", "record")


def read_event_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code, country and tone of every line of the accepted export files; the others are in the view rejected_export_files."""
    lines = _input(spark, tables_dir, "export_lines")
    _reported(export.rejected_files(lines), "rejected_export_files")
    return export.read_event_export(lines)


def read_export_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the landed export archives; the others are in the view unreadable_export_archives."""
    archives = _input(spark, tables_dir, "export_archives")
    _reported(export.unreadable_archives(archives), "unreadable_export_archives")
    return export.unpack_archives(archives)


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port record fields coerced to the lake types."""
    return normalize.conform_to_schema(landed.port_records(_input(spark, tables_dir, "landed_responses")))


def normalize_port_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port records as typed lake rows stamped with the requested day."""
    return normalize.normalize_port_ops(landed.port_records(_input(spark, tables_dir, "landed_responses")))


def normalize_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records of every landed month as typed lake rows."""
    responses = _input(spark, tables_dir, "landed_responses")
    first, last = landed.landed_month_range(responses)
    return normalize.normalize_trade(landed.trade_records_of(responses, first, last))


def aggregate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines counted and their tone averaged per day, country and code."""
    return export.event_counts(export.line_groups(_input(spark, tables_dir, "export_lines")))


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregated event records typed as lake rows."""
    return normalize.normalize_events(aggregate_events(spark, tables_dir))


def pivot_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather observations pivoted to one row per day and station."""
    return normalize.pivot_weather(landed.weather_observations(_input(spark, tables_dir, "landed_responses")))


def flag_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weather row with its storm flag recomputed."""
    return normalize.flag_storms(lake.read_table(spark, tables_dir, "weather_daily"))


def partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day and month keys and partition values of each port row."""
    return lake.partition_keys(lake.read_table(spark, tables_dir, "port_ops"))
