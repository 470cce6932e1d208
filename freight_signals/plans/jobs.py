"""Load jobs: landed inputs into the raw lake, backfills and warehouse refreshes.

A lake root holds one folder per raw table (``port_ops``, ``trade_records``,
``event_daily``, ``weather_daily``) and the manifest store
``load_manifests``.  Each ingest job reads only the landed inputs of its date
range (the range filter reaches the Parquet scan), normalizes them on the
executors, writes the partitions write-once (or overwriting the days it
holds), and records one manifest row with the rows actually written and the
number of failed inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freight_signals.config import StrainConfig
from freight_signals.functions.keys import day_partition, month_partition
from freight_signals.operators import normalize
from freight_signals.plans.warehouse import Warehouse
from freight_signals.schemas import EVENT_DAILY, PORT_OPS, WEATHER_DAILY
from freight_signals.session import checkpoint_root
from freight_signals.sources import export, landed
from freight_signals.sources.sinks import load_status, write_manifest, write_partitions

SOURCES = ("port_ops", "gdelt", "noaa", "comtrade")
LAKE_TABLE = {"port_ops": "port_ops", "gdelt": "event_daily", "noaa": "weather_daily", "comtrade": "trade_records"}


@dataclass
class IngestResult:
    """Rows written by one load and the manifest row recorded for it."""

    source: str
    rows: DataFrame
    rows_loaded: int
    failed: int
    total: int
    manifest: DataFrame


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _days(first: dt.date, last: dt.date | None) -> tuple[dt.date, dt.date]:
    return first, (last if last is not None else first)


def _record(spark: SparkSession, lake_root: str, source: str, written, failed: int, total: int,
            started_at: dt.datetime | None, now: dt.datetime | None) -> IngestResult:
    manifest = write_manifest(spark, _table(lake_root, "load_manifests"), source, load_status(failed, total),
                              written.latest_partition, written.count, failed, started_at, now)
    return IngestResult(source, written.rows, written.count, failed, total, manifest)


def _response_counts(responses: DataFrame, failed_flag) -> tuple[int, int]:
    row = responses.agg(F.count(F.lit(1)).alias("total"), F.count_if(failed_flag).alias("failed")).first()
    return int(row["failed"] or 0), int(row["total"] or 0)


def ingest_port_ops(spark: SparkSession, responses: DataFrame, lake_root: str, first: dt.date,
                    last: dt.date | None = None, overwrite: bool = False, now: dt.datetime | None = None,
                    started_at: dt.datetime | None = None, port_ids: Sequence[str] | None = None) -> IngestResult:
    """Landed port responses of request days ``first..last`` into ``port_ops`` day partitions.

    ``port_ids`` limits the load to the responses requested for those ports (default all).
    """
    first, last = _days(first, last)
    in_range = landed.select_requests(
        responses.where(F.col("request_date").between(F.lit(first), F.lit(last))), "port_id", port_ids)
    batch = normalize.normalize_port_ops(landed.port_records(in_range)).select(*PORT_OPS.fieldNames())
    written = write_partitions(batch, _table(lake_root, "port_ops"), day_partition(F.col("date")), "dt", overwrite)
    failed, total = _response_counts(landed.parsed(in_range, "port_ops"), ~F.col("ok"))
    return _record(spark, lake_root, "port_ops", written, failed, total, started_at, now)


def ingest_weather(spark: SparkSession, responses: DataFrame, lake_root: str, first: dt.date,
                   last: dt.date | None = None, overwrite: bool = False, now: dt.datetime | None = None,
                   started_at: dt.datetime | None = None, station_ids: Sequence[str] | None = None) -> IngestResult:
    """Landed weather responses of request days ``first..last`` pivoted into ``weather_daily`` day partitions.

    ``station_ids`` limits the load to the responses requested for those stations (default all).
    """
    first, last = _days(first, last)
    in_range = landed.select_requests(
        responses.where(F.col("request_date").between(F.lit(first), F.lit(last))), "station_id", station_ids)
    batch = normalize.pivot_weather(landed.weather_observations(in_range)).select(*WEATHER_DAILY.fieldNames())
    written = write_partitions(batch, _table(lake_root, "weather_daily"), day_partition(F.col("date")), "dt",
                               overwrite)
    bad = ~(F.col("ok") & F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
    failed, total = _response_counts(landed.parsed(in_range, "noaa"), bad)
    return _record(spark, lake_root, "noaa", written, failed, total, started_at, now)


def ingest_trade(spark: SparkSession, responses: DataFrame, lake_root: str, first_month: dt.date,
                 last_month: dt.date | None = None, reporters: Sequence[str] = ("USA",), overwrite: bool = False,
                 now: dt.datetime | None = None, started_at: dt.datetime | None = None) -> IngestResult:
    """Landed trade responses of the requested months into ``trade_records`` month partitions.

    Rows are partitioned by the requested month, not by each record's period.
    """
    first_month = first_month.replace(day=1)
    last_month = (last_month or first_month).replace(day=1)
    records = landed.trade_records_of(responses, first_month, last_month, reporters)
    batch = normalize.normalize_trade(records, keep=("request_date",)).withColumn(
        "month", month_partition(F.col("request_date"))).drop("request_date")
    written = write_partitions(batch, _table(lake_root, "trade_records"), F.col("month"), "month", overwrite)
    selected = landed.selected_trade_responses(responses, first_month, last_month, reporters)
    failed, total = _response_counts(selected, ~F.col("ok"))
    return _record(spark, lake_root, "comtrade", written, failed, total, started_at, now)


def ingest_events(spark: SparkSession, lines: DataFrame, lake_root: str, first: dt.date, last: dt.date | None = None,
                  overwrite: bool = False, now: dt.datetime | None = None,
                  started_at: dt.datetime | None = None) -> IngestResult:
    """Event-export files of days ``first..last`` aggregated into ``event_daily`` day partitions.

    A rejected file (wrong width) counts as a failed input.
    """
    first, last = _days(first, last)
    # One scan of the lines: partial totals per (file, country, code), kept
    # for both the rows to write and the per-file verdicts.
    checkpoint_root(spark)
    groups = export.line_groups(lines, first, last).checkpoint(eager=True)
    batch = normalize.normalize_events(export.event_counts(groups)).select(*EVENT_DAILY.fieldNames())
    written = write_partitions(batch, _table(lake_root, "event_daily"), day_partition(F.col("date")), "dt", overwrite)
    widths = export.group_file_widths(groups)
    failed, total = _response_counts(widths, F.col("widest_line") < export.MIN_FIELDS)
    return _record(spark, lake_root, "gdelt", written, failed, total, started_at, now)


def refresh_warehouse(spark: SparkSession, lake_root: str, warehouse_root: str,
                      cfg: StrainConfig | None = None) -> DataFrame:
    """Rebuild every staging model, dimension, fact and mart from the raw lake and publish them for SQL.

    The previous build stays readable until the new one is complete, and after
    a failure.  Returns model_name, kind and row_count of every model.
    """
    return Warehouse.from_lake(spark, lake_root, cfg).publish_sql(warehouse_root)


def ingest_source(spark: SparkSession, source: str, landed_responses: DataFrame, export_lines: DataFrame,
                  lake_root: str, first: dt.date, last: dt.date | None = None, overwrite: bool = False,
                  now: dt.datetime | None = None, reporters: Sequence[str] = ("USA",)) -> IngestResult:
    """One source's ingest over a day range (trade: every month the range touches)."""
    if source == "port_ops":
        return ingest_port_ops(spark, landed_responses, lake_root, first, last, overwrite, now)
    if source == "noaa":
        return ingest_weather(spark, landed_responses, lake_root, first, last, overwrite, now)
    if source == "gdelt":
        return ingest_events(spark, export_lines, lake_root, first, last, overwrite, now)
    if source == "comtrade":
        return ingest_trade(spark, landed_responses, lake_root, first.replace(day=1),
                            (last or first).replace(day=1), reporters, overwrite, now)
    raise ValueError(f"unknown source {source!r}; expected one of {SOURCES}")


def backfill(spark: SparkSession, landed_responses: DataFrame, export_lines: DataFrame, lake_root: str,
             warehouse_root: str, source: str = "gdelt", start: dt.date | None = None, end: dt.date | None = None,
             overwrite: bool = False, now: dt.datetime | None = None,
             cfg: StrainConfig | None = None) -> tuple[IngestResult | None, DataFrame]:
    """Load one source for every day from ``start`` to ``end`` inclusive, then rebuild the warehouse.

    The whole range is one ingest (equal to loading each day once) and one
    manifest row for the run day.  A reversed range loads nothing.
    """
    result = None
    if start is not None and end is not None and start <= end:
        result = ingest_source(spark, source, landed_responses, export_lines, lake_root, start, end, overwrite, now)
    return result, refresh_warehouse(spark, lake_root, warehouse_root, cfg)


def daily_refresh(spark: SparkSession, landed_responses: DataFrame, export_lines: DataFrame, lake_root: str,
                  warehouse_root: str, run_day: dt.date, now: dt.datetime | None = None,
                  cfg: StrainConfig | None = None) -> DataFrame:
    """For one run day: load ports, events and weather, then rebuild the warehouse."""
    ingest_port_ops(spark, landed_responses, lake_root, run_day, now=now)
    ingest_events(spark, export_lines, lake_root, run_day, now=now)
    ingest_weather(spark, landed_responses, lake_root, run_day, now=now)
    return refresh_warehouse(spark, lake_root, warehouse_root, cfg)


def monthly_refresh(spark: SparkSession, landed_responses: DataFrame, lake_root: str, warehouse_root: str,
                    run_month: dt.date, now: dt.datetime | None = None, cfg: StrainConfig | None = None) -> DataFrame:
    """For one run month: load trade, then rebuild the warehouse."""
    ingest_trade(spark, landed_responses, lake_root, run_month.replace(day=1), now=now)
    return refresh_warehouse(spark, lake_root, warehouse_root, cfg)
