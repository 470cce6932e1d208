"""Incremental refresh of the published strain mart.

The published mart keeps its rows in day folders, and a version of it is a small
index that says which build of each day counts.  A refresh finds the lake days
whose files differ from those the last version was built from, works out which
port days they reach through the trailing windows, rebuilds only these, and then
writes a new index.  Readers follow the newest complete index, so they see either
the old mart or the new one as a whole.

A version also keeps what later refreshes compare with: the files of every lake
day, the port keys (a port keeps its key for good) and the number of names of each
weather station, since a renamed station counts on all its days.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freight_signals.config import StrainConfig
from freight_signals.functions.ranking import number_members
from freight_signals.operators import facts, staging
from freight_signals.plans import jobs
from freight_signals.plans.warehouse import Warehouse
from freight_signals.schemas import ALL_TABLES
from freight_signals.session import checkpoint_root
from freight_signals.sources import landed
from freight_signals.sources.lake import committed, path_exists, read_table

TOLERANCE = 1e-9
CHANGES = "date_key int, port_name string, change string, old_strain_index double, strain_index double, strain_bucket string"
_EMPTY = {"ports": "port_key long, port_name string", "stations": "station_id string, names long", "files": "lake_table string, day date, files string",
          "index": "date_key int, build int"}


def _key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def _reached(day: dt.date, length: int, mode: str) -> set[int]:
    """Day keys whose trailing window of ``length`` days holds ``day``."""
    return {_key(day) + n if mode == "key" else _key(day + dt.timedelta(days=n)) for n in range(length + 1)}


def _day_files(spark: SparkSession, lake_root: str, table: str) -> dict[dt.date, str]:
    """Digest of the file names of each day of a day-partitioned lake table; written files are never changed."""
    path, names = f"{lake_root.rstrip('/')}/{table}", defaultdict(list)
    if path_exists(spark, path):
        for file in spark.read.schema(ALL_TABLES[table]).parquet(path).inputFiles():
            day, name = file.split("/dt=")[1].split("/")
            names[dt.date.fromisoformat(day)].append(name)
    return {day: hashlib.sha256("/".join(sorted(found)).encode()).hexdigest() for day, found in names.items()}


def _rows_of_days(spark: SparkSession, lake_root: str, table: str, days: Collection[dt.date], held: Collection[dt.date]) -> DataFrame:
    """The rows of some of the days that a lake table holds; no other day's folder is opened."""
    if len(days) == len(held):
        return read_table(spark, lake_root, table)
    schema = ALL_TABLES[table]
    paths = [f"{lake_root.rstrip('/')}/{table}/dt={day.isoformat()}" for day in sorted(days)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class PublishedStrain:
    """The versions of one published strain mart."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        # The index is written last, so a version with an index is complete.
        self.version = max(committed(spark, f"{self.root}/index", "version"), default=0)

    def part(self, name: str) -> DataFrame:
        if not self.version:
            return self.spark.createDataFrame([], _EMPTY[name])
        return self.spark.read.schema(_EMPTY[name]).parquet(f"{self.root}/{name}/version={self.version}")

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a part of the next version and read it back."""
        path = f"{self.root}/{name}/version={self.version + 1}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def mart(self) -> DataFrame:
        """The mart's rows, with the columns of mart_port_strain_daily; its port keys are those of ``part("ports")``."""
        if not self.version:
            raise ValueError(f"no strain mart has been published at {self.root}")
        index = F.broadcast(self.part("index"))  # one row per day
        return self.spark.read.parquet(f"{self.root}/days").join(index, ["date_key", "build"]).select("date_key", *_MART)


_MART = ("port_key", "teu_total", "terminal_dwell_days", "avg_vessel_wait_hours", "truck_turn_time_min", "disruption_score_14d",
         "weather_anomaly_7d", "strain_index", "strain_bucket")


def _renamed_station_days(weather: DataFrame, before: DataFrame, now: DataFrame) -> set[dt.date]:
    """Days of the stations that have got another number of names."""
    renamed = now.join(before.withColumnRenamed("names", "earlier"), "station_id").where("names <> earlier").select("station_id")
    return {row["date"] for row in weather.join(renamed, "station_id", "left_semi").select("date").distinct().collect()}


def refresh_strain_mart(spark: SparkSession, lake_root: str, mart_root: str, cfg: StrainConfig = StrainConfig()) -> DataFrame:
    """Bring the strain mart at ``mart_root`` up to date with the lake and return the port days that changed.

    One row per port day that is new or has another strain index, with the
    value before and after.  Without changes in the lake nothing is written.
    The lake's tables must be partitioned by day.
    """
    checkpoint_root(spark)
    mart = PublishedStrain(spark, mart_root)
    files = {table: _day_files(spark, lake_root, table) for table in ("port_ops", "event_daily", "weather_daily")}
    known: dict[str, dict] = {table: {} for table in files}
    for row in mart.part("files").collect():
        known[row["lake_table"]][row["day"]] = row["files"]
    changed = {table: {day for day in days.keys() | known[table].keys() if days.get(day) != known[table].get(day)} for table, days in files.items()}
    if mart.version and not any(changed.values()):
        return spark.createDataFrame([], CHANGES)

    weather = read_table(spark, lake_root, "weather_daily")
    stations = mart.write("stations", facts.station_names(staging.stg_weather_daily(weather)))
    changed["weather_daily"] |= _renamed_station_days(weather, mart.part("stations"), stations)
    windows = {"event_daily": cfg.disruption_days, "weather_daily": cfg.weather_days}
    stale = {_key(day) for day in changed["port_ops"]}.union(*(
        _reached(day, length, cfg.window_mode) for table, length in windows.items() for day in changed[table]))
    days = {day for day in files["port_ops"] if _key(day) in stale}
    keys = {_key(day) for day in days}
    inputs = {table: [day for day in files[table] if _reached(day, length, cfg.window_mode) & keys] for table, length in windows.items()}

    none = {name: spark.createDataFrame([], ALL_TABLES[name]) for name in ("trade_records", "load_manifests")}
    wh = Warehouse(spark, _rows_of_days(spark, lake_root, "port_ops", days, files["port_ops"]), **none, cfg=cfg,
                   **{table: _rows_of_days(spark, lake_root, table, found, files[table]) for table, found in inputs.items()}).with_stored_groups(["port_day_groups"])
    ports = mart.part("ports")
    names = wh.port_day_groups.where("port_name IS NOT NULL").select("port_name").distinct()
    taken = ports.agg(F.coalesce(F.max("port_key"), F.lit(0))).first()[0]
    added = number_members(names.join(ports, "port_name", "left_anti"), [F.col("port_name")], "rank")
    ports = mart.write("ports", ports.unionByName(added.select((F.col("rank") + taken).alias("port_key"), "port_name")))

    build = mart.version + 1
    path = f"{mart.root}/days/build={build}"
    rows = wh.with_models(dim_port=ports, station_names=stations).mart_port_strain_daily
    rows.hint("rebalance", "date_key").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date_key").parquet(path)
    new = spark.read.schema(rows.schema).parquet(path)
    old = mart.mart().where(F.col("date_key").isin(*keys)) if mart.version else new.limit(0)
    result = mart.write("changes", _changes(old, new, ports))
    mart.write("files", spark.createDataFrame([(table, *item) for table, found in files.items() for item in found.items()], _EMPTY["files"]))
    gone = {_key(day) for day in changed["port_ops"]} | keys
    fresh = spark.createDataFrame([(key, build) for key in sorted(keys)], _EMPTY["index"])
    mart.write("index", mart.part("index").where(~F.col("date_key").isin(*gone)).unionByName(fresh).coalesce(1))
    return result


def _changes(old: DataFrame, new: DataFrame, ports: DataFrame) -> DataFrame:
    """Port days of ``new`` that ``old`` lacks or that have another strain index there."""
    before, after = F.col("old_strain_index"), F.col("strain_index")
    same = before.eqNullSafe(after) | (F.abs(before - after) <= TOLERANCE * F.greatest(F.abs(before), F.abs(after)))
    earlier = old.select("date_key", "port_key", F.col("strain_index").alias("old_strain_index"), F.lit(True).alias("known"))
    return new.join(earlier, ["date_key", "port_key"], "left").where(F.col("known").isNull() | ~F.coalesce(same, F.lit(False))).join(
        ports, "port_key").select("date_key", "port_name", F.when(F.col("known"), "changed").otherwise("added").alias("change"),
                                  "old_strain_index", "strain_index", "strain_bucket")


def refresh_changed_days(spark: SparkSession, landed_responses: DataFrame, export_lines: DataFrame, lake_root: str, mart_root: str,
                         cfg: StrainConfig = StrainConfig(), now: dt.datetime | None = None) -> DataFrame:
    """Load every landed day that the port, weather and event lakes lack, then refresh the strain mart.

    Returns the port days that changed.  If the mart was never published, all are new.
    """
    for source, ingest in (("port_ops", jobs.ingest_port_ops), ("noaa", jobs.ingest_weather)):
        first, last = landed.landed_day_range(landed_responses, source)
        if first is not None:
            ingest(spark, landed_responses, lake_root, first, last, now=now)
    first, last = export_lines.agg(F.min("file_date"), F.max("file_date")).first()
    if first is not None:
        jobs.ingest_events(spark, export_lines, lake_root, first, last, now=now)
    return refresh_strain_mart(spark, lake_root, mart_root, cfg)
