"""The warehouse: staging models, dimensions, facts and marts built from the raw lake.

``Warehouse`` builds every model lazily from the five raw lake DataFrames and
hands out the same DataFrame object each time a model is asked for, so a
model used twice in one plan (a dimension joined in two roles, say) is one
subtree that Spark computes once.  ``publish`` writes the models in
dependency order and swaps each for its written copy, which cuts the lineage
for the models that have several consumers.

Each raw feed is grouped once at its fact grain, and the dimensions take their
members from those groups; ``publish`` checkpoints the groups, so a full build
scans every raw table once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freight_signals.config import StrainConfig
from freight_signals.operators import dims, facts, marts, staging
from freight_signals.session import checkpoint_root
from freight_signals.sources.lake import committed, read_table

# Models in dependency order.
STAGING = ("stg_port_ops_daily", "stg_trade_monthly", "stg_event_daily", "stg_weather_daily")
DIMENSIONS = ("dim_date", "dim_country", "dim_port", "dim_commodity", "dim_event_type", "dim_weather_station")
FACTS = ("fct_port_ops_daily", "fct_trade_monthly", "fct_disruption_daily", "fct_weather_daily")
MARTS = ("mart_port_strain_daily", "mart_trade_impact_monthly", "mart_event_impact_windows", "mart_load_health")
TABLE_MODELS = DIMENSIONS + FACTS + MARTS
# Day or month key each published fact and mart is sorted by inside its files.
CLUSTER_KEYS = {
    "fct_port_ops_daily": "date_key", "fct_trade_monthly": "month_key", "fct_disruption_daily": "date_key",
    "fct_weather_daily": "date_key", "mart_port_strain_daily": "date_key", "mart_trade_impact_monthly": "month_key",
    "mart_event_impact_windows": "event_date_key",
}
MODELS = STAGING + TABLE_MODELS
# Folder that records the tables of each complete build.
_RECORDS = "builds"


def latest_build(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the last complete build under ``root`` by model name; none before the first build."""
    builds = committed(spark, f"{root.rstrip('/')}/{_RECORDS}", "build")
    if not builds:
        return {}
    tables = spark.read.parquet(f"{root.rstrip('/')}/{_RECORDS}/build={builds[-1]}").collect()
    return {row["model_name"]: spark.read.parquet(row["path"]) for row in tables}


class Warehouse:
    """All models of one build, from raw lake DataFrames and one configuration."""

    def __init__(self, spark: SparkSession, port_ops: DataFrame, trade_records: DataFrame, event_daily: DataFrame,
                 weather_daily: DataFrame, load_manifests: DataFrame, cfg: StrainConfig | None = None) -> None:
        self.spark = spark
        self.cfg = cfg or StrainConfig()
        self.raw = {"port_ops": port_ops, "trade_records": trade_records, "event_daily": event_daily,
                    "weather_daily": weather_daily, "load_manifests": load_manifests}
        self._models: dict[str, DataFrame] = {}

    @classmethod
    def from_lake(cls, spark: SparkSession, root: str, cfg: StrainConfig | None = None) -> Warehouse:
        """A warehouse over the raw lake tables found under ``root``."""
        return cls(spark, *(read_table(spark, root, name) for name in
                            ("port_ops", "trade_records", "event_daily", "weather_daily", "load_manifests")), cfg=cfg)

    def _limited(self, **limits: Column) -> Warehouse:
        """The same build over only the raw rows that fulfil each table's condition."""
        raw = {name: rows.where(limits[name]) if name in limits else rows for name, rows in self.raw.items()}
        return Warehouse(self.spark, **raw, cfg=self.cfg)

    def since(self, days: int) -> Warehouse:
        """A build for the days from ``days`` before the report date on, with the raw days that their trailing windows reach."""
        first = self.cfg.build_date() - dt.timedelta(days=days)
        before = dt.timedelta(days=max(self.cfg.disruption_days, self.cfg.weather_days))
        recent, reached = F.col("date") >= F.lit(first), F.col("date") >= F.lit(first - before)
        return self._limited(port_ops=recent, event_daily=reached, weather_daily=reached)

    def for_ports(self) -> Warehouse:
        """A build for the configured ports only; the signals they share come from all events and weather."""
        return self._limited(port_ops=F.col("port_name").isin(*self.cfg.ports))

    def for_reporter(self) -> Warehouse:
        """A build for the trade of the configured reporter only."""
        return self._limited(trade_records=F.col("reporter_iso3") == self.cfg.reporter, event_daily=F.lit(False))

    def with_models(self, **models: DataFrame) -> Warehouse:
        """Use the given tables in place of the models that this build would make of its raw rows."""
        self._models |= models
        return self

    def model(self, name: str) -> DataFrame:
        if name not in self._models:
            if name not in MODELS and name not in _DERIVED:
                raise KeyError(f"unknown model {name!r}")
            self._models[name] = getattr(self, "_build_" + name)()
        return self._models[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in MODELS or name in _DERIVED:
            return self.model(name)
        raise AttributeError(name)

    def with_stored_groups(self, names: Iterable[str] | None = None) -> Warehouse:
        """Group the named feeds (default all) now and store the groups, so that each raw table is scanned once.

        Dimensions, facts and everything built on them read the stored groups.
        """
        checkpoint_root(self.spark)
        for name in names or GROUPS:
            self._models[name] = self.model(name).checkpoint(eager=True)
        return self

    def publish(self, out_root: str, names: Iterable[str] = TABLE_MODELS) -> dict[str, str]:
        """Write models as Parquet tables under ``out_root``, replacing the previous build.

        Each written model is read back and used by the models after it.
        Returns model name -> path.
        """
        paths = {}
        wanted = set(names)
        if wanted & set(DIMENSIONS) and wanted & set(FACTS):
            self.with_stored_groups()
        for name in MODELS:
            if name not in wanted:
                continue
            path = f"{out_root.rstrip('/')}/{name}"
            table = self.model(name)
            if name in CLUSTER_KEYS:
                # Sorted files give each row group a narrow key range, so a
                # date-bounded read skips the rest by Parquet statistics.
                table = table.sortWithinPartitions(CLUSTER_KEYS[name])
            table.write.mode("overwrite").parquet(path)
            self._models[name] = self.spark.read.parquet(path)
            paths[name] = path
        return paths

    def publish_sql(self, out_root: str) -> DataFrame:
        """Publish all models under their names for SQL: staging models as views, the others as tables.

        The tables are written to a new folder under ``out_root``.  Only when
        all are complete is the build recorded, and then the names switch to its
        tables, so a build that fails leaves the previous one readable.  Readers
        that need all models from one build take them from ``latest_build``.
        Returns model_name, kind and row_count of every model.
        """
        root = out_root.rstrip("/")
        paths = self.publish(f"{root}/build-{uuid.uuid4().hex[:12]}")
        number = max(committed(self.spark, f"{root}/{_RECORDS}", "build"), default=0) + 1
        self.spark.createDataFrame(list(paths.items()), "model_name string, path string").coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{_RECORDS}/build={number}")
        for name in STAGING:
            self.model(name).createOrReplaceTempView(name)
        for name, path in paths.items():
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(name, path, source="parquet")
        counts = [self.spark.table(name).agg(F.lit(name).alias("model_name"), F.lit("view" if name in STAGING else "table").alias("kind"),
                                             F.count(F.lit(1)).alias("row_count")) for name in MODELS]
        return reduce(DataFrame.unionByName, counts)

    # staging
    def _build_stg_port_ops_daily(self) -> DataFrame:
        return staging.stg_port_ops_daily(self.raw["port_ops"])

    def _build_stg_trade_monthly(self) -> DataFrame:
        return staging.stg_trade_monthly(self.raw["trade_records"])

    def _build_stg_event_daily(self) -> DataFrame:
        return staging.stg_event_daily(self.raw["event_daily"])

    def _build_stg_weather_daily(self) -> DataFrame:
        return staging.stg_weather_daily(self.raw["weather_daily"])

    # the feeds grouped at their fact grain, shared by dimensions and facts
    def _build_port_day_groups(self) -> DataFrame:
        return facts.port_day_groups(self.model("stg_port_ops_daily"))

    def _build_trade_month_groups(self) -> DataFrame:
        return facts.trade_month_groups(self.model("stg_trade_monthly"))

    def _build_event_day_groups(self) -> DataFrame:
        return facts.event_day_groups(self.model("stg_event_daily"))

    # dimensions
    def _build_dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, self.cfg.spine_start, self.cfg.spine_end)

    def _build_dim_country(self) -> DataFrame:
        return dims.dim_country(self.model("event_day_groups"), self.model("trade_month_groups"))

    def _build_dim_port(self) -> DataFrame:
        return dims.dim_port(self.model("port_day_groups"))

    def _build_dim_commodity(self) -> DataFrame:
        return dims.dim_commodity(self.model("trade_month_groups"))

    def _build_dim_event_type(self) -> DataFrame:
        return dims.dim_event_type(self.model("event_day_groups"))

    def _build_dim_weather_station(self) -> DataFrame:
        return dims.dim_weather_station(self.model("stg_weather_daily"))

    # facts
    def _build_fct_port_ops_daily(self) -> DataFrame:
        return facts.fct_port_ops_daily(self.model("port_day_groups"), self.model("dim_port"))

    def _build_fct_trade_monthly(self) -> DataFrame:
        return facts.fct_trade_monthly(self.model("trade_month_groups"), self.model("dim_country"),
                                       self.model("dim_commodity"))

    def _build_fct_disruption_daily(self) -> DataFrame:
        return facts.fct_disruption_daily(self.model("event_day_groups"), self.model("dim_country"),
                                          self.model("dim_event_type"))

    def _build_fct_weather_daily(self) -> DataFrame:
        return facts.fct_weather_daily(self.model("stg_weather_daily"), self.model("dim_weather_station"))

    # signals and marts
    def _build_daily_disruption(self) -> DataFrame:
        return facts.daily_disruption(self.model("event_day_groups"))

    def _build_daily_weather(self) -> DataFrame:
        return facts.daily_weather(self.model("stg_weather_daily"), self.model("station_names"))

    def _build_station_names(self) -> DataFrame:
        return facts.station_names(self.model("stg_weather_daily"))

    def _build_trailing_disruption(self) -> DataFrame:
        return marts.trailing_disruption(self.model("fct_port_ops_daily"), self.model("daily_disruption"), self.cfg)

    def _build_trailing_weather(self) -> DataFrame:
        return marts.trailing_weather(self.model("fct_port_ops_daily"), self.model("daily_weather"), self.cfg)

    def _build_mart_port_strain_daily(self) -> DataFrame:
        return marts.mart_port_strain_daily(self.model("fct_port_ops_daily"), self.model("daily_disruption"),
                                            self.model("daily_weather"), self.cfg)

    def _build_trade_growth(self) -> DataFrame:
        return marts.trade_growth(self.model("fct_trade_monthly"), self.cfg)

    def _build_monthly_context(self) -> DataFrame:
        return marts.monthly_context(self.model("mart_port_strain_daily"), self.model("daily_disruption"))

    def _build_mart_trade_impact_monthly(self) -> DataFrame:
        return marts.mart_trade_impact_monthly(self.model("trade_growth"), self.model("monthly_context"))

    def _build_mart_event_impact_windows(self) -> DataFrame:
        return marts.mart_event_impact_windows(self.model("fct_disruption_daily"),
                                               self.model("mart_port_strain_daily"), self.cfg)

    def _build_mart_load_health(self) -> DataFrame:
        return marts.mart_load_health(self.raw["load_manifests"], self.cfg)


# Intermediate results that are not published as tables.
GROUPS = ("port_day_groups", "trade_month_groups", "event_day_groups")
_DERIVED = GROUPS + ("station_names", "daily_disruption", "daily_weather", "trailing_disruption", "trailing_weather", "trade_growth", "monthly_context")
