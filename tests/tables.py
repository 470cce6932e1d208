"""Small lake tables built in tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from freight_signals import schemas
from freight_signals.config import StrainConfig
from freight_signals.plans.warehouse import Warehouse

D = dt.date


def port_row(day, name, teu=None, calls=None, wait=None, dwell=None, rail=None, truck=None, count=1, lo=None, hi=None):
    return (day, name, teu, calls, wait, dwell, rail, truck, count, lo, hi)


def frame(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.ALL_TABLES[name])


def warehouse(spark: SparkSession, port_ops=(), trade_records=(), event_daily=(), weather_daily=(), load_manifests=(),
              **cfg) -> Warehouse:
    return Warehouse(spark, frame(spark, "port_ops", list(port_ops)), frame(spark, "trade_records", list(trade_records)),
                     frame(spark, "event_daily", list(event_daily)), frame(spark, "weather_daily", list(weather_daily)),
                     frame(spark, "load_manifests", list(load_manifests)), StrainConfig(**cfg))
