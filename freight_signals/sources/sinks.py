"""Sinks of the raw lake: write-once day or month partitions and the load manifest.

Partitions are folders ``<table>/dt=YYYY-MM-DD/`` (``month=YYYY-MM`` for
trade) holding Snappy Parquet files that keep every lake column.  Writing is
write-once per partition by default: partitions already present are left
alone, found by an anti join against the partition folders listed in the
lake.  With ``overwrite`` only the partitions the batch holds are replaced
(dynamic partition overwrite).  The rows to write are checkpointed into the
shared checkpoint folder first, so the rows returned are exactly the rows
written even if the lake changes afterwards or an executor is lost.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freight_signals.schemas import LOAD_MANIFESTS
from freight_signals.session import checkpoint_root
from freight_signals.sources.lake import partition_values


@dataclass
class WriteResult:
    """Rows actually written, their count and the latest partition value written."""

    rows: DataFrame
    count: int
    latest_partition: str | None


def write_partitions(batch: DataFrame, path: str, partition_value: Column, column: str = "dt",
                     overwrite: bool = False) -> WriteResult:
    """Write ``batch`` partitioned by ``partition_value`` and return what was written.

    Write-once: a partition already in the lake keeps its rows and the
    batch's rows for it are skipped.  ``overwrite``: each partition in the
    batch holds exactly the batch's rows afterwards; others are untouched.
    The partition value is not among the returned columns.
    Rows are never merged or deduplicated.  An empty batch creates nothing.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    staged = batch.withColumn(column, partition_value)
    if not overwrite:
        values = partition_values(spark, path, column)
        present = spark.createDataFrame([(v,) for v in values], f"{column} string")
        staged = staged.join(present, column, "left_anti")
    kept = [name for name in batch.columns if name != column]
    staged = staged.select(*kept, column).checkpoint(eager=True)
    summary = staged.agg(F.count(F.lit(1)).alias("n"), F.max(column).alias("latest")).first()
    if summary["n"]:
        # Rebalancing on the partition value clusters each day's rows into few
        # files; adaptive execution splits a day holding a large share of the
        # batch over several tasks and merges small days.
        writer = staged.hint("rebalance", column).write.partitionBy(column)
        if overwrite:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
        else:
            writer.mode("append").parquet(path)
    return WriteResult(staged.select(*kept), int(summary["n"]), summary["latest"])


def manifest_row(spark: SparkSession, source_name: str, status: str, last_partition: str | None, rows_loaded: int,
                 error_count: int = 0, started_at: dt.datetime | None = None,
                 now: dt.datetime | None = None) -> DataFrame:
    """One manifest record: run_date is the day of ``now``; latency in hours to 4 decimals, 0 without a start."""
    now = now or dt.datetime.now()
    latency = round((now - started_at).total_seconds() / 3600.0, 4) if started_at else 0.0
    return spark.createDataFrame(
        [(now.date(), source_name, status, last_partition, int(rows_loaded), int(error_count), float(latency))],
        LOAD_MANIFESTS)


def write_manifest(spark: SparkSession, path: str, source_name: str, status: str, last_partition: str | None,
                   rows_loaded: int, error_count: int = 0, started_at: dt.datetime | None = None,
                   now: dt.datetime | None = None) -> DataFrame:
    """Record one load in the manifest store, replacing that day's entry for the source.

    The store is partitioned by (run_date, source_name), so a dynamic
    partition overwrite replaces exactly one entry.
    """
    row = manifest_row(spark, source_name, status, last_partition, rows_loaded, error_count, started_at, now)
    (row.write.partitionBy("run_date", "source_name").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))
    return row


def load_status(failed: int, total: int) -> str:
    """'ok' when nothing failed, 'fail' when everything did, else 'warn'."""
    if failed <= 0:
        return "ok"
    return "fail" if failed >= total else "warn"
