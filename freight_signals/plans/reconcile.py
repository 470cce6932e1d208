"""What has landed against what the lake holds, per source and partition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.functions.keys import day_partition, month_partition
from freight_signals.operators import normalize
from freight_signals.sources import export, landed


def _compared(source: str, inputs: DataFrame, new: DataFrame, stored: DataFrame, ignored: tuple[str, ...] = ()) -> DataFrame:
    """Row counts of one source per ``partition``.

    ``inputs`` has partition and failed, one row per landed response or file.
    ``new`` and ``stored`` have partition and the same data columns.  Rows are
    compared as groups of equal rows, so repeats count and nothing is joined
    row by row.
    """
    columns = [name for name in new.columns if name not in ignored]
    rows = new.select(*columns, F.lit(1).alias("n_new"), F.lit(0).alias("n_old")).unionByName(
        stored.select(*columns, F.lit(0).alias("n_new"), F.lit(1).alias("n_old")))
    equal = rows.groupBy(*columns).agg(F.sum("n_new").alias("n_new"), F.sum("n_old").alias("n_old"))
    counts = equal.groupBy("partition").agg(
        F.sum("n_new").alias("landed_rows"), F.sum("n_old").alias("lake_rows"),
        F.sum(F.greatest(F.col("n_new") - F.col("n_old"), F.lit(0))).alias("missing_rows"))
    arrived = inputs.groupBy("partition").agg(F.count_if("failed").alias("failed_inputs"))
    return arrived.join(counts, "partition", "left").select(
        F.lit(source).alias("source_name"), "partition",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("landed_rows", "lake_rows", "failed_inputs", "missing_rows")))


def _by_day(rows: DataFrame, day: str = "date") -> DataFrame:
    return rows.withColumn("partition", day_partition(F.col(day)))


def reconcile_lake(responses: DataFrame, lines: DataFrame, port_ops: DataFrame, weather_daily: DataFrame,
                   event_daily: DataFrame, trade_records: DataFrame) -> DataFrame:
    """Per source and partition with anything landed: rows landed, rows in the lake, failed inputs and rows still to load.

    A landed row is missing unless the lake's partition has an equal one;
    mean tones are not compared.  Nothing is written.
    """
    def arrived(source: str, partition: Column, must_be_object: bool = False) -> DataFrame:
        good = F.col("ok")
        if must_be_object:
            good = good & F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
        return landed.parsed(responses, source).select(partition.alias("partition"), (~good).alias("failed"))

    requested = day_partition(F.col("request_date"))
    ports = _by_day(normalize.normalize_port_ops(landed.port_records(responses)))
    weather = _by_day(normalize.pivot_weather(landed.weather_observations(responses)))
    groups = export.line_groups(lines)
    events = _by_day(normalize.normalize_events(export.event_counts(groups)))
    files = _by_day(export.group_file_widths(groups), "file_date").select("partition", (F.col("widest_line") < export.MIN_FIELDS).alias("failed"))
    first, last = landed.landed_month_range(responses)
    trade = normalize.normalize_trade(landed.trade_records_of(responses, first, last, tuple(landed.REPORTER_M49)), keep=("request_date",))
    trade = trade.withColumn("partition", month_partition(F.col("request_date"))).drop("request_date")
    period = F.col("period").cast("string")
    return reduce(DataFrame.unionByName, [
        _compared("port_ops", arrived("port_ops", requested), ports, _by_day(port_ops)),
        _compared("noaa", arrived("noaa", requested, must_be_object=True), weather, _by_day(weather_daily)),
        _compared("gdelt", files, events, _by_day(event_daily), ignored=("avg_tone",)),
        _compared("comtrade", arrived("comtrade", month_partition(F.col("request_date"))), trade,
                  trade_records.withColumn("partition", F.concat_ws("-", F.substring(period, 1, 4), F.substring(period, 5, 2)))),
    ])
