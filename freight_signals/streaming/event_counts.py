"""Running event counts per (day, country, code) from event-export files read as a stream.

A file is accepted or rejected whole by the width of its lines, so a file
must be judged with all its lines; each file arrives whole in one landed
Parquet file, hence in one micro-batch.  Each micro-batch reads its accepted
lines and aggregates them per key into additive totals (line count, tone sum,
tone count), written as the batch's delta ``delta/batch=N``.  Every
``compact_every`` batches the deltas are folded into a snapshot
``snapshot/upto=N`` of the running totals, so a micro-batch costs its own
size, not the size of the whole state, and a reader folds one snapshot with
the few deltas after it.

Both folders are keyed by batch id and overwritten as a whole, and a folder
counts only once its ``_SUCCESS`` marker exists, so a micro-batch replayed
after a failure rewrites the same delta from the same files and no line counts
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from freight_signals.schemas import EXPORT_LINES
from freight_signals.sources.export import event_totals, line_groups
from freight_signals.sources.lake import committed

KEYS = ("date", "country_iso3", "event_code")
TOTALS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country_iso3", T.StringType()),
    T.StructField("event_code", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("tone_sum", T.DoubleType()),
    T.StructField("tone_n", T.LongType()),
])


def _delta_path(totals_path: str, batch_id: int) -> str:
    return f"{totals_path.rstrip('/')}/delta/batch={batch_id:012d}"


def _snapshot_path(totals_path: str, batch_id: int) -> str:
    return f"{totals_path.rstrip('/')}/snapshot/upto={batch_id:012d}"


def batch_totals(lines: DataFrame) -> DataFrame:
    """Per key: line count, tone sum and tone count of the accepted files among ``lines``."""
    return event_totals(line_groups(lines))


def running_totals(spark: SparkSession, totals_path: str, upto: int | None = None) -> DataFrame:
    """Totals per key over every committed batch up to ``upto`` (all when None)."""
    snapshots = [s for s in committed(spark, f"{totals_path.rstrip('/')}/snapshot", "upto")
                 if upto is None or s <= upto]
    base = snapshots[-1] if snapshots else -1
    deltas = [d for d in committed(spark, f"{totals_path.rstrip('/')}/delta", "batch")
              if d > base and (upto is None or d <= upto)]
    paths = ([_snapshot_path(totals_path, base)] if snapshots else []) + [_delta_path(totals_path, d) for d in deltas]
    if not paths:
        return spark.createDataFrame([], TOTALS)
    parts = spark.read.schema(TOTALS).parquet(*paths)
    return parts.groupBy(*KEYS).agg(F.sum("lines").alias("lines"), F.sum("tone_sum").alias("tone_sum"),
                                    F.sum("tone_n").alias("tone_n"))


def _add_batch(spark: SparkSession, totals_path: str, lines: DataFrame, batch_id: int, compact_every: int) -> None:
    batch_totals(lines).write.mode("overwrite").parquet(_delta_path(totals_path, batch_id))
    if compact_every and batch_id % compact_every == compact_every - 1:
        running_totals(spark, totals_path, upto=batch_id).write.mode("overwrite").parquet(
            _snapshot_path(totals_path, batch_id))


def start_event_counts(spark: SparkSession, landing: str, totals_path: str, checkpoint: str,
                       available_now: bool = True, files_per_trigger: int | None = None,
                       compact_every: int = 20) -> StreamingQuery:
    """Start maintaining running totals over export-line files arriving under ``landing``."""
    reader = spark.readStream.schema(EXPORT_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(landing)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (lines.writeStream
            .foreachBatch(lambda batch, batch_id: _add_batch(spark, totals_path, batch, batch_id, compact_every))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def current_counts(spark: SparkSession, totals_path: str) -> DataFrame:
    """The committed running totals as event rows: count and mean of non-NULL tones per key."""
    totals = running_totals(spark, totals_path)
    return totals.select(*KEYS, F.col("lines").cast("int").alias("event_count"),
                         F.try_divide(F.col("tone_sum"), F.col("tone_n")).alias("avg_tone"))
