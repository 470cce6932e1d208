"""Continuous port load: landed responses read as a stream into the day-partitioned port lake.

The query is stateless (parse, unnest, coerce), so every micro-batch
distributes like the batch job.  A micro-batch is first written to a staging
folder of its own and then moved, file by file, into the lake's day folders,
where batch loads and every other reader see it as ordinary files.  A batch
that is repeated after a failure finds its complete staging folder and moves
only what is left there, so each response lands exactly once.  A response that
arrives late for a day that is already written is appended to that day.  Failed
responses go to a file sink, so they can be counted per day at any time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freight_signals.functions.keys import day_partition
from freight_signals.operators.normalize import normalize_port_ops
from freight_signals.schemas import LANDED_RESPONSES, PORT_OPS
from freight_signals.sources.lake import move_partitions, path_exists
from freight_signals.sources.landed import failed_responses, port_records


@dataclass
class PortStream:
    """The two running queries of one port stream."""

    records: StreamingQuery
    failures: StreamingQuery

    def await_done(self) -> None:
        self.records.awaitTermination()
        self.failures.awaitTermination()

    def stop(self) -> None:
        self.records.stop()
        self.failures.stop()


def start_port_stream(spark: SparkSession, landing: str, lake_path: str, failures_path: str, checkpoint: str,
                      available_now: bool = True, files_per_trigger: int | None = None) -> PortStream:
    """Start the port load over response files arriving under ``landing``.

    ``available_now`` processes what has landed and stops (a scheduled
    catch-up run); otherwise the queries keep running.
    """
    reader = spark.readStream.schema(LANDED_RESPONSES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    responses = reader.parquet(landing)
    rows = normalize_port_ops(port_records(responses)).select(*PORT_OPS.fieldNames())
    rows = rows.withColumn("dt", day_partition(F.col("date")))
    staging = f"{checkpoint}/staged"

    def add_to_lake(batch: DataFrame, batch_id: int) -> None:
        staged = f"{staging}/{batch_id}"
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            batch.write.mode("overwrite").partitionBy("dt").parquet(staged)
        move_partitions(spark, staged, lake_path, "dt")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    records = (rows.writeStream.foreachBatch(add_to_lake).option("checkpointLocation", f"{checkpoint}/records")
               .trigger(**trigger).start())
    failed = (failed_responses(responses, "port_ops").writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint}/failures").option("path", failures_path)
              .trigger(**trigger).start())
    return PortStream(records, failed)


def read_port_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """All port rows of the lake, from streams and batch loads."""
    if not path_exists(spark, lake_path):
        return spark.createDataFrame([], PORT_OPS)
    return spark.read.schema(PORT_OPS).parquet(lake_path).select(*PORT_OPS.fieldNames())


def failed_per_day(spark: SparkSession, failures_path: str) -> DataFrame:
    """Failed or unreadable port responses per request day, as committed by the stream."""
    return spark.read.parquet(failures_path).groupBy("request_date").agg(F.count(F.lit(1)).alias("failed_responses"))
