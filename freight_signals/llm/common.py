"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.session import checkpoint_root, work_folder


def stored(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared checkpoint folder and read them from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut record batches into smaller ones, so that few texts at a time become Python strings."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def text_or_empty(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Add a number that tells apart rows which are equal in every column.

    The number follows a row's place in its input split.  Splits depend on the
    cores at hand, so another scan may number the rows differently: store the
    result before its numbers are used twice.
    """
    return rows.withColumn(name, F.monotonically_increasing_id())


def beside_column(rows: DataFrame, name: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(rows)`` for a step that uses the column ``name`` itself; a column of the input with this name is kept under another meanwhile."""
    spare = name
    while spare.lower() in map(str.lower, rows.columns):
        spare += "_"
    return step(rows) if spare == name else step(rows.withColumnRenamed(name, spare)).withColumnRenamed(spare, name)


def stored_numbered(rows: DataFrame, name: str) -> DataFrame:
    """Number the rows, write them once as Parquet to the shared checkpoint folder and read them from there."""
    path = f"{work_folder(rows.sparkSession, 'numbered')}/rows"
    numbered(rows, name).write.parquet(path)
    return rows.sparkSession.read.parquet(path)
