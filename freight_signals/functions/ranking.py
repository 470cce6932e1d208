"""Dense 1-based numbering of distinct members in a global order.

A plain ``row_number()`` over an unpartitioned window sends every member to
one task.  Here the members are range-partitioned and sorted by the order
columns, and each row notes its partition and its position there.  These rows
are stored before they are used twice: for a table with one row per partition
(its size is the partition count, whatever the data size) that supplies each
partition's offset, and for the numbering itself.  Both therefore see the same
partitions, however Spark plans the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freight_signals.session import checkpoint_root


def number_members(members: DataFrame, order: Sequence[Column], key_name: str) -> DataFrame:
    """Add ``key_name`` (bigint), the rank of each row under ``order``.

    Rows must be distinct under ``order`` for the numbering to be unique.
    """
    checkpoint_root(members.sparkSession)
    ordered = members.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ).checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        key_name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("long")
    )
    return numbered.drop("_part", "_pos", "_offset")
