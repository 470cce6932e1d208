"""Exact deduplication of texts with a separate path for heavy hitters.

Copies of one text can make up a large share of a corpus.  A Misra-Gries
summary finds the digests that may be that frequent, one grouped pass over
those few digests counts them exactly and picks the row that stays, and these
verified winners (at most ``counters`` rows) are broadcast, so their copies are
settled where they lie.  Only the remaining digests, none of which holds more
than one in ``counters`` rows, go through a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import beside_column, numbered, stored, stored_numbered, text_or_empty

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
COUNTERS = 1024
MERGE_TASKS = 16


def misra_gries(counts: pd.Series, counters: int) -> pd.Series:
    """Reduce item counts to at most ``counters`` entries.

    Subtracting the largest count that doesn't fit lowers every count by at
    most total / (counters + 1), so an item more frequent than that survives
    any sequence of merges.
    """
    if len(counts) <= counters:
        return counts
    cut = np.partition(counts.to_numpy(), -(counters + 1))[-(counters + 1)]
    return counts[counts > cut] - cut


def frequent_items(rows: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """Values of ``column`` that may hold over 1 / (counters + 1) of the rows; at most ``counters`` of them."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            more = batch.groupby("item")["weight"].sum()
            kept = misra_gries(pd.concat([kept, more]).groupby(level=0).sum(), counters)
        yield pd.DataFrame({"item": kept.index.astype(object), "weight": kept.to_numpy("int64")})

    schema = "item string, weight long"
    parts = rows.select(F.col(column).alias("item"), F.lit(1).cast("long").alias("weight")).mapInPandas(summarise, schema)
    merged = parts.repartition(MERGE_TASKS).mapInPandas(summarise, schema)
    return merged.repartition(1).mapInPandas(summarise, schema).select(F.col("item").alias(column))


def _digests(documents: DataFrame) -> DataFrame:
    text = text_or_empty()
    bare = reduce(lambda kept, space: F.replace(kept, F.lit(space), F.lit("")), WHITE_SPACE, text)
    return documents.select("doc_id", F.sha2(bare, 256).alias("text_sha256"), F.char_length(text).alias("n_chars"),
                            F.col("_row_no").alias("row_no"))


def exact_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Group documents whose texts are identical apart from white space.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: doc_id, keep_id (the document of its group
    that stays), group_size, kept, text_sha256 and row_no.  The longest
    original text stays, then the smallest doc_id, then the first of repeated
    rows; a null doc_id comes last.  Null texts count as empty, and all empty
    texts form one group.  An empty table gives an empty result.
    """
    return _grouped(numbered(documents, "_row_no"), counters)


def _grouped(documents: DataFrame, counters: int) -> DataFrame:
    """What exact_duplicates returns, for documents numbered in _row_no."""
    digests = stored(_digests(documents))
    # min() over this struct picks the row that stays, and partial aggregation applies to it.
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no")
    summary = (F.count(F.lit(1)).alias("group_size"), F.min(rank).alias("winner"))

    suspects = frequent_items(digests, "text_sha256", counters)
    heavy = stored(digests.join(F.broadcast(suspects), "text_sha256").groupBy("text_sha256").agg(*summary)
                   .where("group_size > 1"))
    # Both joins broadcast at most ``counters`` rows.
    settled = digests.join(F.broadcast(heavy), "text_sha256")
    rest = digests.join(F.broadcast(heavy.select("text_sha256")), "text_sha256", "left_anti")
    grouped = rest.join(rest.groupBy("text_sha256").agg(*summary), "text_sha256")
    return settled.unionByName(grouped).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"), "text_sha256", "row_no")


def drop_exact_duplicates(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The documents that stay, with all their columns."""
    def drop(given: DataFrame) -> DataFrame:
        rows = stored_numbered(given, "_row_no")
        dropped = _grouped(rows, counters).where("NOT kept").select(F.col("row_no").alias("_row_no"))
        return rows.join(dropped, "_row_no", "left_anti").drop("_row_no")

    return beside_column(documents, "_row_no", drop)


# DuckDB: what exact_duplicates returns for tables with unique document ids.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER ranked AS kept,
       text_sha256
FROM digests
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""
