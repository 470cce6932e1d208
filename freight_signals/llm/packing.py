"""Packing of tokenised documents into training sequences of several permitted lengths.

Documents are dealt to packing groups of bounded size by a hash.  Within a
group the longest piece goes first, always into the open sequence that it fills
best.  If none has room, a new sequence opens with the permitted length that
costs least for each token it can expect to hold.  In the end every sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import numbered, stored

PERMITTED_LENGTHS = (512, 1024, 2048, 4096, 8192)
DOCUMENTS_PER_GROUP = 20_000
# A sequence costs a fixed share and its tokens, and attention makes long ones dearer.
SEQUENCE_COST = 64
ATTENTION_TOKENS = 65_536


def sequence_cost(length: int) -> float:
    return SEQUENCE_COST + length + length * length / ATTENTION_TOKENS


def pack_lengths(lengths: Sequence[int], permitted: Sequence[int] = PERMITTED_LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces, none longer than the longest permitted length.

    Returns each piece's sequence number and offset, and each sequence's length.
    """
    lengths = np.asarray(lengths, dtype=np.int64)
    permitted = sorted(permitted)
    order = np.argsort(-lengths, kind="stable")
    places, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, filled = [], []
    # Sequences by the room they have left; bit r of ``rooms`` is set if there is one with room r.
    with_room: list[list[int]] = [[] for _ in range(permitted[-1] + 1)]
    rooms = 0
    left = int(lengths.sum())
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((size for size in permitted if size >= length),
                       key=lambda size: (sequence_cost(size) / max(min(size, left), 1), size))
            place = len(opened)
            opened.append(room)
            filled.append(0)
        places[piece], offsets[piece] = place, filled[place]
        filled[place] += length
        left -= length
        with_room[room - length].append(place)
        rooms |= 1 << (room - length)
    sizes = np.asarray(permitted)[np.searchsorted(permitted, np.asarray(filled, dtype=np.int64))]
    return places, offsets, sizes


def pack_documents(counted: DataFrame, permitted: Sequence[int] = PERMITTED_LENGTHS) -> DataFrame:
    """Assign every token of every document to a place in a training sequence.

    ``counted`` needs ``doc_id`` and ``n_tokens``; other columns are ignored.
    Documents longer than the longest permitted length are cut into pieces of
    that length and a rest.  Returns one row per piece: doc_id, piece (from 0),
    first_token, n_tokens, sequence_id, sequence_length and offset.  A document
    without tokens (or with a null count) gets one piece of length 0.
    """
    longest = max(permitted)
    lengths = stored(numbered(counted.select(
        F.col("doc_id").cast("long"), F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(0)).cast("long").alias("total")), "row_no"))
    pieces = lengths.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
        F.ceil(F.col("total") / longest) - 1, F.lit(0)))))
    pieces = pieces.withColumn("first_token", F.col("piece") * longest).withColumn(
        "n_tokens", F.least(F.col("total") - F.col("first_token"), F.lit(longest)))
    groups = max(1, -(-pieces.count() // DOCUMENTS_PER_GROUP))
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "row_no", "piece"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "row_no", "piece"], ignore_index=True)
        places, offsets, sizes = pack_lengths(group["n_tokens"], permitted)
        return pd.DataFrame({
            "doc_id": group["doc_id"], "piece": group["piece"], "first_token": group["first_token"], "n_tokens": group["n_tokens"],
            "sequence_id": group["dealt"] * 2**32 + places, "sequence_length": sizes[places], "offset": offsets})

    return dealt.drop("total").groupBy("dealt").applyInPandas(
        pack, "doc_id long, piece long, first_token long, n_tokens long, sequence_id long, sequence_length long, offset long")
