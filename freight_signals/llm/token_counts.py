"""Token counts by linear-time longest-match tokenisation.

Word pieces are cut greedily: the longest vocabulary entry that matches comes
first, then the longest that matches the rest.  A trie over the vocabulary with
failure links does this in one pass (Song et al., 2021): where no longer match
exists, the link leads to the node of what remains, and the number of pieces
popped on the way is known beforehand.  Only these numbers are summed; no piece
is ever built.

All links are resolved into one table of next node and popped pieces for each
node and byte, so many words advance in step with numpy.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import slices

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
END = 10
WHITE_SPACE = frozenset(b" \t\n\x0b\x0c\r")
# Low bits of a table entry hold the popped pieces, the rest the next node.
POPPED_BITS = 8
POPPED = (1 << POPPED_BITS) - 1
REMEMBERED_WORDS = 200_000


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a rank file with one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def build_automaton(vocabulary: Iterable[bytes]) -> np.ndarray:
    """Table (nodes x 256) for words that each start with a space.

    Single bytes always count as pieces, so every word can be cut.  Pieces with
    white space elsewhere than in front never match within a word and are left out.
    """
    pieces = {bytes([b]) for b in range(256)} | {piece for piece in vocabulary if WHITE_SPACE.isdisjoint(piece[1:])}
    children: list[dict[int, int]] = [{}]
    is_piece, parent, last, depth = [False], [0], [0], [0]
    for piece in sorted(pieces):
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                is_piece.append(False)
                parent.append(node)
                last.append(byte)
                depth.append(depth[node] + 1)
            node = children[node][byte]
        is_piece[node] = True

    table = np.zeros((len(children), 256), np.int32)
    link, popped = np.zeros(len(children), np.int64), np.zeros(len(children), np.int64)
    for node in np.argsort(depth, kind="stable").tolist():
        if node:
            if is_piece[node]:
                link[node], popped[node] = 0, 1
            else:
                # What the parent's link makes of this node's last byte.
                up = parent[node]
                step = table[link[up], last[node]]
                link[node], popped[node] = step >> POPPED_BITS, popped[up] + (step & POPPED)
            table[node] = table[link[node]] + popped[node]
        for byte, child in children[node].items():
            table[node, byte] = child << POPPED_BITS
        if node:
            # The end of a word pops all that is left.
            table[node, END] = popped[node] + table[link[node], END]
        else:
            table[node, END] = 0
    return table.ravel()


def count_pieces(table: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Number of pieces of each word, all words advancing in step."""
    stream = np.frombuffer(b" " + b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    at, ordered = starts[order], lengths[order]
    nodes, pieces = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    active = len(words)
    for step in range(int(ordered[0]) if len(words) else 0):
        while ordered[active - 1] <= step:
            active -= 1
        entry = table[nodes[:active] * 256 + stream[at[:active] + step]]
        pieces[:active] += entry & POPPED
        nodes[:active] = entry >> POPPED_BITS
    counts = np.empty_like(pieces)
    counts[order] = pieces + table[nodes * 256 + END]
    return counts


class PieceCounter:
    """Counts the pieces of texts and remembers those of frequent words."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.known: dict[bytes, int] = {}

    def count(self, text: str) -> int:
        words = text.encode("utf-8", "replace").split()
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(set(words))
        self.known.update(zip(new, count_pieces(self.table, new).tolist(), strict=True))
        return sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(vocabulary: bytes) -> PieceCounter:
    return PieceCounter(build_automaton(map(base64.b64decode, vocabulary.split(b"\n"))))


def token_counts(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add n_tokens, the number of longest-match pieces of each whole text, replacing a column of this name.

    Words are separated by ASCII white space and matched with a space in front.
    Null and empty texts have no tokens, and all other columns pass through.  The vocabulary file is read on the
    driver and travels with the tasks; it defaults to VOCABULARY_FILE in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    packed = b"\n".join(map(base64.b64encode, read_vocabulary(path)))
    kept = documents.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(packed)
        for batch in slices(batches):
            counts = pa.array([counter.count(text or "") for text in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, "n_tokens"])

    return kept.mapInArrow(count, kept.select("*", F.lit(0).cast("long").alias("n_tokens")).schema)
