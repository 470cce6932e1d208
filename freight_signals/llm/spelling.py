"""Spelling variants: words one edit apart, found with blocked Gram matrices.

One inserted or deleted letter changes a word's letter counts by a squared
distance of one, one replaced letter by two.  Products of letter-count
matrices therefore narrow down which words can be near each other, and only
these few pairs are compared letter by letter.

A matrix would grow with the square of the vocabulary, so words are dealt into
blocks in which all near words still meet.  Letters form a few groups.  A word
goes to the block of its own letter-group counts, and for each group it holds to
the block of its counts less one letter of that group.  So a word meets words of
its own and the next length, each pair in exactly one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import stored, text_or_empty

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7
FEWEST = 2
# A form is at least this many times as frequent as its variant.
DOMINANCE = 10
# More groups make more and smaller blocks; the pairs found are the same.
GROUPS = 8
# Steps of 10 times the frequency that fit a 64-bit count, as a power of two.
LONGEST_CHAIN_LOG = 5
_TILE = 2048
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCKS = "size int, block bigint, dropped int, word string, n bigint"
_NEAR = "word string, n_near bigint, form string, form_n bigint"


def slipped(run: Column, doc_id: Column, one_in: int = 31) -> Column:
    """The run with one letter lost in every ``one_in``-th case, chosen by a checksum of document and run."""
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (h % F.char_length(run)).cast("int")
    return F.when(h % one_in == 0, F.concat(F.left(run, at), F.substring(run, at + 2, F.char_length(run)))).otherwise(run)


def word_counts(documents: DataFrame, one_in: int = 31) -> DataFrame:
    """Words of at least SHORTEST letters that occur FEWEST times or more: word and n.

    Words are maximal runs of letters of whole texts; only A to Z are lower-cased.
    """
    lowered = F.translate(text_or_empty(), _UPPER, _LOWER)
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("run"))
    return (runs.where(F.char_length("run") >= SHORTEST).select(slipped(F.col("run"), F.col("doc_id"), one_in).alias("word"))
            .where(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= FEWEST))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in one array, and where each word begins in it."""
    texts = words.to_pylist()
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32), np.concatenate([[0], ends])


def _counts(letters: np.ndarray, starts: np.ndarray, symbols: np.ndarray, width: int) -> np.ndarray:
    """How often each word holds each of ``width`` symbols."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return np.bincount(rows * width + symbols, minlength=(len(starts) - 1) * width).reshape(-1, width)


def _deal(groups: int):
    """Function that deals words to their blocks; ``dropped`` is the letter group left out, -1 if none."""
    # A linear hash of the group counts: leaving out a letter subtracts its group's factor.
    factors = np.random.default_rng(0).integers(1, 2**62, groups, dtype=np.int64) * 2 + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            letters, starts = _letters(batch["word"])
            held = _counts(letters, starts, letters % groups, groups)
            home, lengths = held @ factors, np.diff(starts)
            rows, dropped = np.nonzero(held)
            everyone = np.arange(len(home))
            take = pa.array(np.concatenate([everyone, rows]))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([lengths, lengths[rows] - 1]).astype(np.int32)),
                pa.array(np.concatenate([home, home[rows] - factors[dropped]])),
                pa.array(np.concatenate([np.full(len(home), -1), dropped]).astype(np.int32)),
                batch["word"].take(take), batch["n"].take(take)], ["size", "block", "dropped", "word", "n"])

    return deal


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of sorted rows in which no block is cut in two."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not len(batch):
            continue
        size, block = batch["size"].to_numpy(), batch["block"].to_numpy()
        other = np.flatnonzero((size != size[-1]) | (block != block[-1]))
        cut = int(other[-1]) + 1 if len(other) else 0
        last = (size[-1], block[-1])
        if cut or last != key:
            whole = [*held, batch.slice(0, cut)] if cut else held
            if whole:
                yield pa.Table.from_batches(whole).combine_chunks()
            held = []
        held.append(batch.slice(cut))
        key = last
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _close(counts: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a longer word and any other row of the block whose letter counts are at most two apart, squared."""
    norms = np.einsum("ij,ij->i", counts, counts)
    found = []
    for i in range(0, len(longer), _TILE):
        left = longer[i:i + _TILE]
        for j in range(0, len(counts), _TILE):
            gram = counts[left] @ counts[j:j + _TILE].T
            a, b = np.nonzero(norms[left][:, None] + norms[j:j + _TILE] - 2 * gram <= 2)
            found.append((left[a], b + j))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _one_edit(letters: np.ndarray, starts: np.ndarray, left: np.ndarray, right: np.ndarray, size: int, dropped: np.ndarray,
              groups: int) -> np.ndarray:
    """Which pairs are one edit apart by a letter of the group that the left word left out.

    Left words have ``size`` + 1 letters, right words as many or one fewer.
    """
    fits = np.zeros(len(left), dtype=bool)
    shorter = dropped[right] < 0
    for same in (True, False):
        pairs = np.flatnonzero(shorter != same)
        for chunk in np.array_split(pairs, len(pairs) * (size + 1) // 4_000_000 + 1):
            if not len(chunk):
                continue
            x = letters[starts[left[chunk]][:, None] + np.arange(size + 1)]
            y = letters[starts[right[chunk]][:, None] + np.arange(size + same)]
            if same:
                differs = x != y
                at, right_number = differs.argmax(axis=1), differs.sum(axis=1) == 1
            else:
                ahead = np.concatenate([x[:, :-1] != y, np.ones((len(x), 1), dtype=bool)], axis=1).argmax(axis=1)
                behind = np.concatenate([(x[:, 1:] != y)[:, ::-1], np.ones((len(x), 1), dtype=bool)], axis=1).argmax(axis=1)
                at, right_number = ahead, ahead + behind >= size
            fits[chunk] = right_number & (x[np.arange(len(x)), at] % groups == dropped[left[chunk]])
    return fits


def _compare(groups: int):
    """Function that finds the near words in each block of sorted rows."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            letters, starts = _letters(table["word"])
            size, block, dropped, n = (table[name].to_numpy() for name in ("size", "block", "dropped", "n"))
            alphabet, symbols = np.unique(letters, return_inverse=True)
            edges = np.flatnonzero(np.concatenate([[True], (size[1:] != size[:-1]) | (block[1:] != block[:-1]), [True]]))
            pairs: dict[int, list] = {}
            for first, end in zip(edges[:-1], edges[1:], strict=True):
                longer = np.flatnonzero(dropped[first:end] >= 0)
                if end - first < 2 or not len(longer):
                    continue
                within = slice(starts[first], starts[end])
                counts = _counts(letters[within], starts[first:end + 1] - starts[first], symbols[within], len(alphabet))
                left, right = _close(counts.astype(np.float32), longer)
                # Two longer words are compared once.
                once = (dropped[first + right] < 0) | (left < right)
                pairs.setdefault(int(size[first]), []).append((first + left[once], first + right[once]))
            found = []
            for length, parts in pairs.items():
                left, right = (np.concatenate(side) for side in zip(*parts, strict=True))
                fits = _one_edit(letters, starts, left, right, length, dropped, groups)
                found.append((left[fits], right[fits]))
            if found:
                left, right = (np.concatenate(side) for side in zip(*found, strict=True))
                yield _best(table["word"], n, np.concatenate([left, right]), np.concatenate([right, left]))

    return compare


def _best(words: pa.ChunkedArray, n: np.ndarray, word: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """For each row with near rows their number and the most frequent one, by order of letters on a tie."""
    texts = words.to_pylist()
    rows, index = np.unique(other, return_inverse=True)
    order = sorted(range(len(rows)), key=lambda i: (-n[rows[i]], texts[rows[i]]))
    rank = np.empty(len(rows), dtype=np.int64)
    rank[order] = np.arange(len(rows))
    near = np.bincount(word, minlength=len(n))
    best = np.full(len(n), len(rows))
    np.minimum.at(best, word, rank[index])
    having = np.flatnonzero(near)
    forms = rows[np.asarray(order, dtype=np.int64)[best[having]]]
    return pa.RecordBatch.from_arrays([
        pa.array([texts[i] for i in having], pa.string()), pa.array(near[having]), pa.array([texts[i] for i in forms], pa.string()),
        pa.array(n[forms])], ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, groups: int = GROUPS) -> DataFrame:
    """word, n_near and the most frequent near word (form, form_n) of every word that has near words.

    ``words`` has distinct words and their frequency ``n``.
    """
    dealt = words.select("word", "n").mapInArrow(_deal(groups), _BLOCKS)
    blocks = dealt.repartition("size", "block").sortWithinPartitions("size", "block")
    # The same word has near words in several blocks.
    return blocks.mapInArrow(_compare(groups), _NEAR).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rarer"), "form")).alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rarer")).alias("form_n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """word, form, form_n and root, the end of the chain of forms; each step doubles the length of chain covered."""
    def further(chain: DataFrame, _: int) -> DataFrame:
        chain = stored(chain)
        following = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        return chain.join(following, "root", "left").select("word", "form", "form_n", F.coalesce("next", "root").alias("root"))

    return reduce(further, range(LONGEST_CHAIN_LOG), forms.withColumn("root", F.col("form")))


def spelling_variants(documents: DataFrame, groups: int = GROUPS, one_in: int = 31) -> DataFrame:
    """Every frequent word with the more frequent word it is probably a slip of.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and
    null texts have no words.  Returns word, form (the most frequent word one
    edit away, if at least DOMINANCE times as frequent, else null), root (the
    end of the chain of forms, or the word itself), n, n_near (number of words
    one edit away) and form_n.  Repeated rows count.  An empty table gives no rows.
    """
    words = stored(word_counts(documents, one_in))
    judged = stored(words.join(near_words(words, groups), "word", "left").withColumn(
        "dominated", F.coalesce(F.col("form_n") >= F.col("n") * DOMINANCE, F.lit(False))))
    roots = _with_roots(judged.where("dominated").select("word", "form", "form_n"))
    return judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near")).join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
