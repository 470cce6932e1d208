"""Lossless subword encoding with seeded merge dropout.

Texts are encoded with the pieces and merge scores of a SentencePiece BPE
model.  Of all neighbouring pieces that form a longer piece, the best-scored
pair merges first.  With dropout (Provilkov et al., 2020), each candidate merge
is skipped with a given probability when its turn comes, so a word is cut in
various ways, and all of them decode to the same text.  A keyed hash of the
seed, the document and the word's place in it decides anew for every occurrence
of a word, and a rerun gives the same pieces.

No piece reaches over the end of a word, so words are encoded one by one: short
ones in step with numpy, long ones with a priority queue.  What a word and the
turns skipped in it lead to doesn't depend on chance, so that is remembered.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import text_or_empty

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 17
SPACE = "▁"
# Stands for a space sign that is part of the text; no valid text holds it.
LITERAL_SIGN = "\udfff"
WORDS = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Longer words go through the priority queue.
STEP_LENGTH = 64
# A word of n characters has fewer than 3 n turns: n - 1 pairs at first, and two new ones after each merge.
MOST_TURNS = 3 * STEP_LENGTH
CHARS_AT_ONCE = 500_000
REMEMBERED_WORDS = 400_000


def _mixed(keys: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
    """Pseudo-random 64-bit numbers, one for each key and step."""
    with np.errstate(over="ignore"):
        x = keys + np.asarray(steps).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PieceCoder:
    """Encodes and decodes texts with one model, dropout rate and seed."""

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = SEED):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [source.id_to_piece(i) for i in range(source.get_piece_size())]
        is_byte = [source.is_byte(i) for i in range(len(pieces))]
        known = {piece: i for i, piece in enumerate(pieces)
                 if not (is_byte[i] or source.is_control(i) or source.is_unknown(i))}
        self.bytes_of = [bytes([int(piece[3:5], 16)]) if is_byte[i] else piece.replace(SPACE, " ").encode() if piece in known else b""
                         for i, piece in enumerate(pieces)]
        self.byte_ids = np.array([source.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], dtype="<i4")
        # Characters without a piece stand as numbers beyond the vocabulary until they are spelled in bytes.
        self.n_pieces = len(pieces)
        self.of_char = np.arange(0x110000, dtype=np.int32) + np.int32(self.n_pieces)
        for piece, i in known.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        merges = sorted((known[piece[:cut]] * self.n_pieces + known[piece[cut:]], i)
                        for piece, i in known.items() for cut in range(1, len(piece)) if piece[:cut] in known and piece[cut:] in known)
        # Numbers of pairs fit 32 bits for vocabularies of up to 46,000 pieces; half the width is searched faster.
        width = np.int32 if self.n_pieces**2 < 2**31 else np.int64
        self.pairs, self.merged = (np.array(column, dtype=width) for column in zip(*merges, strict=True))
        self.costs = -np.array([source.get_score(i) for i in self.merged.tolist()])
        self.dropout, self.seed = dropout, seed
        self.spelling = lru_cache(maxsize=65_536)(self._spelling)
        self._forget()

    def _forget(self) -> None:
        """Start with the empty word only.

        Each cut has a number: words[i] with the turns skips[i] skipped has
        turns[i] turns and gives pieces[i].  ``branches`` leads from a cut and
        the next turn skipped to another cut.
        """
        self.whole = {"": 0}
        self.branches: dict[int, int] = {}
        self.words, self.pieces, self.turns = [""], [b""], np.zeros(1, np.int64)
        self.skips: list[tuple[int, ...]] = [()]

    def _until_skip(self, keys: np.ndarray, draws: np.ndarray | int) -> np.ndarray:
        """How many merges go ahead before the next one is skipped."""
        chance = ((_mixed(keys, draws) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
        with np.errstate(divide="ignore"):
            return np.minimum(np.log(chance) / np.log1p(-self.dropout), 2.0**40).astype(np.int64)

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost of each merge, infinite where there is none, and the piece it gives."""
        # Seen as unsigned, places without a piece are beyond the vocabulary too.
        known = np.maximum(left.view(f"u{left.itemsize}"), right.view(f"u{right.itemsize}")) < self.n_pieces
        pair = np.where(known, left.astype(self.pairs.dtype) * self.n_pieces + right, -1).astype(self.pairs.dtype)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.costs[at], np.inf), self.merged[at]

    def _in_step(self, pieces: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Merge the pieces of many words (words x places, -1 for none) in place, one turn each at a time.

        A merged pair leaves its piece at the left place and -1 at the right
        one.  ``skips`` has the turns that each word skips.  Returns the number
        of turns.
        """
        n, width = pieces.shape
        table = np.full((n, width), np.inf)
        merged = np.zeros((n, width), pieces.dtype)
        table[:, :-1], merged[:, :-1] = self._candidates(pieces[:, :-1], pieces[:, 1:])
        # Flat places: those of one word follow each other, and each knows the next and the last one that holds a piece.
        ids, costs, merged = pieces.reshape(-1), table.reshape(-1), merged.reshape(-1)
        after, before = np.arange(1, n * width + 1), np.arange(-1, n * width - 1)
        turns, rows = np.zeros(n, np.int64), np.arange(n)
        while True:
            best = table[rows].argmin(axis=1) + rows * width
            going = costs[best] < np.inf
            rows, best = rows[going], best[going]
            if not len(rows):
                return turns
            skipped = (skips[rows] == turns[rows, None]).any(axis=1)
            turns[rows] += 1
            costs[best[skipped]] = np.inf
            left = best[~skipped]
            right = after[left]
            ids[left] = merged[left]
            ids[right], costs[right] = -1, np.inf
            following, last = after[right], before[left]
            after[left] = following
            inner = following < len(ids)
            before[following[inner]] = left[inner]
            # The new piece's pairs with its neighbours in the same word.
            firsts, seconds = np.concatenate([last, left]), np.concatenate([left, following])
            within = (firsts >= 0) & (seconds < len(ids)) & (firsts // width == seconds // width)
            costs[left] = np.inf
            firsts, seconds = firsts[within], seconds[within]
            costs[firsts], merged[firsts] = self._candidates(ids[firsts], ids[seconds])

    def _by_queue(self, pieces: np.ndarray, skips: set[int]) -> list[int]:
        """Merge the pieces of one word, taking the best candidate from a priority queue."""
        ids, n = pieces.tolist(), len(pieces)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        costs, merged = self._candidates(pieces[:-1], pieces[1:])
        queue = [(cost, i, ids[i], ids[i + 1], new) for i, (cost, new) in enumerate(zip(costs.tolist(), merged.tolist(), strict=True))
                 if cost < np.inf]
        heapq.heapify(queue)
        turn = -1
        while queue:
            _, i, left, right, new = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            turn += 1
            if turn in skips:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    cost, longer = self._candidates(np.array([ids[a]]), np.array([ids[b]]))
                    if cost[0] < np.inf:
                        heapq.heappush(queue, (float(cost[0]), a, ids[a], ids[b], int(longer[0])))
        return [i for i in ids if i >= 0]

    def _spelled(self, pieces: list[int]) -> bytes:
        """Piece numbers as 4-byte integers, characters without a piece spelled in bytes."""
        return b"".join(map(self.spelling, pieces))

    def _spelling(self, piece: int) -> bytes:
        if piece < self.n_pieces:
            return piece.to_bytes(4, "little")
        return self.byte_ids[list(chr(piece - self.n_pieces).replace(LITERAL_SIGN, SPACE).encode("utf-8", "replace"))].tobytes()

    def _characters(self, text: str) -> np.ndarray:
        return self.of_char[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]

    def _learn(self, words: list[str], skips: list[tuple[int, ...]]) -> range:
        """Cut short words with equally many turns skipped in each, and remember them under the numbers returned."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        characters, skipped = self._characters("".join(words)), np.array(skips, np.int64)
        turns, pieces = np.zeros(len(words), np.int64), [b""] * len(words)
        for shorter, width in ((0, 8), (8, 16), (16, 32), (32, STEP_LENGTH)):
            group = np.flatnonzero((lengths > shorter) & (lengths <= width))
            if not len(group):
                continue
            table = np.full((len(group), width), -1, np.int32)
            inside = np.arange(width) < lengths[group, None]
            table[inside] = characters[(starts[group, None] + np.arange(width))[inside]]
            turns[group] = self._in_step(table, skipped[group])
            merged = table >= 0
            numbers = table[merged].astype("<i4").tobytes()
            ends = (4 * np.cumsum(merged.sum(axis=1))).tolist()
            for i, start, end in zip(group.tolist(), [0, *ends], ends, strict=False):
                pieces[i] = numbers[start:end]
            for row in np.flatnonzero((table >= self.n_pieces).any(axis=1)).tolist():
                pieces[group[row]] = self._spelled(table[row][merged[row]].tolist())
        first = len(self.words)
        self.words += words
        self.skips += skips
        self.pieces += pieces
        self.turns = np.append(self.turns, turns)
        return range(first, len(self.words))

    def _drop(self, cuts: np.ndarray, keys: np.ndarray) -> None:
        """Replace the whole cut of each word by the one that its key leads to."""
        at, draw = np.arange(len(cuts)), 0
        skip = self._until_skip(keys, draw)
        while True:
            reached = skip < self.turns[cuts[at]]
            at, skip = at[reached], skip[reached]
            if not len(at):
                return
            numbers, back = np.unique(cuts[at] * MOST_TURNS + skip, return_inverse=True)
            branches = numbers.tolist()
            new = [branch for branch in branches if branch not in self.branches]
            if new:
                sources = [divmod(branch, MOST_TURNS) for branch in new]
                self.branches.update(zip(new, self._learn([self.words[cut] for cut, _ in sources],
                                                          [(*self.skips[cut], turn) for cut, turn in sources]), strict=True))
            cuts[at] = np.fromiter(map(self.branches.__getitem__, branches), np.int64, len(branches))[back]
            draw += 1
            skip += 1 + self._until_skip(keys[at], draw)

    def _long_word(self, word: str, key: np.uint64) -> bytes:
        skips: set[int] = set()
        if self.dropout > 0:
            skips.update((np.cumsum(1 + self._until_skip(key, np.arange(3 * len(word)))) - 1).tolist())
        return self._spelled(self._by_queue(self._characters(word), skips))

    def encode(self, texts: list[str], doc_ids: list[int]) -> list[np.ndarray]:
        """Piece numbers of each text, cut in the way of its document."""
        of_text = [WORDS.findall(SPACE + text.replace(SPACE, LITERAL_SIGN).replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        words = list(chain.from_iterable(of_text))
        sizes = np.fromiter(map(len, of_text), np.int64, len(of_text))
        ends = np.cumsum(sizes)
        documents = _mixed(np.array(doc_ids, np.int64).view(np.uint64), self.seed)
        keys = _mixed(np.repeat(documents, sizes), np.arange(len(words)) - np.repeat(ends - sizes, sizes))
        long = [i for i, word in enumerate(words) if len(word) > STEP_LENGTH]
        of_long = [self._long_word(words[i], keys[i]) for i in long]
        for i in long:
            words[i] = ""
        new = list(set(words).difference(self.whole))
        if new:
            self.whole.update(zip(new, self._learn(new, [()] * len(new)), strict=True))
        cuts = np.fromiter(map(self.whole.__getitem__, words), np.int64, len(words))
        if self.dropout > 0:
            self._drop(cuts, keys)
        pieces = list(map(self.pieces.__getitem__, cuts.tolist()))
        for i, found in zip(long, of_long, strict=True):
            pieces[i] = found
        return [np.frombuffer(b"".join(pieces[end - size:end]), "<i4") for size, end in zip(sizes.tolist(), ends.tolist(), strict=True)]

    def decode(self, pieces: Iterable[int]) -> str:
        """The text that ``pieces`` were encoded from."""
        return b"".join(map(self.bytes_of.__getitem__, pieces))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coder(model: bytes, dropout: float, seed: int) -> PieceCoder:
    return PieceCoder(model, dropout, seed)


def encode_documents(documents: DataFrame, model_path: str | None = None, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """Encode every whole text: doc_id, pieces (array of int) and lossless, whether they decode to the text again.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Null and empty texts have no pieces.  With ``dropout`` 0 the pieces are
    those of the SentencePiece library.  The model file is read on the driver
    and travels with the tasks; it defaults to MODEL_FILE in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model, dropout, seed)
        for batch in batches:
            ends = np.cumsum(batch["n_chars"].to_numpy())
            cuts = np.flatnonzero(np.diff(ends // CHARS_AT_ONCE)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                part = batch.slice(first, last - first)
                texts = part["text"].to_pylist()
                pieces = coder.encode(texts, part["key"].to_pylist())
                offsets = np.concatenate([[0], np.cumsum(list(map(len, pieces)))]).astype(np.int32)
                values = np.concatenate(pieces) if pieces else np.zeros(0, np.int32)
                same = [coder.decode(ids.tolist()) == text for ids, text in zip(pieces, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(offsets, values), pa.array(same, pa.bool_())],
                                                 ["doc_id", "pieces", "lossless"])

    text = text_or_empty()
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.char_length(text).alias("n_chars"),
                            F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("key"))
    return rows.mapInArrow(encode, "doc_id long, pieces array<int>, lossless boolean")
