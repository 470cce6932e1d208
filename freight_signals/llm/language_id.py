"""Language identification with a bidirectional gated recurrent network over bytes.

One recurrent network reads a window of bytes from the left, another from the
right, and both together give every byte position a probability for each
language.  A document's probabilities are the mean over all its letter
positions, so every byte of a text counts once, however long the text is.
Training is plain numpy: backpropagation through time with Adam, on windows
from a bounded number of documents per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import slices, text_or_empty

UNDETERMINED = "und"
WINDOW_BYTES = 64
HIDDEN = 8
# Bounds of the training sample.
DOCUMENTS_PER_LANGUAGE = 1000
WINDOWS_PER_DOCUMENT = 4
HASH_VALUES = 1_000_000_000
TRAINING_STEPS = 300
WINDOWS_AT_ONCE = 1024
# Bytes of ASCII letters and of all characters beyond ASCII.
IS_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


@dataclass
class Direction:
    """Weights of one reading direction; rows hold the update gate, the reset gate and the new state."""

    of_byte: np.ndarray
    of_state: np.ndarray
    to_labels: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.bias, *(w for d in (self.forward, self.backward) for w in (d.of_byte, d.of_state, d.to_labels))]


def _read(net: Direction, text: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States after each byte of ``text`` (positions x windows); collects in ``kept`` what training needs."""
    hidden = net.of_state.shape[1]
    state = np.zeros((hidden, text.shape[1]), np.float32)
    states = np.empty((len(text), *state.shape), np.float32)
    for t, column in enumerate(text.astype(np.intp)):
        given, own = np.take(net.of_byte, column, axis=1, mode="clip"), net.of_state @ state
        gates = given[:2 * hidden]
        gates += own[:2 * hidden]
        # A piecewise linear sigmoid.
        gates *= 0.25
        gates += 0.5
        np.clip(gates, 0, 1, out=gates)
        update, reset = gates[:hidden], gates[hidden:]
        new = given[2 * hidden:]
        new += reset * own[2 * hidden:]
        np.tanh(new, out=new)
        if kept is not None:
            kept.append((state, gates, own[2 * hidden:], new))
        state = np.subtract(state, new, out=states[t])
        state *= update
        state += new
    return states


def _unread(net: Direction, text: np.ndarray, kept: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte and state weights, given those of the states: backpropagation through time."""
    hidden = net.of_state.shape[1]
    of_state = np.zeros_like(net.of_state)
    back = np.zeros_like(slopes[0])
    given = np.empty((3 * hidden, *text.shape), np.float32)
    for t in reversed(range(len(text))):
        state, gates, own_new, new = kept[t]
        update, reset = gates[:hidden], gates[hidden:]
        back = back + slopes[t]
        before_new = back * (1 - update) * (1 - new * new)
        before_gates = np.vstack([back * (state - new), before_new * own_new]) * (0.25 * ((gates > 0) & (gates < 1))).astype(np.float32)
        given[:2 * hidden, t], given[2 * hidden:, t] = before_gates, before_new
        own = np.vstack([before_gates, before_new * reset])
        of_state += own @ state.T
        back = back * update + net.of_state.T @ own
    seen = text.ravel()
    return np.array([np.bincount(seen, row.ravel(), minlength=256) for row in given], dtype=np.float32), of_state


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the middle axis."""
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _label(model: LanguageModel, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _softmax(model.forward.to_labels @ left + model.backward.to_labels @ right[::-1] + model.bias[:, None])


def position_probabilities(model: LanguageModel, text: np.ndarray) -> np.ndarray:
    """Language probabilities of every byte (positions x languages x windows); ``text`` is positions x windows."""
    return _label(model, _read(model.forward, text), _read(model.backward, text[::-1]))


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = TRAINING_STEPS,
          hidden: int = HIDDEN, batch: int = 256, rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Fit the network to ``windows`` (windows x positions, uint8) and their language numbers."""
    random = np.random.default_rng(seed)

    def weights(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.3).astype(np.float32)

    def direction() -> Direction:
        return Direction(weights(3 * hidden, 256), weights(3 * hidden, hidden), weights(len(languages), hidden))

    model = LanguageModel(languages, direction(), direction(), np.zeros(len(languages), np.float32))
    means = [np.zeros_like(w) for w in model.weights()]
    squares = [np.zeros_like(w) for w in model.weights()]
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(windows), batch)
        text = np.ascontiguousarray(windows[chosen].T)
        left_kept, right_kept = [], []
        left, right = _read(model.forward, text, left_kept), _read(model.backward, text[::-1], right_kept)
        error = _label(model, left, right)
        error[:, labels[chosen], np.arange(batch)] -= 1
        counted = IS_LETTER[text]
        error *= counted[:, None, :] / np.float32(max(counted.sum(), 1))
        gradients = [error.sum(axis=(0, 2))]
        for net, states, kept, seen, slope in ((model.forward, left, left_kept, text, error),
                                               (model.backward, right, right_kept, text[::-1], error[::-1])):
            gradients += _unread(net, seen, kept, net.to_labels.T @ slope)
            gradients.append((slope @ states.transpose(0, 2, 1)).sum(axis=0))
        # Adam, slowing down over the second half.
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for weight, gradient, mean, square in zip(model.weights(), gradients, means, squares, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            weight -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text into windows, the last one filled with zero bytes; also the text's index for each window."""
    counts = np.array([-(-len(text) // WINDOW_BYTES) for text in texts], dtype=np.int64)
    padded = b"".join(text.ljust(n * WINDOW_BYTES, b"\0") for text, n in zip(texts, counts.tolist(), strict=True))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.repeat(np.arange(len(texts)), counts)


def classify(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each text; texts without a letter are undetermined with score 0."""
    windows, owners = cut_windows([text.encode("utf-8", "replace") for text in texts])
    totals = np.zeros((len(texts), len(model.languages)))
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        text = np.ascontiguousarray(windows[at:at + WINDOWS_AT_ONCE].T)
        pooled = np.einsum("tln,tn->nl", position_probabilities(model, text), IS_LETTER[text].astype(np.float32))
        np.add.at(totals, owners[at:at + WINDOWS_AT_ONCE], pooled)
    sums = totals.sum(axis=1)
    best = totals.argmax(axis=1)
    known = np.array([s > 0 and any(map(str.isalpha, text)) for s, text in zip(sums, texts, strict=True)], dtype=bool)
    scores = np.where(known, totals.max(axis=1) / np.where(sums > 0, sums, 1), 0.0)
    return [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], np.clip(scores, 0, 1)


def fit_language_model(documents: DataFrame, usable: Column) -> LanguageModel | None:
    """Train on documents with a language for which ``usable`` holds.

    Takes about DOCUMENTS_PER_LANGUAGE documents of each language (all, if it
    has fewer), chosen by a hash of doc_id, and WINDOWS_PER_DOCUMENT windows
    from all over each text.
    Returns None if there is nothing to learn from.
    """
    labelled = documents.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("lang").alias("language"))
    # One row per language; each language's share of hash values follows its number of documents.
    sizes = labelled.groupBy("language").count()
    share = F.lit(DOCUMENTS_PER_LANGUAGE * HASH_VALUES) / F.col("count")
    chosen = labelled.join(F.broadcast(sizes), "language").where(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_VALUES)) < share).drop("count")

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, language, text in batch.itertuples(index=False):
                windows, _ = cut_windows([text.encode("utf-8", "replace")])
                picked = np.random.default_rng(abs(doc_id)).permutation(len(windows))[:WINDOWS_PER_DOCUMENT]
                yield pd.DataFrame({"language": language, "text": [windows[i].tobytes() for i in picked]})

    # About DOCUMENTS_PER_LANGUAGE small rows for each language are broadcast.
    rows = (documents.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("long"), "language", "text")
            .mapInPandas(sample, "language string, text binary").toPandas())
    if rows.empty:
        return None
    rows = rows.sort_values(["language", "text"])
    languages = sorted(rows["language"].unique())
    windows = np.frombuffer(b"".join(map(bytes, rows["text"])), np.uint8).reshape(-1, WINDOW_BYTES)
    # Every language is drawn equally often.
    labels = rows["language"].map({name: n for n, name in enumerate(languages)}).to_numpy()
    share = np.bincount(labels).max()
    even = np.concatenate([np.resize(np.flatnonzero(labels == n), share) for n in range(len(languages))])
    return train(windows[even], labels[even], languages)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and lang_score to the documents, replacing columns of these names.

    Texts that are null or hold no letter, and all texts if there is no model,
    get the language ``und`` and score 0.  All other columns pass through.
    """
    kept = documents.drop("lang_pred", "lang_score")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text or "" for text in batch["text"].to_pylist()]
            named, scores = classify(model, texts) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(named, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "lang_score"])

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    return kept.mapInArrow(label, schema)
