"""Text quality scores from document statistics.

Random Fourier features (Rahimi and Recht, 2007) turn ridge regression on a
few statistics of each text into an approximate Gaussian-kernel machine.  The
normal equations are sums over labelled rows, so each partition adds up its
own and only these sums are combined.  Isotonic regression on labelled rows
that the fit has not seen turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import numbered, stored, text_or_empty

STATISTICS = ("log_words", "word_length", "distinct_words", "repeated_next", "longest_word", "upper", "digits", "marks", "symbols",
              "space", "line_ends", "beyond_ascii", "sentence_ends", "short_lines")
FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
# Partial sums of the normal equations, each about half a megabyte, that reach the driver.
PARTIAL_SUMS = 32
CALIBRATION_BINS = 500


def _byte_classes() -> np.ndarray:
    """One row per byte: upper-case letter, digit, punctuation, other symbol, space, line end, beyond ASCII, sentence end."""
    table = np.zeros((256, 8))
    for column, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?,.;:'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~",
                                      b" \t", b"\n\r", bytes(range(128, 256)), b".!?")):
        table[list(members), column] = 1
    return table


BYTE_CLASSES = _byte_classes()


def text_statistics(text: str) -> list[float]:
    """The values named in STATISTICS for one whole text."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = max(len(words), 1)
    length = max(len(raw), 1)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ BYTE_CLASSES / length
    lengths = list(map(len, words)) or [0]
    lines = raw.split(b"\n")
    return [np.log1p(len(words)), sum(lengths) / n, len(set(words)) / np.sqrt(n), sum(map(bytes.__eq__, words, words[1:])) / n,
            np.log1p(max(lengths)), *shares[:7], shares[7] * length / n, sum(len(line) < 40 for line in lines) / len(lines)]


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, row_no and the statistics of every whole text; null texts count as empty."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row_no": batch["row_no"], "x": list(map(text_statistics, batch["text"]))})

    rows = numbered(documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")), "row_no")
    return rows.mapInPandas(measure, "doc_id long, row_no long, x array<double>")


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    # Calibration: probability by raw score, both rising.
    raw: np.ndarray
    probability: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        near = np.clip((x - self.mean) / self.scale, -6, 6)
        waves = np.cos(near @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(x), self.raw, self.probability)


def rising_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Isotonic regression: the closest rising sequence, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value2, weight2, n2 = blocks.pop()
            value1, weight1, n1 = blocks.pop()
            total = weight1 + weight2
            blocks.append([(value1 * weight1 + value2 * weight2) / total, total, n1 + n2])
    return np.concatenate([np.full(int(n), value) for value, _, n in blocks])


def _normal_equations(labelled: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum of the outer products of features and (features, label) over all labelled rows."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["x"]))
                total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    partial = labelled.select("x", "label").coalesce(PARTIAL_SUMS).mapInPandas(add_up, "total binary").collect()
    return sum((np.frombuffer(row["total"]).reshape(FEATURES + 1, FEATURES + 2) for row in partial),
               np.zeros((FEATURES + 1, FEATURES + 2)))


def fit_quality_model(statistics: DataFrame, labels: DataFrame, fit_on: Column, calibrate_on: Column) -> QualityModel | None:
    """Learn ``labels.quality`` (0 or 1) from the rows of two disjoint conditions on doc_id.

    All rows of the first enter the fit, all rows of the second the
    calibration.  Returns None without labelled rows of both.
    """
    marks = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").cast("double").alias("label"))
    labelled = stored(statistics.join(marks, "doc_id").select("x", "label", fit_on.alias("fits"), calibrate_on.alias("calibrates")))
    fitted, held = labelled.where("fits"), labelled.where("calibrates")
    moments = fitted.agg(F.count(F.lit(1)), *(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS)))).first()
    if not moments[0] or held.isEmpty():
        return None
    random = np.random.default_rng(11)
    means, spreads = np.split(np.array(moments[1:], dtype=float), 2)
    model = QualityModel(means, np.maximum(spreads, 1e-6), random.standard_normal((len(STATISTICS), FEATURES)) / KERNEL_WIDTH,
                         random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    sums = _normal_equations(fitted, model)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * moments[0] / FEATURES * np.eye(FEATURES + 1), sums[:, -1])

    @F.pandas_udf("long")
    def bin_of(x: pd.Series) -> pd.Series:
        return pd.Series(np.clip(model.raw_scores(np.stack(x)) * CALIBRATION_BINS, -CALIBRATION_BINS, 2 * CALIBRATION_BINS).astype("int64"))

    bins = held.select(bin_of("x").alias("bin"), "label").groupBy("bin").agg(F.avg("label"), F.count(F.lit(1))).orderBy("bin").collect()
    at, share, count = (np.array(column, dtype=float) for column in zip(*bins, strict=True))
    model.raw, model.probability = (at + 0.5) / CALIBRATION_BINS, np.clip(rising_fit(share, count), 0, 1)
    return model


def score_quality(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add score (0 to 1) to the rows of document_statistics; 0.5 for all without a model."""

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(x)) if len(x) else [], dtype="float64")

    return statistics.select("doc_id", "row_no", (score("x") if model else F.lit(0.5)).alias("score"))
