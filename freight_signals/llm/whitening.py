"""Whitening of embeddings: leading principal components with unit variance.

Vectors are rounded down to whole steps, so equal ones can be grouped.  The
covariance is fitted to the distinct vectors, each weighted by one or by its number
of copies, and each distinct vector is whitened once, however many rows have it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import stored

STEPS = 256
COMPONENTS = 4
# Vectors with more than this share of all rows are joined by broadcast; so there are fewer than 1 / share of them.
HEAVY_SHARE = 1 / 1024
_LONGEST = 2**63 - 1


def whole_steps(vector: Column, steps: int = STEPS) -> Column:
    """The vector with each entry as a whole number of steps; null if an entry is null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if len(batch):
            yield batch, batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def _summed(rows: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray:
    """Sum of the matrices that ``part`` makes of each partition, added up by place on the executors."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = part(batches)
        if matrix is not None:
            i, j = np.indices(matrix.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(matrix.ravel())], ["i", "j", "v"])

    total = rows.mapInArrow(places, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    matrix = np.zeros((int(total["i"].max()) + 1, int(total["j"].max()) + 1)) if len(total) else np.zeros((0, 0))
    matrix[total["i"], total["j"]] = total["v"]
    return matrix


@dataclass
class Whitening:
    """A fitted whitening: total weight, exact weighted sums, and per component its direction and variance."""

    weight: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.weight for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates on each component over its standard deviation; NaN for a component without variance."""
        scale = np.where(self.variances > 0, np.sqrt(np.maximum(self.variances, 0)), np.nan)
        return self.centred(x) @ self.directions / scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of weight * x from the sums; None beyond 64 bits."""
        widest = int(np.abs(x).max(initial=0)) * self.weight + max(map(abs, self.sums), default=0)
        kind = np.int64 if widest * widest * x.shape[1] <= _LONGEST else object
        gaps = x.astype(kind) * self.weight - np.array(self.sums, dtype=kind)
        return [int(d) if d <= _LONGEST else None for d in (gaps * gaps).sum(axis=1)]


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to distinct vectors ``x`` with whole-number weights ``w``; None without vectors."""
    totals = distinct.select("w", F.posexplode("x").alias("place", "c")).groupBy("place").agg(
        F.sum("w").alias("weight"), F.sum(F.col("c").cast("decimal(19,0)") * F.col("w")).alias("s")).orderBy("place").collect()
    if not totals:
        return None
    model = Whitening(totals[0]["weight"], [int(row["s"]) for row in totals], np.zeros((0, 0)), np.zeros(0), 0.0)

    def scatter(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch, x in _matrices(batches):
            gaps = model.centred(x)
            product = (gaps * batch["w"].to_numpy()[:, None]).T @ gaps
            total = product if total is None else total + product
        return total

    covariance = _summed(distinct, scatter) / model.weight
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    # Rounding leaves directions without variance a tiny one.
    noise = np.abs(variances).max() * len(variances) * np.finfo(float).eps
    model.directions, model.trace = directions[:, order], float(np.trace(covariance))
    model.variances = np.where(variances[order] > noise, variances[order], 0.0)
    return model


def _identity_error(whitened: DataFrame, weight: int) -> float | None:
    """Largest entry by which the weighted covariance of the whitened vectors misses the identity."""
    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            if len(batch):
                z = batch["z"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                z = np.column_stack([z[:, np.isfinite(z).all(axis=0)], np.ones(len(z))])
                product = (z * batch["w"].to_numpy()[:, None]).T @ z
                total = product if total is None else total + product
        return total

    found = _summed(whitened, moments) / weight
    mean, second = found[-1:, :-1], found[:-1, :-1]
    return float(np.abs(second - mean.T @ mean - np.eye(len(second))).max()) if len(second) else None


def _rejoined(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """Rows with what was computed for their vector; vectors with very many rows don't meet in one task."""
    total = distinct.agg(F.sum("copies")).first()[0] or 0
    heavy = F.col("copies") > total * HEAVY_SHARE
    few = F.broadcast(distinct.where(heavy))
    rest = rows.join(F.broadcast(distinct.where(heavy).select("x")), "x", "left_anti")
    return rows.join(few, "x").unionByName(rest.join(distinct.where(~heavy), "x"))


def whiten_vectors(vectors: DataFrame, vector: str, keep: list[str], components: int = COMPONENTS, by_copies: bool = False) -> DataFrame:
    """Whitened coordinates of every row, one row per component.

    The covariance is fitted to the distinct vectors in whole steps, each
    weighted by one or, with ``by_copies``, by its number of rows.  Returns the
    columns ``keep`` and component (from 1), n (total weight), deviation (exact
    squared distance of n * x from the sums), whitened, explained (share of the
    variance) and identity_error (how far the covariance of the whitened vectors
    is from the identity).  Rows whose vector is null, empty, or holds null or
    non-finite entries are left out, and so are vectors of another length than
    most.  A component without variance has null coordinates.
    """
    stepped = stored(vectors.select(*keep, whole_steps(F.col(vector)).alias("x")).where(F.size("x") > 0))
    lengths = stepped.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = stepped.where(F.size("x") == (lengths["length"] if lengths else 0))
    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn("w", F.col("copies") if by_copies else F.lit(1).cast("long")))
    model = fit_whitening(distinct, components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            yield pa.RecordBatch.from_arrays([
                batch["x"], batch["copies"], batch["w"], pa.array(model.deviations(x), pa.int64()),
                pa.array(list(model.whiten(x)), pa.list_(pa.float64()))], ["x", "copies", "w", "deviation", "z"])

    whitened = stored(distinct.mapInArrow(whiten, "x array<long>, copies long, w long, deviation long, z array<double>"))
    error = _identity_error(whitened, model.weight) if model else None
    shares = [float(v / model.trace) if model.trace else None for v in model.variances] if model else []
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return _rejoined(rows, whitened.select("x", "copies", "deviation", "z")).select(*keep, "deviation", F.posexplode("z").alias("place", "z")).select(
        *keep, (F.col("place") + 1).alias("component"), F.lit(model.weight if model else 0).cast("long").alias("n"), "deviation",
        F.when(~F.isnan("z"), F.col("z")).alias("whitened"), F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
