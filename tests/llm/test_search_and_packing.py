"""Nearest vectors and packing against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from freight_signals.llm import hnsw
from freight_signals.llm.hnsw import nearest_neighbours
from freight_signals.llm.packing import PERMITTED_LENGTHS, pack_documents, pack_lengths, sequence_cost

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_nearest(rows: dict[int, list[float]], query: int, nearest: int) -> list[tuple[int, float]]:
    scores = [(-math.fsum(a * b for a, b in zip(rows[query], other, strict=True)), i) for i, other in rows.items() if i != query]
    return [(i, -score) for score, i in sorted(scores)[:nearest]]


def test_small_tables_are_searched_exactly(spark):
    random = np.random.default_rng(8)
    rows = {i: random.integers(-3, 4, 5).astype(float).tolist() for i in range(60)} | {100 + i: [3.0] * 5 for i in range(30)}
    rows = {i: v for i, v in rows.items() if any(v)}
    odd = [(200, None), (201, []), (202, [0.0] * 5), (203, [1.0, None, 1.0, 1.0, 1.0]), (204, [float("nan")] * 5), (205, [float("inf")] * 5), (None, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows.items(), *odd, (100, rows[100])]], SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") % 10 == 0, nearest=7).orderBy("query_id", "rank").collect()
    expected = [(q, n + 1, i, s) for q in sorted(rows) if q % 10 == 0 for n, (i, s) in enumerate(brute_nearest(rows, q, 7))]
    assert [tuple(r) for r in found] == expected


def test_fewer_candidates_than_asked_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.5, 0.0], "x"), (2, [1.0, 1.0, 1.0], "x")], SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 0.5)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(hnsw, "SHARD_VECTORS", 1500)
    random = np.random.default_rng(9)
    values = random.standard_normal((3000, 24)).astype(np.float32) * random.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values.tolist())], SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, nearest=20).collect()
    best = np.argsort(-(values[::50].astype(float) @ values.T.astype(float) - 1e9 * (np.arange(3000) == np.arange(0, 3000, 50)[:, None])), axis=1)[:, :20]
    hits = sum(r.vec_id in best[r.query_id // 50] for r in found)
    assert len(found) == best.size
    assert hits / best.size >= 0.9


def test_width_is_fitted_to_vectors_without_structure(spark):
    # A full shard of Gaussian vectors, which the least width searches too narrowly.
    values = np.random.default_rng(12).standard_normal((hnsw.SHARD_VECTORS, 64)).astype(np.float32)
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values.tolist())], SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0, nearest=20).collect()
    products = values[::100].astype(float) @ values.T.astype(float)
    products[np.arange(len(products)), np.arange(0, len(values), 100)] = -np.inf
    best = np.argsort(-products, axis=1)[:, :20]
    assert len(found) == best.size
    assert sum(r.vec_id in best[r.query_id // 100] for r in found) / best.size >= 0.9


def test_packed_sequences_hold_every_piece_once():
    random = np.random.default_rng(10)
    lengths = np.minimum(random.lognormal(6, 1.2, 3000).astype(int), PERMITTED_LENGTHS[-1])
    places, offsets, sizes = pack_lengths(lengths)
    order = np.lexsort((offsets, places))
    for place in range(len(sizes)):
        inside = order[places[order] == place]
        assert offsets[inside].tolist() == [0, *np.cumsum(lengths[inside])[:-1]]
        content = lengths[inside].sum()
        # No shorter permitted length would do.
        assert sizes[place] == min(size for size in PERMITTED_LENGTHS if size >= content)
    assert lengths.sum() / sizes.sum() > 0.98


def test_new_sequences_take_the_cheapest_length():
    cheapest = min(PERMITTED_LENGTHS, key=lambda size: sequence_cost(size) / size)
    _, _, sizes = pack_lengths([64] * 10_000)
    assert (sizes[:-1] == cheapest).all()


def test_long_and_empty_documents(spark):
    rows = [(1, 20_000), (2, 0), (3, None), (4, 8192), (4, 8192), (None, 5)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long").withColumn("piece", F.lit("x"))).collect()
    assert [(r.piece, r.first_token, r.n_tokens) for r in sorted(found, key=lambda r: r.piece) if r.doc_id == 1] == [
        (0, 0, 8192), (1, 8192, 8192), (2, 16384, 3616)]
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found if r.doc_id != 1) == [(0, 5), (2, 0), (3, 0), (4, 8192), (4, 8192)]
    assert pack_documents(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
