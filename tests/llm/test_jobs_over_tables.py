"""Corpus jobs as they run over a folder of tables: folds, result columns and plain recomputation."""

from __future__ import annotations

import itertools
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from freight_signals.llm import queries


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def in_fold(folds: int, number: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == number


def assert_same_predictions(found, other, prediction: str) -> None:
    assert found.keys() == other.keys()
    for doc_id, row in found.items():
        assert row[prediction] == other[doc_id][prediction]
        assert row["score"] == pytest.approx(other[doc_id]["score"], abs=1e-6) and 0 <= row["score"] <= 1


def test_held_out_languages_and_sources_teach_nothing(spark, sf0001, scratch):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made-up languages and sources, to show that these are never looked at.
    documents.withColumn("lang", F.when(in_fold(5, 0), "zz").otherwise(F.col("lang"))).withColumn("source", F.lit("elsewhere")).write.parquet(
        f"{scratch}/documents.parquet")
    found, other = ({row["doc_id"]: row for row in queries.language_id(spark, folder).collect()} for folder in (sf0001, scratch))
    assert_same_predictions(found, other, "lang_pred")
    assert len(found) == documents.count()
    assert all(row["held_out"] == (fold(doc_id, 5) == 0) for doc_id, row in found.items())
    learned = {row["lang"] for row in documents.where(~in_fold(5, 0)).select("lang").distinct().collect()}
    assert {row["lang_pred"] for row in found.values()} <= learned | {"und"}


def test_held_out_labels_teach_nothing(spark, sf0001, scratch):
    documents, labels = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels"))
    documents.withColumn("lang", F.lit("zz")).withColumn("source", F.lit("elsewhere")).write.parquet(f"{scratch}/documents.parquet")
    # Labels of the held-out fold turned round for the test.
    labels.withColumn("quality", F.when(in_fold(3, 1), 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(f"{scratch}/labels.parquet")
    found, other = ({row["doc_id"]: row for row in queries.quality_scores(spark, folder).collect()} for folder in (sf0001, scratch))
    assert_same_predictions(found, other, "predicted")
    assert len(found) == documents.count()
    for doc_id, row in found.items():
        assert (row["held_out"], row["predicted"]) == (fold(doc_id, 3) == 1, int(row["score"] >= 0.5))


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda run: run[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_near_duplicates_against_all_pairs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    marks = {row["doc_id"]: fingerprint(row["text"]) for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    component = {doc_id: doc_id for doc_id in marks}
    for a, b in itertools.combinations(sorted(marks), 2):
        if (marks[a] ^ marks[b]).bit_count() <= 4 and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {doc_id: low if of == high else of for doc_id, of in component.items()}
    found = queries.simhash_dedup(spark, folder).collect()
    assert {(row["doc_id"], row["fingerprint"], row["component_id"]) for row in found} == {
        (doc_id, f"{mark:016x}", component[doc_id]) for doc_id, mark in marks.items()}


def test_nearest_vectors_of_every_twentieth(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    vectors = {row["vec_id"]: np.array(row["embedding"], float) for row in rows if row["embedding"] and None not in row["embedding"]}
    vectors = {vec_id: vector for vec_id, vector in vectors.items() if np.isfinite(vector).all() and vector.any()}
    found: dict[int, list] = {}
    for row in queries.nearest_vectors(spark, sf0001).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row)
    assert found.keys() == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    hits = []
    for query, near in found.items():
        scores = {other: float(vectors[query] @ vector) for other, vector in vectors.items() if other != query}
        best = sorted(scores, key=lambda other: (-scores[other], other))[:20]
        assert [row["rank"] for row in near] == list(range(1, len(best) + 1))
        assert all(row["score"] == pytest.approx(scores[row["vec_id"]], rel=1e-12) for row in near)
        hits += [row["vec_id"] in best for row in near]
    assert np.mean(hits) >= 0.9
