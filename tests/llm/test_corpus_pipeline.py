"""The corpus pipeline on a small corpus.  Its personal data is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, scratch):
    random.seed(13)

    def text(words: int) -> str:
        return " ".join("".join(random.choices(["th", "er", "ing", "ou", "an"], k=3)) for _ in range(words))

    long = text(2000)
    rows = [(i, text(50), "en" if i % 3 else None, "s", 1) for i in range(40)]
    rows += [(100, long, "en", "s", 1), (101, long.replace(" ", "\n"), "en", "s", 1), (102, long + " more", "en", "s", 1),
             (103, "12 !?", "en", "s", 1), (104, None, None, None, None), (105, "write to me@mail.example " + text(50), "en", "s", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(40), 100, 105}
    assert kept[105].text.startswith("write to [EMAIL] ")
    assert all(r.lang == "en" and r.n_chars == len(r.text) for r in kept.values())
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.select(F.countDistinct("doc_id")).first()[0] == len(kept)


def test_texts_stay_without_any_known_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "слово", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]
