"""Language, quality, token and piece operators: held-out accuracy, brute force and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from freight_signals.llm import merge_dropout
from freight_signals.llm.language_id import fit_language_model, identify_languages
from freight_signals.llm.merge_dropout import PieceCoder, encode_documents
from freight_signals.llm.quality import STATISTICS, document_statistics, fit_quality_model, rising_fit, score_quality
from freight_signals.llm.token_counts import PieceCounter, build_automaton, token_counts

SYLLABLES = {"aa": "the ing and ould".split(), "bb": "çais ère eaux que".split(), "cc": "über schen ung ß".split()}
ODD_TEXTS = ["", "  a b ", "a\nb\tc  \n d", "ﬁ １ é́", "🙂 ok\x00", "x" * 500 + "the" * 60, " ", "日本語のテキスト" * 20, "a▁b ▁ c", "12 !?"]


def prose(language: str, words: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES[language], k=random.randrange(1, 4))) for _ in range(words))


def test_languages_of_held_out_documents(spark):
    random.seed(5)
    rows = [(i, prose(lang, random.randrange(5, 80)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    odd = [(1000, None, "aa"), (1001, "12 !?", "aa"), (1002, "the ing " * 30_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("lang_pred", F.lit(3))
    model = fit_language_model(docs, F.col("doc_id") % 5 != 0)
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    held = [r for r in found.values() if r.doc_id % 5 == 0 and r.doc_id < 1000]
    assert np.mean([r.lang_pred == r.lang for r in held]) >= 0.95
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und", "und", "aa"]
    assert all(0 <= r.lang_score <= 1 for r in found.values())
    untrained = identify_languages(docs, fit_language_model(docs, F.lit(False)))
    assert untrained.select("lang_pred").distinct().collect() == [("und",)]


def greedy_count(vocabulary: set[bytes], text: str) -> int:
    count = 0
    for word in text.encode().split():
        rest = b" " + word
        while rest:
            size = next(n for n in range(len(rest), 0, -1) if n == 1 or rest[:n] in vocabulary)
            rest, count = rest[size:], count + 1
    return count


def test_piece_counts_match_greedy_cutting():
    random.seed(6)
    vocabulary = {"".join(random.choices("ab c", k=random.randrange(1, 7))).encode() for _ in range(80)}
    usable = {piece for piece in vocabulary if b" " not in piece[1:]}
    counter = PieceCounter(build_automaton(vocabulary))
    for _ in range(300):
        text = "".join(random.choices("abc é", k=random.randrange(0, 60)))
        assert counter.count(text) == greedy_count(usable, text)


def test_token_counts_keep_other_columns(spark):
    docs = spark.createDataFrame([(None, "a b", "x"), (2**60 + 1, None, None), (3, "", "y")], "doc_id long, text string, n_tokens string")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in token_counts(docs).collect()) == [(0, 2), (3, 0), (2**60 + 1, 0)]
    assert token_counts(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.MODEL_FILE), "rb") as file:
        return file.read()


def test_without_dropout_pieces_are_those_of_the_library(piece_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    texts = [text for text in ODD_TEXTS if "▁" not in text]
    assert [ids.tolist() for ids in PieceCoder(piece_model, 0).encode(texts, [0] * len(texts))] == [library.encode(t) for t in texts]


def test_dropout_varies_pieces_and_stays_lossless(piece_model):
    coder = PieceCoder(piece_model, 0.3)
    texts = ODD_TEXTS + ["international understanding"] * 4
    ids = coder.encode(texts, [0] * len(ODD_TEXTS) + [0, 1, 2, 3])
    assert [coder.decode(i.tolist()) for i in ids] == texts
    assert len({tuple(i.tolist()) for i in ids[-4:]}) > 1
    again = PieceCoder(piece_model, 0.3).encode(texts, [0] * len(ODD_TEXTS) + [0, 1, 2, 3])
    assert all(np.array_equal(a, b) for a, b in zip(ids, again, strict=True))


def test_every_occurrence_is_cut_anew(piece_model):
    whole = PieceCoder(piece_model, 0).encode([" a"], [0])[0]
    coder = PieceCoder(piece_model, 0.1)
    # A single merge joins the space and the letter; it is skipped in a tenth of all places.
    skipped = [len(ids) - 4000 for ids in coder.encode(["a" + " a" * 3999] * 6, [*range(6)])]
    assert len(whole) == 2 and all(300 < n < 500 for n in skipped)
    word = coder.encode(["understanding"] * 3000, [*range(3000)])
    assert len({tuple(ids.tolist()) for ids in word}) > 20


def test_both_agendas_merge_alike(piece_model, monkeypatch):
    texts = [prose("aa", 40), prose("cc", 40), *ODD_TEXTS]
    in_step = PieceCoder(piece_model, 0.2).encode(texts, [1] * len(texts))
    monkeypatch.setattr(merge_dropout, "STEP_LENGTH", 0)
    by_queue = PieceCoder(piece_model, 0.2).encode(texts, [1] * len(texts))
    assert all(np.array_equal(a, b) for a, b in zip(in_step, by_queue, strict=True))


def test_encoded_documents(spark):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (99, None), (99, None)], "doc_id long, text string").withColumn("pieces", F.lit(0))
    found = encode_documents(docs).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    assert all(r.lossless for r in found)
    assert all(r.pieces == [] for r in found if r.doc_id in (0, 99))
    assert encode_documents(docs.limit(0)).count() == 0


def test_quality_of_held_out_documents(spark):
    random.seed(7)
    rows, labels = [], []
    for i in range(600):
        good = random.random() < 0.7
        text = prose("aa", 60)
        rows.append((i, text if good else " ".join([text.split()[0]] * 50) if i % 2 else text.upper() + "!!!"))
        labels.append((i, int(good)))
    rows += [(1000, None), (1001, ""), (1002, "word " * 50_000), (1000, None)]
    statistics = document_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    marks = spark.createDataFrame([*labels, (None, 1), (1000, None)], "doc_id long, quality int")
    fold = F.col("doc_id") % 3
    model = fit_quality_model(statistics, marks, fold == 0, fold == 2)
    scores = {r.doc_id: r.score for r in score_quality(statistics, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(good) for i, good in labels if i % 3 == 1]) >= 0.95
    assert all(0 <= score <= 1 for score in scores.values())
    assert len(scores) == 603
    assert fit_quality_model(statistics, marks.limit(0), fold == 0, fold == 2) is None
    assert {r.score for r in score_quality(statistics, None).collect()} == {0.5}


def test_statistics_and_rising_fit():
    from freight_signals.llm.quality import text_statistics
    assert len(text_statistics("Ab ab. 1\n")) == len(STATISTICS) == len(text_statistics(""))
    assert rising_fit(np.array([1.0, 3.0, 2.0, 0.0, 5.0]), np.array([1.0, 1, 1, 2, 1])).tolist() == [1.0, 1.25, 1.25, 1.25, 5.0]
