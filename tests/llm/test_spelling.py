"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from freight_signals.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(documents: list[tuple], one_in: int) -> dict:
    seen: Counter = Counter()
    for doc_id, text, *_ in documents:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % one_in == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            seen[run] += 1
    words = {word: n for word, n in seen.items() if len(word) >= 7 and n >= 2}
    near = {word: sorted((other for other in words if one_edit(word, other)), key=lambda o: (-words[o], o)) for word in words}
    form = {word: others[0] for word, others in near.items() if others and words[others[0]] >= 10 * words[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {word: (form.get(word), root(word), n, len(near[word]), words[form[word]] if word in form else None)
            for word, n in words.items()}


def test_variants_equal_plain_comparison(spark):
    rng = random.Random(5)
    # Invented words over few letters, so that many are one edit apart, in frequencies that form chains.
    words = ["".join(rng.choices("abcÀéÿ", k=rng.choice((7, 7, 8, 9)))) for _ in range(60)]
    chain = ["harbour" + "s" * i for i in range(3)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(20)]
    texts += [" ".join([chain[0]] * 300 + [chain[1]] * 12)] * 9 + [chain[2]] * 8 + ["HARBOURİ Harbours, harbour-master x" + "y" * 5000, None, "", "1 2"]
    documents = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, texts[0], None, None)] * 2
    found = spelling_variants(spark.createDataFrame(documents, SCHEMA), one_in=5)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    expected = plain_variants(documents, 5)
    assert {r.word: tuple(r[1:]) for r in rows} == expected
    assert len(rows) == len(expected) > 100
    assert any(form and root != form for form, root, *_ in expected.values())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None, None, None)], SCHEMA)).count() == 0
