"""Page texts and personal data.  All names, numbers and addresses here are made up for the tests."""

from __future__ import annotations

import json
import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from freight_signals.llm.pii import KINDS, Node, boost, find_personal_data, redact_documents, span_labels
from freight_signals.llm.spans import part_of, running, text_pieces, touching
from freight_signals.llm.wrappers import Wrapper, aligned, extract_main_text, main_text, page_items, template_texts, text_blocks

# The checked formats as plain patterns, and what a match must fulfil.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    return kind == "email" or (13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)


def brute_labels(text: str) -> str:
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if holds(kind, m.group()))


def test_checked_spans_match_plain_patterns(spark):
    random.seed(11)
    parts = ["a@b.cc", "x_y@d-e.org", "@", ".", " ", "-", "+1 (212) 555-0100", "4111 1111 1111 1111", "1.2.3.4", "300.1.1.1", "007", "é🙂", "\n", "12"]
    texts = ["".join(random.choices(parts, k=random.randrange(0, 14))) for _ in range(400)]
    texts += ["", "7" * 60_000, "a" * 60_000, "a.b@" * 3000, "4111111111111111 " * 500]
    docs = spark.createDataFrame([*enumerate(texts), (10_000, None)], "doc_id long, text string").withColumn("email", F.lit("x"))
    found = {r.doc_id: r.labels for r in find_personal_data(docs).select("doc_id", span_labels(KINDS).alias("labels")).collect()}
    assert found.pop(10_000) == ""
    assert [i for i, text in enumerate(texts) if found[i] != brute_labels(text)] == []


def test_proposals_with_familiar_format_are_added(spark):
    random.seed(12)
    rows = [(i, f"words before call +1 (212) 555-{random.randrange(1000, 9999)} and after") for i in range(200)]
    rows += [(i, f"the order {random.randrange(10**7, 10**8)} has 12 of them") for i in range(200, 400)]
    rows += [(500, "please call 1 (212) 555-0123 and ask")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.value for s in found[500].other] == ["1 (212) 555-0123"]
    assert all(not found[i].other for i in range(400))


def test_redaction_keeps_all_else(spark):
    rows = [(1, "🙂 mail a@b.cc, or a@b.cc!", "q"), (2, None, "q"), (3, "clean", None), (3, "clean", None), (4, "+1.2.3.4567890 x", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = redact_documents(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.spans) for r in out.collect() if r.text) == [
        (1, "🙂 mail [EMAIL], or [EMAIL]!", "q"), (3, "clean", None), (3, "clean", None), (4, "[PHONE] x", "q")]
    assert redact_documents(docs.limit(0)).count() == 0


def test_trees_learn_an_interaction():
    x = np.array([[a, b] for a in range(4) for b in range(4)])
    hits = np.where((x[:, 0] > 1) & (x[:, 1] <= 1), 9, 1)
    odds = sum(tree.of_rows(x) for tree in boost(x, hits, np.full(16, 10)))
    assert ((odds > 0) == (hits == 9)).all()
    assert Node(value=2.0).of_rows(x).tolist() == [2.0] * 16


def article(n: int, extra: str = "") -> str:
    return (f"<html><head><title>t</title><script>var t='<p>no</p>';</script></head><body><nav><li>Home<li>News</nav><!-- <p>no</p> -->"
            f"<div class='top ad'>Buy {n}</div><article><h1>Title {n}</h1><p><b>A &amp; B</b>\n  c<br>d<p>Second {n}.</p>{extra}"
            f"<section class='comments'><p>Nice {n}</p></section></article><footer>&copy; all</footer>")


def wrapper_of(pages: list[str]) -> Wrapper:
    wrapper = Wrapper()
    for page in pages:
        wrapper.add(page_items(list(text_blocks(page))))
    return wrapper


def test_article_without_its_surroundings():
    assert main_text(article(4)) == "Title 4\n\nA & B c d\n\nSecond 4."
    pages = [article(1), article(2, "<ul><li>x 2<li>y 2</ul>"), article(3), article(4)]
    wrapper = wrapper_of(pages)
    # Title and list are slots, the list only on some pages; the first paragraph is the same everywhere.
    inside = {json.loads(i.place)[-1]: (i.text is None, i.optional) for i in wrapper.items if "article" in i.place and "comments" not in i.place}
    assert inside["h1"] == (True, False) and inside["li"][1]
    assert [json.loads(place)[-1] for place, _ in template_texts(wrapper.items)] == ["p"]


def test_wrappers_of_tasks_join_like_pages():
    pages = [f"<body><div>Our paper</div><p>{'Story' * (n + 1)}<p>More {n}<p>Subscribe now" for n in range(12)]
    whole = template_texts(wrapper_of(pages).items)
    assert len(whole) == 2
    for cut in range(1, 11):
        assert template_texts(aligned(wrapper_of(pages[:cut]).items, wrapper_of(pages[cut:]).items)) == whole


@pytest.mark.parametrize(("page", "text"), [
    ("<article><p>one</p><svg class=i /><p>two</p></article>", "one\n\ntwo"),
    ("<article><svg a='>'><text>no</text></svg><p>two</p></article>", "two"),
    ("<p title=it's>one</p><p>don't stop</p>", "one\n\ndon't stop"),
    ("<p title = 'a > b' class=x>one</p>", "one"),
    ("<article class='post category-social'><p>one</p><div class='social'>no</div></article>", "one"),
])
def test_markup_that_once_lost_text(page, text):
    assert main_text(page) == text


def test_lines_of_every_article_go_and_differing_ones_stay(spark):
    page = "<article><h2>{0}</h2><p>Story {1} {2}</p><p>More {1}</p><p>Subscribe to our paper</p></article>"
    rows = [(i, "http://a.example/", page.format("Standing head" if i else "Another head", i, "x" * i)) for i in range(13)]
    # Copies of one page, and two pages, show no template.
    rows += [(20 + i, "http://b.example/", page.format("Head", 1, "x")) for i in range(5)] + [(30 + i, "http://c.example/", page.format("Head", i, "x")) for i in range(2)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)).collect()}
    for i in range(13):
        assert found[i] == f"{'Standing head' if i else 'Another head'}\n\nStory {i} {'x' * i}\n\nMore {i}".replace(" \n", "\n")
    assert found[20] == "Head\n\nStory 1 x\n\nMore 1\n\nSubscribe to our paper" and found[31].endswith("paper")


def test_template_text_without_an_article_element(spark):
    page = "<body><div class=x>Our paper</div><div class=y>Story {0}</div><div class=y>More {0}</div><div class=z>All rights</div></body>"
    rows = [(i, "http://Host.example/a", page.format(i), "x") for i in range(6)]
    rows += [(10, None, None, "x"), (11, "odd", "", None), (12, "http://host.example", "<p>alone", "x"), (12, "http://host.example", "<p>alone", "x"),
             (13, "http://long.example/", "<p>" + "word " * 100_000, "x"), (14, "http://long.example/", "a < b <", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert texts[3] == "Story 3\n\nMore 3"
    assert (texts[10], texts[11], texts[12], texts[14]) == ("", "", "alone", "a < b <")
    assert all(r.n_chars == len(r.text) for r in found)
    assert texts[13].count("word") == 100_000


def test_text_with_very_many_addresses(spark):
    n = 50_000
    rows = [(1, "é a.b@example.org, " * n), (2, "call 020 7946 0000 or +44 20 7946 0000")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(docs).select("doc_id", F.size("email").alias("n"), F.get("email", F.lit(n - 1))["start"].alias("last")).collect()}
    assert (found[1].n, found[1].last) == (n, 19 * (n - 1) + 2)
    assert redact_documents(docs.where("doc_id = 1")).first().text == "é [EMAIL], " * n


def test_span_helpers_equal_plain_loops(spark):
    rng = random.Random(8)
    rows = []
    for length in (0, 1, 5, 300):
        cuts = sorted(rng.sample(range(1000), 2 * length))
        spans = [tuple(cuts[i:i + 2]) for i in range(0, len(cuts), 2)]
        others = [(start, start + rng.randrange(1, 9)) for start in rng.choices(range(1000), k=length // 2)]
        rows.append((spans, others, "".join(rng.choices("aé🙂", k=9000))))
    table = spark.createDataFrame(rows, "spans array<struct<start:int,end:int>>, others array<struct<start:int,end:int>>, text string")
    found = table.select("spans", "others", "text", F.when(F.size("spans") > 0, touching(F.col("spans"), F.col("others"))).alias("touches"),
                         part_of(text_pieces(F.col("text")), F.lit(4000), F.lit(8192)).alias("part"),
                         running(F.transform("others", lambda o: o["end"]), lambda a, b: F.greatest(a, b)).alias("reach")).collect()
    for row in found:
        assert (row.touches or []) == [any(o.start < s.end and s.start < o.end for o in row.others) for s in row.spans]
        assert row.part == row.text[4000:8192]
        assert (row.reach or []) == list(accumulate((o.end for o in row.others), max))
