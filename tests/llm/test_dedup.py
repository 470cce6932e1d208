"""Exact and near deduplication against plain Python on small corpora, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from freight_signals.llm import simhash_dedup
from freight_signals.llm.components import components
from freight_signals.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, misra_gries
from freight_signals.llm.simhash_dedup import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates

SCHEMA = "doc_id long, text string, keep_id string, row_no int"


def corpus(spark, rows):
    """Documents with two extra columns named like result columns."""
    return spark.createDataFrame([(i, text, "x", 1) for i, text in rows], SCHEMA)


def test_longest_text_stays_then_smallest_id(spark):
    rows = [(5, "a b"), (3, "ab"), (4, "a  b"), (2, "a\tb\n"), (9, None), (8, ""), (7, " "), (6, "other")]
    found = {r.doc_id: r for r in exact_duplicates(corpus(spark, rows)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        5: (2, 4, False), 3: (2, 4, False), 4: (2, 4, False), 2: (2, 4, True),
        9: (7, 3, False), 8: (7, 3, False), 7: (7, 3, True), 6: (6, 1, True)}


def test_one_of_repeated_rows_stays(spark, scratch):
    corpus(spark, [(1, "same"), (1, "same"), (None, "same"), (2, "x" * 300_000)]).write.parquet(f"{scratch}/docs")
    kept = drop_exact_duplicates(spark.read.parquet(f"{scratch}/docs"))
    assert kept.columns == ["doc_id", "text", "keep_id", "row_no"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_other_input_splits_do_not_change_what_stays(spark, scratch, drop):
    random.seed(14)
    texts = [" ".join(f"w{random.randrange(10**6)}" for _ in range(30)) for _ in range(100)]
    corpus(spark, [*enumerate(texts), *enumerate(texts, 100)]).repartition(8).write.parquet(f"{scratch}/docs")
    kept = drop(spark.read.parquet(f"{scratch}/docs"))
    # One large split from here on, as after the loss of executors.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert sorted(r.doc_id for r in kept.collect()) == [*range(100)]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_heavy_and_light_groups_agree_with_counting(spark):
    random.seed(1)
    texts = ["hot"] * 300 + [f"t{random.randrange(150)}" for _ in range(400)]
    sizes = Counter(texts)
    # Four counters force most groups onto the ordinary path.
    found = exact_duplicates(corpus(spark, list(enumerate(texts))), counters=4).collect()
    assert len(found) == len(texts)
    assert all(r.group_size == sizes[texts[r.doc_id]] and r.keep_id == texts.index(texts[r.doc_id]) for r in found)


def test_frequent_items_survive_any_merge_order():
    items = ["a"] * 40 + [str(i) for i in range(60)]
    random.seed(2)
    random.shuffle(items)
    kept = pd.Series(dtype="int64")
    for at in range(0, 100, 7):
        kept = misra_gries(pd.concat([kept, pd.Series(items[at:at + 7]).value_counts()]).groupby(level=0).sum(), 3)
    assert len(kept) <= 3
    assert kept.idxmax() == "a"


def test_empty_table(spark):
    empty = corpus(spark, [])
    assert exact_duplicates(empty).count() == 0
    assert near_duplicates(empty).count() == 0


def test_fingerprint_by_its_definition():
    text = "The  CAT sat\ton the MAT É the cat sat on"
    words = "the cat sat on the mat É the cat sat on".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == expected
    assert fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(" \n") == 0


def brute_components(bits: list[int], distance: int) -> list[int]:
    root = list(range(len(bits)))
    for _ in bits:
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if (a ^ b).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize("distance", [3, 4])
def test_no_link_is_missed(spark, distance):
    random.seed(3)
    centres = [random.getrandbits(64) for _ in range(12)] + [0]
    bits = {c ^ sum(1 << b for b in random.sample(range(64), random.randrange(8))) for c in centres for _ in range(7)}
    bits = list(bits)
    rows = spark.createDataFrame([(i, int(np.uint64(b).astype(np.int64))) for i, b in enumerate(bits)], "node long, bits long")
    joined = {r.node: r.component_id for r in components(fingerprint_links(rows, distance)).collect()}
    assert [joined.get(i, i) for i in range(len(bits))] == brute_components(bits, distance)


def test_odd_distance_links_through_the_nearer_fingerprint(spark):
    b = 0x0123456789ABCDEF
    c = b ^ 0b111
    bits = [b ^ 1 << 20, c ^ 1 << 30, b, c]
    links = fingerprint_links(spark.createDataFrame([*enumerate(bits)], "node long, bits long"), 3)
    assert {r.node: r.component_id for r in components(links).collect()} == {1: 0, 2: 0, 3: 0}


def test_crowded_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "MOST_VARIANTS", 30_000)
    random.seed(15)
    centre = random.getrandbits(63)
    bits = list({centre ^ sum(1 << b for b in random.sample(range(63), 3)) for _ in range(150)})
    rows = spark.createDataFrame([*enumerate(bits)], "node long, bits long")
    masks = simhash_dedup._masks(64, 2)
    held = Counter()
    for r in simhash_dedup._dealt(rows, 4, 2).collect():
        held[r.lead, r.bucket] += int(((np.uint64(r.bits) ^ masks) >> np.uint64(64 - r.lead) == r.bucket).sum())
    assert max(held.values()) <= 30_000
    assert sum(held.values()) == len(bits) * len(masks)
    joined = {r.node: r.component_id for r in components(fingerprint_links(rows, 4)).collect()}
    assert [joined.get(i, i) for i in range(len(bits))] == brute_components(bits, 4)


def test_near_copies_meet_and_others_do_not(spark):
    random.seed(4)
    long = [f"w{random.randrange(10**6)}" for _ in range(3000)]
    near = [*long[:1500], "changed", *long[1501:]]
    rows = [(11, " ".join(long)), (12, " ".join(near)), (13, " ".join(reversed(long))), (14, None), (15, ""), (None, " ".join(long))]
    found = {r.doc_id: r for r in near_duplicates(corpus(spark, rows)).collect()}
    assert {i: r.component_id for i, r in found.items()} == {11: 11, 12: 11, 13: 13, 14: 14, 15: 14, None: None}
    assert found[14].fingerprint == "0" * 16


def test_components_of_chains_hubs_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(501, 900)]
    links = spark.createDataFrame([*chain, *hub, (7, 7), (9, 8), (9, 8)], "node long, other long")
    found = {r.node: r.component_id for r in components(links).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 900)} | {9: 8}


def test_columns_of_any_name_are_kept(spark):
    documents = spark.createDataFrame([(1, "same text", 7, 8), (2, "same text", 7, 8), (3, "other", 9, None)], "doc_id long, text string, _row_no int, _row_no_ int")
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        kept = drop(documents)
        assert kept.columns == documents.columns
        assert sorted(tuple(r) for r in kept.collect()) == [(1, "same text", 7, 8), (3, "other", 9, None)]
