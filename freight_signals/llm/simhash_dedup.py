"""Near-duplicate detection by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most 2r bits have a value in common that
differs from each in at most r bits.  So every distinct fingerprint stands for
all its variants within r bits, and variants that meet show the links.

The variants are dealt to buckets by their leading bits.  Only the fingerprint
travels, once for each bucket in which it has variants (56 for 10 leading bits
instead of 2,081 variants); the bucket's task lays out the variants that fall
into it.  The number of leading bits grows with the number of fingerprints, so
a bucket keeps its size on average, and buckets that many close fingerprints
fill are split by further bits until each fits.  Fingerprints that meet are
linked to one of them, never to each other in pairs, and each bucket returns at
most one link per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import beside_column, numbered, stored, stored_numbered, text_or_empty
from freight_signals.llm.components import components, local_roots

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Variants that a bucket should hold on average: 8 bytes each.
BUCKET_VARIANTS = 500_000
# A bucket with more variants is split by so many further bits.
MOST_VARIANTS = 4_000_000
SPLIT_BITS = 6
HASHES_AT_ONCE = 65_536


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, each counted as often as it occurs."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [chars + gaps for gaps, chars in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends)]
    spans = list(zip(starts, ends[min(shingle_words, len(words)) - 1:]))
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans[at:at + HASHES_AT_ONCE]])
        # Digests are big-endian, so the columns run from bit 63 down to bit 0.
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row_no and the fingerprint (as a signed long) of every document, numbered in _row_no."""

    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(text, shingle_words) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row_no": batch["row_no"], "bits": values.view(np.int64)})

    rows = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"), F.col("_row_no").alias("row_no"))
    return rows.mapInPandas(of_batch, "doc_id long, row_no long, bits long")


def _masks(width: int, radius: int) -> np.ndarray:
    """All values of ``width`` bits with at most ``radius`` of them set."""
    return np.array([sum(1 << bit for bit in chosen) for size in range(radius + 1)
                     for chosen in combinations(range(width), size)], dtype=np.uint64)


def _colliding(bits: np.ndarray, bucket: int, lead: int, masks: np.ndarray, leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variants in this bucket that more than one fingerprint has, with the fingerprints' indexes."""
    away = (bits >> np.uint64(64 - lead)) ^ np.uint64(bucket)
    variants, owners = [], []
    for difference in np.unique(away):
        members = np.flatnonzero(away == difference)
        variants.append((bits[members][:, None] ^ masks[leads == difference][None, :]).ravel())
        owners.append(np.repeat(members, int((leads == difference).sum())))
    all_variants, all_owners = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(all_variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return shared, all_owners[:0]
    at = np.minimum(np.searchsorted(shared, all_variants), len(shared) - 1)
    met = shared[at] == all_variants
    return all_variants[met], all_owners[met]


def _dealt(distinct: DataFrame, lead: int, radius: int) -> DataFrame:
    """node, bits, lead and bucket: each fingerprint once for every bucket of ``lead`` leading bits in which it has variants."""

    def away(bucket: Column) -> Column:
        return F.bit_count(F.shiftrightunsigned("bits", 64 - lead).bitwiseXOR(bucket))

    def steps(width: int) -> Column:
        return F.array(*map(F.lit, _masks(width, radius).astype(np.int64).tolist()))

    prefix = F.shiftrightunsigned("bits", 64 - lead)
    rows = distinct.select("node", "bits", F.explode(F.transform(steps(lead), prefix.bitwiseXOR)).alias("bucket"))
    fitting = []
    while lead + SPLIT_BITS < 64:
        variants = F.array(*(F.lit(sum(comb(64 - lead, size) for size in range(radius - taken + 1))) for taken in range(radius + 1)))
        crowded = stored(rows.groupBy("bucket").agg(F.sum(F.get(variants, away(F.col("bucket")))).alias("held"))
                         .where(F.col("held") > MOST_VARIANTS).select("bucket"))
        if crowded.isEmpty():
            break
        fitting.append(rows.join(F.broadcast(crowded), "bucket", "left_anti").select("node", "bits", F.lit(lead).alias("lead"), "bucket"))
        lead += SPLIT_BITS
        next_bits = F.shiftrightunsigned("bits", 64 - lead).bitwiseAND(F.lit((1 << SPLIT_BITS) - 1))
        inner = F.transform(steps(SPLIT_BITS), lambda step: F.shiftleft("bucket", SPLIT_BITS).bitwiseOR(next_bits.bitwiseXOR(step)))
        rows = rows.join(F.broadcast(crowded), "bucket", "left_semi").select(
            "node", "bits", F.explode(F.filter(inner, lambda bucket: away(bucket) <= radius)).alias("bucket"))
    return reduce(DataFrame.unionByName, [*fitting, rows.select("node", "bits", F.lit(lead).alias("lead"), "bucket")])


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (node, other) that join all fingerprints within ``max_distance`` bits into components.

    ``distinct`` has one row per fingerprint: node and bits.
    """
    radius = (max_distance + 1) // 2
    masks = _masks(64, radius)
    needed = distinct.count() * len(masks) / BUCKET_VARIANTS
    lead = int(np.clip(np.ceil(np.log2(max(needed, 1))), 4, 30))

    def within(bucket_rows: pd.DataFrame) -> pd.DataFrame:
        rows = bucket_rows.sort_values("node")
        nodes, bits = rows["node"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
        width = int(rows["lead"].iloc[0])
        variants, owners = _colliding(bits, int(rows["bucket"].iloc[0]), width, masks, masks >> np.uint64(64 - width))
        if not len(variants):
            return pd.DataFrame({"node": nodes[:0], "other": nodes[:0]})
        # With an odd distance, two fingerprints at the full radius from a variant may be too far apart.  So all are linked to
        # the smallest of those nearer to it; every pair within the distance has a variant to which one of the two is nearer.
        far = np.bitwise_count(bits[owners] ^ variants) > max_distance // 2
        order = np.lexsort((owners, far, variants))
        variants, owners, far = variants[order], owners[order], far[order]
        first = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]]))
        sizes = np.diff(np.append(first, len(owners)))
        linked = np.repeat(~far[first], sizes)
        pairs = np.unique(owners[linked] * len(nodes) + np.repeat(owners[first], sizes)[linked])
        roots = local_roots(len(nodes), pairs // len(nodes), pairs % len(nodes))
        moved = np.flatnonzero(roots != np.arange(len(nodes)))
        return pd.DataFrame({"node": nodes[moved], "other": nodes[roots[moved]]})

    return _dealt(distinct, lead, radius).groupBy("lead", "bucket").applyInPandas(within, "node long, other long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    ``documents`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Returns one row per input row: doc_id, fingerprint (16 hex
    digits), component_id (the smallest doc_id of the group) and row_no.
    Null and empty texts have fingerprint zero and are linked like any other;
    rows without a doc_id take part in no link and get a null component_id.
    """
    return _grouped(numbered(documents, "_row_no"), shingle_words, max_distance)


def _grouped(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """What near_duplicates returns, for documents numbered in _row_no."""
    marked = stored(fingerprints(documents, shingle_words))
    distinct = stored(marked.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node")))
    joined = components(fingerprint_links(distinct, max_distance))
    # Stored, so that both sides of the last join are plain exchanges whose large partitions Spark can split.
    grouped = stored(distinct.join(joined, "node", "left").select("bits", F.coalesce("component_id", "node").alias("component_id")))
    return marked.join(grouped, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"), "row_no")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns.

    Rows without a doc_id all stay.
    """
    def drop(given: DataFrame) -> DataFrame:
        rows = stored_numbered(given, "_row_no")
        dropped = _grouped(rows, shingle_words, max_distance).where("doc_id <> component_id").select(F.col("row_no").alias("_row_no"))
        return rows.join(dropped, "_row_no", "left_anti").drop("_row_no")

    return beside_column(documents, "_row_no", drop)
