"""Secrets in every version of every file, found with a ledger of what has been scanned.

Texts are addressed by their content.  A ledger of Parquet files holds, for each
pair of a content digest and a version of a rule, the spans that were found.  A
scan reads only the texts with pairs that the ledger lacks, one copy of each,
adds their spans, and joins the ledger back to all places where a text occurs.
So unchanged and copied files cost a digest, and a changed rule is run over
everything while the other rules rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freight_signals.llm.common import stored, text_or_empty
from freight_signals.llm.spans import match_spans
from freight_signals.sources.lake import path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; a match counts if ``group`` has at least ``least`` characters.

    Raise ``version`` with every change, so that all texts are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    def spans(self, text: Column) -> Column:
        """Start and end of each secret; an empty array if there are none."""
        def holds(match: Column) -> Column:
            return F.char_length(F.regexp_extract(match["value"], self.pattern, self.group)) >= self.least

        found = F.filter(match_spans(text, self.pattern), holds)
        places = F.transform(found, lambda match: F.struct(match["start"].alias("start"), match["end"].alias("end")))
        return F.coalesce(places, F.array().cast("array<struct<start:int,end:int>>"))


# In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", 1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", 1, 12),
    # The lengths stand in the patterns: no shorter run can hide a longer one.
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}+"),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{16,}+"),
    Rule("key_block", 1, r"-----BEGIN (?:[A-Z]++ )*?PRIVATE KEY-----"),
)
LEDGER = T.StructType([
    T.StructField("blob_sha256", T.StringType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("kind", T.StringType()), T.StructField("version", T.IntegerType())])
# One text may lie in a third of all places, so its places are spread over this many join keys.
COPY_SALTS = 64


def read_ledger(rows: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What the ledger at ``ledger`` holds for these versions of the rules; empty if there is no ledger yet."""
    spark = rows.sparkSession
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER)
    current = reduce(Column.__or__, ((F.col("kind") == rule.kind) & (F.col("version") == rule.version) for rule in rules))
    return spark.read.schema(LEDGER).parquet(ledger).where(current)


def _unseen(places: DataFrame, known: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One place of each text that some rule hasn't scanned, with the kinds of these rules."""
    pairs = places.groupBy("blob_sha256").agg(F.min("place").alias("place")).withColumn(
        "rule", F.explode(F.array(*(F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version")) for rule in rules))))
    return pairs.select("blob_sha256", "place", "rule.*").join(known, ["blob_sha256", "kind", "version"], "left_anti").groupBy(
        "blob_sha256", "place").agg(F.collect_set("kind").alias("kinds"))


def scan_history(versions: DataFrame, place: Column, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in the whole ``text`` of every row, scanning only what ``ledger`` hasn't seen.

    ``place`` names where a version lies, such as its path and commit.  Returns a
    row for each input row: place, blob_sha256 and findings, an array of start,
    end and kind by start and then by the order of ``rules``.  Positions count
    code points from 0, ends are exclusive.  Null texts count as empty, repeated
    rows each get their findings, and other columns are ignored.
    """
    spark = versions.sparkSession
    texts = versions.select(place.alias("place"), text_or_empty().alias("text")).withColumn("blob_sha256", F.sha2("text", 256))
    places = stored(texts.select("place", "blob_sha256"))
    known = read_ledger(versions, ledger, rules).select("blob_sha256", "kind", "version")
    # Copies in one place may be scanned more than once; the ledger keeps one result.
    chosen = texts.alias("t").join(_unseen(places, known, rules).alias("u"), (F.col("t.blob_sha256") == F.col("u.blob_sha256"))
                                   & F.col("t.place").eqNullSafe(F.col("u.place"))).select("u.blob_sha256", "u.kinds", "t.text")
    scanned = chosen.select("blob_sha256", F.explode(F.array(*(F.when(F.array_contains("kinds", rule.kind), F.struct(
        rule.spans(F.col("text")).alias("spans"), F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))) for rule in rules))).alias("found"))
    scanned.where("found IS NOT NULL").select("blob_sha256", "found.*").dropDuplicates(["blob_sha256", "kind"]).write.mode(
        "append").partitionBy("kind", "version").parquet(ledger)

    order = F.create_map(*(F.lit(item) for i, rule in enumerate(rules) for item in (rule.kind, i)))
    findings = read_ledger(versions, ledger, rules).where(F.size("spans") > 0).select("blob_sha256", F.transform("spans", lambda span: F.struct(
        span["start"].alias("start"), order[F.col("kind")].alias("rule"), span["end"].alias("end"), F.col("kind").alias("kind"))).alias("spans"))
    # Few texts hold secrets, so these rows can be repeated for every salt.
    by_blob = findings.groupBy("blob_sha256").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("findings")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(COPY_SALTS - 1))))
    salted = places.withColumn("salt", F.pmod(F.xxhash64("place"), F.lit(COPY_SALTS)).cast("int"))
    none = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")
    return salted.join(by_blob, ["blob_sha256", "salt"], "left").select("place", "blob_sha256", F.coalesce("findings", none).alias("findings"))


def finding_labels(findings: Column) -> Column:
    """kind:start:end of all findings, joined by commas."""
    return F.array_join(F.transform(findings, lambda found: F.concat_ws(":", found["kind"], found["start"], found["end"])), ",")
