"""Personal data in texts: checked patterns plus candidates judged by boosted trees.

Four checked patterns (email, ip, card, phone) always count.  Beside them, two
looser generators propose spans that may overlap these: runs of digits with
any separators, and addresses with the signs spelled out.  Gradient-boosted
trees judge proposals by their format and surroundings.  The trees learn from
the corpus itself which formats and surroundings go with checked matches, and
the score needed for redaction is the lowest at which proposals from documents
not used in the fit reach the wanted precision.

Every step over the texts is a column expression.  The trees are fitted to
counts per combination of small whole-number features, gathered over all
documents, and become column expressions as well.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.llm.common import stored, text_or_empty
from freight_signals.llm.spans import match_spans, once, part_of, running, text_pieces, touching

KINDS = ("email", "ip", "card", "phone")
# A match can only begin where a run of its first characters begins, or where the last match ended.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # The generators.
    "number": r"(?:\G|(?<![0-9]))[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "address": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
}
GENERATORS = ("number", "address")
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT_CHARS = 24
CONTEXT_WORDS = r"(?i)(phone|tel|fax|call|mobile|card|account|iban|mail|contact|address)"
SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"
PROPOSAL = SPAN.replace(">", ",touches:boolean>")
FEATURES = ("digits", "separators", "first_group", "last_group", "letters", "before", "after", "context")
TREES = 20
PRECISION = 0.95


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: str, value: Column) -> Column:
    """The check that a match of the pattern must pass."""
    digits = F.length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
            "card": digits.between(13, 19) & F.call_function("luhn_check", _digits(value)), "phone": digits.between(9, 15)}[kind]


def _located(kind: str) -> Column:
    """Matches of a kind's pattern with their places and surroundings."""
    return F.transform(match_spans(F.col(kind), PATTERNS[kind]), lambda match: F.struct(
        match["start"].alias("start"), match["end"].alias("end"), match["value"].alias("value"),
        F.right(match["gap"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(match["next"], F.lit(1)).alias("after")))


def find_spans(rows: DataFrame) -> DataFrame:
    """Checked spans and proposals of every whole text.

    ``rows`` has a struct ``document``, which is passed on, and ``text``.  The
    result has an array column for each pattern; proposals also tell whether
    they touch a checked span.
    """
    # Texts without any digit or sign of an address skip the patterns.
    sign = {"email": "@", "address": r"@|\(at\)|\[at\]"}
    possible = rows.select("document", *(
        F.when(F.col("text").rlike(sign.get(kind, "[0-9]")), F.col("text")).alias(kind) for kind in PATTERNS))
    none = F.array().cast(f"array<{SPAN}>")

    def valid(kind: str) -> Column:
        return F.filter(_located(kind), lambda span: _holds(kind, span["value"])) if kind in KINDS else _located(kind)

    placed = possible.select("document", *(F.coalesce(valid(kind), none).alias(kind) for kind in PATTERNS))

    def marked(proposals: Column) -> Column:
        return F.zip_with(proposals, touching(proposals, F.concat(*KINDS)), lambda span, touches: span.withField("touches", touches))

    return placed.select("document", *KINDS, *(
        F.when(F.size(kind) > 0, marked(F.col(kind))).otherwise(F.array().cast(f"array<{PROPOSAL}>")).alias(kind) for kind in GENERATORS))


def _character_class(char: Column) -> Column:
    # A plus sign counts as space, so that numbers with and without it look alike.
    return (F.when(char == "", 0).when(char.rlike(r"[\s+]"), 1).when(char.rlike(r"\p{L}"), 2).when(char.rlike("[0-9]"), 3)
            .when(char.rlike("[.,;:!?]"), 4).otherwise(5))


def _features(span: Column) -> list[Column]:
    """Whole numbers from small ranges, in the order of FEATURES."""
    value = span["value"]
    groups = F.split(value, "[^0-9]+")
    return [F.least(F.length(_digits(value)), F.lit(24)), F.least(F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")), F.lit(8)),
            F.least(F.length(F.element_at(groups, 1)), F.lit(8)), F.least(F.length(F.element_at(groups, -1)), F.lit(8)),
            F.least(F.length(F.regexp_replace(value, "[^A-Za-z]", "")), F.lit(8)), _character_class(F.right(span["before"], F.lit(1))),
            _character_class(span["after"]), span["before"].rlike(CONTEXT_WORDS).cast("int")]


@dataclass
class Node:
    """A leaf with a value, or a question: is the feature at most the bound?"""

    value: float = 0.0
    feature: int = -1
    bound: int = 0
    low: Node | None = None
    high: Node | None = None

    def of_rows(self, x: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(x), self.value)
        return np.where(x[:, self.feature] <= self.bound, self.low.of_rows(x), self.high.of_rows(x))

    def of_columns(self, x: list[Column]) -> Column:
        if self.low is None or self.high is None:
            return F.lit(float(self.value))
        return F.when(x[self.feature] <= self.bound, self.low.of_columns(x)).otherwise(self.high.of_columns(x))


def grow_tree(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> Node:
    """Regression tree for one boosting step, splitting where the loss falls most."""
    def worth(s: np.ndarray | float, c: np.ndarray | float) -> np.ndarray | float:
        return s * s / (c + 1.0)

    best, split = 1e-6, None
    if depth:
        for feature in range(x.shape[1]):
            s, c = (np.cumsum(np.bincount(x[:, feature], w)) for w in (slope, curve))
            gain = worth(s[:-1], c[:-1]) + worth(s[-1] - s[:-1], c[-1] - c[:-1]) - worth(s[-1], c[-1])
            if len(gain) and gain.max() > best:
                best, split = float(gain.max()), (feature, int(gain.argmax()))
    if split is None:
        return Node(value=float(0.3 * slope.sum() / (curve.sum() + 1.0)))
    low = x[:, split[0]] <= split[1]
    return Node(0.0, *split, grow_tree(x[low], slope[low], curve[low], depth - 1), grow_tree(x[~low], slope[~low], curve[~low], depth - 1))


@dataclass
class SpanModel:
    trees: list[Node]
    threshold: float

    def selects(self, span: Column) -> Column:
        features = _features(span)
        return reduce(lambda total, tree: total + tree.of_columns(features), self.trees, F.lit(0.0)) >= self.threshold


def boost(x: np.ndarray, hits: np.ndarray, rows: np.ndarray) -> list[Node]:
    """Trees whose sum is the log odds of a hit, from ``hits`` among ``rows`` for each combination of features."""
    trees, odds = [], np.zeros(len(x))
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-odds))
        trees.append(grow_tree(x, hits - rows * chance, rows * chance * (1 - chance), 3))
        odds += trees[-1].of_rows(x)
    return trees


def fit_span_model(found: DataFrame) -> SpanModel | None:
    """Learn from all proposals which formats and surroundings go with checked spans.

    Half of the documents fit the trees, the others set the threshold.  Returns
    None if no threshold reaches PRECISION; then no proposal is selected.
    """
    proposals = found.select((F.xxhash64("document.doc_id") % 2 == 0).alias("fits"), F.explode(F.concat(*GENERATORS)).alias("span"))
    counts = proposals.select("fits", F.col("span.touches").cast("int").alias("hit"), *(
        f.alias(name) for f, name in zip(_features(F.col("span")), FEATURES, strict=True))).groupBy("fits", *FEATURES).agg(
        F.sum("hit").alias("hits"), F.count(F.lit(1)).alias("rows")).orderBy("fits", *FEATURES).collect()
    fit, held = (np.array([row[1:] for row in counts if row["fits"] == side], dtype=np.int64).reshape(-1, len(FEATURES) + 2)
                 for side in (True, False))
    if not len(fit) or not len(held):
        return None
    trees = boost(fit[:, :-2], fit[:, -2], fit[:, -1])
    odds = sum(tree.of_rows(held[:, :-2]) for tree in trees)
    order = np.argsort(-odds, kind="stable")
    precise = np.cumsum(held[order, -2]) / np.cumsum(held[order, -1]) >= PRECISION
    # Equal scores stand or fall together.
    last_equal = np.append(odds[order][1:] != odds[order][:-1], True)
    good = np.flatnonzero(precise & last_equal)
    return SpanModel(trees, float(odds[order][good[-1]]) - 1e-9) if len(good) else None


def select_spans(found: DataFrame, model: SpanModel | None) -> DataFrame:
    """document, an array per checked kind, and ``other``: selected proposals that touch no checked span."""
    loose = F.filter(F.concat(*GENERATORS), lambda s: ~s["touches"] & (model.selects(s) if model else F.lit(False)))
    return found.select("document", *KINDS, F.array_sort(loose).alias("other"))


def _stored_spans(documents: DataFrame) -> DataFrame:
    return stored(find_spans(documents.select(F.struct("doc_id").alias("document"), text_or_empty().alias("text"))))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text: doc_id and arrays email, ip, card, phone and other.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Positions count code points from 0, ends are exclusive.  Null and empty
    texts have empty arrays.  Repeated rows are judged each on their own.
    """
    found = _stored_spans(documents)
    return select_spans(found, fit_span_model(found)).select("document.doc_id", *KINDS, "other")


def span_labels(kinds: tuple[str, ...]) -> Column:
    """kind:start:end of all spans, by kind and then by position, joined by commas."""
    def labels(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    return F.array_join(F.concat(*map(labels, kinds)), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one.

    ``spans`` is sorted by start and has the fields start, end and kind.
    """
    def replaced(pieces: Column, ends: Column) -> Column:
        # How far the spans before each one reach.
        def covered(i: Column) -> Column:
            return F.when(i > 0, F.get(ends, i - 1)).otherwise(0)

        parts = F.transform(spans, lambda s, i: F.when(s["start"] >= covered(i), F.concat(
            part_of(pieces, covered(i), s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
        return F.concat(F.array_join(parts, ""), part_of(pieces, F.element_at(ends, -1), F.char_length(text)))

    reach = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) > 0, once(text_pieces(text), lambda pieces: once(reach, lambda ends: replaced(pieces, ends)))).otherwise(text)


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with each span of personal data in ``text`` replaced by its kind; null texts stay null.

    Texts are searched again where they lie rather than joined to their spans.
    """
    model = fit_span_model(_stored_spans(documents))
    spans = select_spans(find_spans(documents.select(F.struct("*").alias("document"), text_or_empty().alias("text"))), model)

    def labelled(kind: str) -> Column:
        return F.transform(kind, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(kind).alias("kind")))

    return spans.select("document", F.array_sort(F.concat(*map(labelled, (*KINDS, "other")))).alias("spans")).select(*(
        (redacted(F.col("document.text"), F.col("spans")) if name == "text" else F.col("document")[name]).alias(name)
        for name in documents.columns))
