"""Main text of web pages, found with a page template inferred for each host.

Pages of one host come from few templates.  Their streams of text blocks are aligned
one after another into a union-free regular expression (Crescenzi et al., 2001): text
that all pages share at a place stays as part of the template, text that differs
becomes a slot, a block that only some pages have becomes optional, and slots of the
same place in a row become a repeated group.  Such wrappers can be aligned with each
other like pages, so each task makes one per host from all its pages, and only these
small wrappers are brought together.

The article is what stands in slots, apart from what tags and names mark as menus,
notices, comments and the like.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freight_signals.session import work_folder

# Text belongs to the template once this many different pages share it.
SUPPORT = 3
# Most template texts per slot.
MOST_SHARED = 3
# Wrappers of one host are first joined in this many groups.
MERGE_SALTS = 64
# A quote opens a value only after an equals sign.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)
    | <svg\b(?:[^>"'/]++|"[^"]*+"|'[^']*+'|/(?!>))*+/>
    | <(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>
    | <[!?][^>]*>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr img".split())
# Elements that an opening tag of the same kind ends.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
BESIDE_ARTICLE = frozenset("nav footer aside form button dialog menu head".split())
MAIN = frozenset(("article", "main"))
BESIDE_NAMES = re.compile(
    r"(?:^|[\s_.-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"comments?|respond|replies|sidebar|menu|nav|navbar|navigation|breadcrumbs?|share|sharing|social|related|footer|masthead)(?:$|[\s_.-])", re.I)


@dataclass
class Block:
    """A block of text and the keys of the block elements around it: their tags with class names."""

    path: tuple[str, ...]
    text: str


@dataclass
class Item:
    """A place in a wrapper: the digest of its text, or None for a slot.

    ``pages`` are digests of up to SUPPORT different pages that have the item.
    """

    place: str
    text: str | None
    optional: bool = False
    pages: frozenset[str] = frozenset()


def text_blocks(page: str) -> Iterator[Block]:
    """The blocks of text in page order."""
    path: list[tuple[str, str]] = []
    pieces: list[str] = []
    at = 0

    def block() -> Iterator[Block]:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            yield Block(tuple(key for _, key in path), text)

    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(html.unescape(page[at:token.start()]))
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "br":
            pieces.append(" ")
        if not name or name in INLINE or (name in VOID and name != "hr"):
            continue
        yield from block()
        if token["end"]:
            open_ = [n for n, _ in path]
            if name in open_:
                del path[len(open_) - 1 - open_[::-1].index(name):]
        elif name not in VOID:
            if path and path[-1][0] in SELF_ENDING.get(name, ()) or path and path[-1][0] == "p":
                path.pop()
            names = " ".join(filter(None, (part for found in NAMES.findall(token["attributes"]) for part in found)))
            path.append((name, f"{name} {names}".strip()))
    pieces.append(html.unescape(page[at:]))
    yield from block()


def _digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def _place(path: tuple[str, ...]) -> str:
    return json.dumps(path, ensure_ascii=False)


def page_items(blocks: list[Block]) -> list[Item]:
    """A page as a wrapper of its own."""
    page = frozenset((_digest("\n".join(block.text for block in blocks)),))
    return _folded(Item(_place(block.path), _digest(block.text), pages=page) for block in blocks)


def page_kind(blocks: list[Block]) -> str:
    """Where the longest block stands; pages of another kind, such as lists or error pages, have a template of their own."""
    return _place(max(blocks, key=lambda block: len(block.text)).path) if blocks else ""


def _folded(items: Iterable[Item]) -> list[Item]:
    """Turn slots of one place that follow each other into a repeated slot, with what only some pages have among them."""
    kept: list[Item] = []
    for item in items:
        last = kept[-1] if kept else None
        if last and last.place == item.place and (
                last.text == item.text or None in (last.text, item.text) and all(i.text is None or i.optional for i in (last, item))):
            kept[-1] = Item(item.place, last.text if last.text == item.text else None, last.optional and item.optional, last.pages | item.pages)
        else:
            kept.append(item)
    return kept


def aligned(a: list[Item], b: list[Item]) -> list[Item]:
    """The simplest wrapper that matches what either of two wrappers matches."""
    def both(x: Item, y: Item) -> Item:
        return Item(x.place, x.text if x.text == y.text else None, x.optional or y.optional, frozenset(sorted(x.pages | y.pages)[:SUPPORT]))

    def matched(x: list[Item], y: list[Item], keys: list) -> Iterator[Item]:
        key, *rest = keys
        for how, x0, x1, y0, y1 in SequenceMatcher(None, [key(i) for i in x], [key(i) for i in y], autojunk=False).get_opcodes():
            if how == "equal":
                yield from map(both, x[x0:x1], y[y0:y1])
            elif rest:
                yield from matched(x[x0:x1], y[y0:y1], rest)
            else:
                yield from (Item(i.place, i.text, True, i.pages) for i in x[x0:x1] + y[y0:y1])

    # Equal texts hold the streams together; between them equal places do.
    return _folded(matched(a, b, [lambda i: (i.place, i.text), lambda i: i.place]))


@dataclass
class Wrapper:
    """The wrapper of one host, as far as it has been aligned."""

    items: list[Item] | None = None
    known: dict[tuple, set] = field(default_factory=dict)

    def add(self, items: list[Item]) -> None:
        """Align with a page; pages of a form that SUPPORT different ones had change nothing and are passed over."""
        if self.items is None:
            self.items = items
            return
        texts = {(i.place, i.text) for i in self.items if i.text}
        labels = [(i.place, i.text if (i.place, i.text) in texts else None) for i in items]
        form = tuple(label for n, label in enumerate(labels) if n == 0 or label != labels[n - 1])
        pages = self.known.setdefault(form, set())
        if len(pages) >= SUPPORT:
            return
        pages |= {page for item in items[:1] for page in item.pages}
        joined = aligned(self.items, items)
        if [(i.place, i.text, i.optional) for i in joined] != [(i.place, i.text, i.optional) for i in self.items]:
            self.known.clear()
        self.items = joined


@lru_cache(maxsize=65_536)
def _is_beside(path: tuple[str, ...]) -> bool:
    """Whether the place belongs to a menu, notice, advert, form or the like by its tags and names.

    The names of the page and of the article itself say what it is about, not what it is.
    """
    in_main = False
    for key in path:
        name, _, names = key.partition(" ")
        whole = name in ("html", "body") or (name in MAIN and not in_main)
        if name in BESIDE_ARTICLE or (name == "header" and not in_main) or (not whole and BESIDE_NAMES.search(names)):
            return True
        in_main |= name in MAIN
    return False


@lru_cache(maxsize=65_536)
def _in_main(path: tuple[str, ...]) -> bool:
    return any(key.partition(" ")[0] in MAIN or re.search(r"\bmain\b", key.partition(" ")[2]) for key in path)


def template_texts(items: list[Item]) -> list[tuple[str, str]]:
    """Place and text digest of what SUPPORT or more different pages, and all pages, share where an article could stand.

    There are none if such texts far outnumber the slots: then the pages are
    nearly copies of one article.
    """
    standing = [i for i in items if not _is_beside(tuple(json.loads(i.place)))]
    shared = [(i.place, i.text) for i in standing if i.text and not i.optional and len(i.pages) >= SUPPORT]
    return shared if len(shared) <= MOST_SHARED * sum(i.text is None for i in standing) else []


def main_text(page: str, template: frozenset[tuple[str, str]] = frozenset()) -> str:
    """Text of the article's blocks, joined by empty lines, without the ``template`` texts of its host."""
    blocks = [block for block in text_blocks(page) if not _is_beside(block.path)]
    marked = any(_in_main(block.path) for block in blocks)
    return "\n\n".join(block.text for block in blocks if (_in_main(block.path) or not marked)
                       and not (template and (_place(block.path), _digest(block.text)) in template))


def _as_json(items: list[Item]) -> str:
    return json.dumps([(i.place, i.text, i.optional, sorted(i.pages)) for i in items], ensure_ascii=False)


def _from_json(wrapper: str) -> list[Item]:
    return [Item(place, text, optional, frozenset(pages)) for place, text, optional, pages in json.loads(wrapper)]


def _wrappers_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper per host and kind of page from all pages of a task."""
    wrappers: dict[tuple[str, str], Wrapper] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"], strict=True):
            if blocks := list(text_blocks(page)):
                wrappers.setdefault((host, page_kind(blocks)), Wrapper()).add(page_items(blocks))
    for (host, kind), wrapper in wrappers.items():
        yield pd.DataFrame({"host": [host], "kind": [kind], "wrapper": [_as_json(wrapper.items or [])]})


def _joined(wrappers: Iterable[str]) -> list[Item]:
    return reduce(aligned, map(_from_json, sorted(wrappers)))


def _joined_wrapper(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": [group["host"].iloc[0]], "kind": [group["kind"].iloc[0]], "wrapper": [_as_json(_joined(group["wrapper"]))]})


def _shared_texts(group: pd.DataFrame) -> pd.DataFrame:
    texts = template_texts(_joined(group["wrapper"]))
    return pd.DataFrame([(group["host"].iloc[0], place, text) for place, text in texts], columns=["host", "place", "text"], dtype=object)


@lru_cache(maxsize=1024)
def _template(texts: str | None) -> frozenset[tuple[str, str]]:
    return frozenset(map(tuple, json.loads(texts))) if texts else frozenset()


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(page, _template(template)) for page, template in zip(batch["html"], batch["template"], strict=True)]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Null or empty html gives an empty text.  Pages without a host
    share one wrapper.  Copies of a page say nothing about the template.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"), F.coalesce(
        F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit("")).alias("host"))
    wrapper = "host string, kind string, wrapper string"
    parts = rows.select("host", "html").mapInPandas(_wrappers_of_pages, wrapper)
    salted = parts.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_SALTS)))
    templates = salted.groupBy("host", "kind", "salt").applyInPandas(_joined_wrapper, wrapper).groupBy("host", "kind").applyInPandas(
        _shared_texts, "host string, place string, text string").groupBy("host").agg(F.to_json(F.collect_set(F.array("place", "text"))).alias("template"))
    # Few hosts have template text among their articles.  Spark sees the size of this table before it plans the join.
    path = f"{work_folder(pages.sparkSession, 'page-templates')}/hosts"
    templates.write.parquet(path)
    return rows.join(pages.sparkSession.read.parquet(path), "host", "left").select("page_id", "url", "html", "template").mapInPandas(
        _extract, "page_id long, url string, text string, n_chars long")
