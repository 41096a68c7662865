"""The main text of web pages, by templates that are inferred from the pages of each site.

The pages of a site come from few templates, so a regular expression without alternatives describes
them: elements in order, some optional, some repeated, with fixed texts and text slots. It is found
by aligning pages one after another. Elements that only one side has become optional, those that
recur or change places become a repeated group, and texts that differ become a slot. Expressions
align with each other as pages do, so tasks infer them from the pages they hold and merge what they
found. The size of an expression depends on the template, not on the number of pages.

The expression shows where a site keeps its articles: the element that holds most of the changing
text outside links, menus, adverts and the like. Its text is the result.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Elements whose content is no text of the page.
RAW = "script|style|title|textarea|iframe|noscript|template|svg|object|select"
_ATTRIBUTES = r"""(?:[^"'>]|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b{_ATTRIBUTES}>.*?(?:</\1\b[^>]*>|\Z)|<[!?][^>]*>|</?([a-z][^\s/>]*)({_ATTRIBUTES})>",
    re.S | re.I)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*["']?\s*([^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true)""", re.I)

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
#: Elements that hold parts of a page rather than text.
SECTIONS = frozenset("article body center div fieldset form html main section table tbody td tr".split())
#: Elements that end an open one of the same kind, and the elements beyond which they don't.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
#: Elements beside the article.
ASIDE = frozenset("aside button dialog footer head menu nav".split())
#: Words in class names, ids and roles of elements beside the article.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts advertising alert alerts banner breadcrumb breadcrumbs comment
commentlist comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr login masthead menu modal nav
navbar navigation newsletter notice notices notification overlay pager pagination popup popular promo promotion recommended
related replies search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar trending
widget widgets""".split())
#: Words that say whether an element has such a part, not that it is one.
ABOUT_WORDS = frozenset("has with without no is".split())

#: Elements nested deeper count as text of the last one.
DEPTH = 50
#: Different elements remembered within one element, the most frequent ones.
MOST_PARTS = 500
#: Sites that a task holds at a time, and expressions that are merged at a time.
SITES, MERGED = 1000, 64
#: Fixed texts are part of the template if so many pages have them.
FIXED_PAGES = 5


class Block(NamedTuple):
    path: tuple[str, ...]   # the elements around it
    fresh: int              # how many of them also held the block before it
    text: str
    linked: int             # characters within links


@lru_cache(maxsize=20_000)
def _label(name: str, attributes: str) -> str:
    """An element's name and first class; ``!`` marks what stands beside the article."""
    found = _CLASS.search(attributes)
    kind = re.sub(r"[^a-z_-]+", "", found[1].lower()) if found else ""
    marks = [re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", m).lower())
             for value in _MARKS.findall(attributes) for m in value.strip("\"'").split()]
    beside = name in ASIDE or _HIDDEN.search(attributes) or name not in ("html", "body", "main") and any(
        ASIDE_WORDS.intersection(words) and not ABOUT_WORDS.intersection(words) for words in marks)
    return name + (f".{kind}" if kind else "") + ("!" if beside else "")


def blocks(html: str) -> list[Block]:
    """The blocks of text of a page in order, with character references decoded and single spaces."""
    found: list[Block] = []
    names: list[str] = []
    labels: list[str] = []
    held = Counter()
    pieces: list[str] = []
    fresh = linked = last = 0
    in_link = False

    def end_block() -> None:
        nonlocal fresh, linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                path = tuple(labels[:DEPTH])
                found.append(Block(path, min(fresh, len(path)), text, min(linked, len(text))))
                fresh = len(labels)
            pieces.clear()
        linked = 0

    def close(size: int) -> None:
        nonlocal fresh
        for name in names[size:]:
            held[name] -= 1
        del names[size:], labels[size:]
        fresh = min(fresh, size)

    def nearest(kinds: set[str], beyond: set[str] | tuple = ()) -> int | None:
        for at in range(len(names) - 1, -1, -1):
            if names[at] in kinds:
                return at
            if names[at] in beyond:
                return None
        return None

    for token in _TOKEN.finditer(html):
        if token.start() > last:
            pieces.append(html[last:token.start()])
            linked += in_link * (token.start() - last)
        last = token.end()
        if token[2] is None:
            continue
        name, ending = token[2].lower(), html[token.start() + 1] == "/"
        if name not in BLOCKS:
            if name == "br":
                pieces.append(" ")
            elif name == "a":
                in_link = not ending
            continue
        end_block()
        if ending:
            if held[name]:
                close(nearest({name}))
            continue
        if names and names[-1] == "p":
            close(len(names) - 1)
        if name in ENDS and any(held[kind] for kind in ENDS[name][0]):
            at = nearest(*ENDS[name])
            if at is not None:
                close(at)
        if name == "hr":
            continue
        label = _label(name, token[3])
        if name == "header" and not label.endswith("!") and not held["article"] and not held["main"]:
            label += "!"
        names.append(name)
        labels.append(label)
        held[name] += 1
    pieces.append(html[last:])
    end_block()
    return found


def _mark(text: str) -> str:
    return xxhash.xxh64_hexdigest(text)


class Part:
    """An element of an expression. ``order`` lists its inner elements in groups: a group of several
    repeats, each of its elements being optional. ``text`` is the digest of a fixed text, empty without
    text, or None for a slot."""

    __slots__ = ("pages", "many", "text", "plain", "linked", "order", "parts")

    def __init__(self, pages: int = 1, many: bool = False, text: str | None = "", plain: int = 0, linked: int = 0,
                 order: list[list[str]] | None = None, parts: dict[str, Part] | None = None):
        self.pages, self.many, self.text, self.plain, self.linked = pages, many, text, plain, linked
        self.order, self.parts = order or [], parts or {}

    def inner(self, label: str) -> Part:
        """The next element of this name within the element."""
        part = self.parts.get(label)
        if part is None:
            part = self.parts[label] = Part()
            self.order.append([label])
            return part
        part.many = True
        at = next(i for i, group in enumerate(self.order) if label in group)
        self.order[at:] = [sum(self.order[at:], [])]
        return part

    def align(self, other: Part) -> None:
        """Make this expression describe the pages of the other as well."""
        self.pages += other.pages
        self.many |= other.many
        self.plain += other.plain
        self.linked += other.linked
        if self.text != other.text:
            self.text = None
        if self.order != other.order:
            self._align_order(other.order)
        for label, part in other.parts.items():
            if label in self.parts:
                self.parts[label].align(part)
            else:
                self.parts[label] = part
        if len(self.parts) > MOST_PARTS:
            kept = sorted(self.parts, key=lambda label: (-self.parts[label].pages, label))[:MOST_PARTS // 2]
            self.parts = {label: self.parts[label] for label in kept}
            self.order = [g for group in self.order if (g := [label for label in group if label in self.parts])]

    def _align_order(self, order: list[list[str]]) -> None:
        done = 0
        for group in order:
            met = [i for i, own in enumerate(self.order) if not set(own).isdisjoint(group)]
            if not met:
                self.order.insert(done, list(group))
                done += 1
                continue
            first = met[0]
            last = max(met[-1], done - 1) if first < done else met[-1]
            joined = sum(self.order[first:last + 1], [])
            self.order[first:last + 1] = [joined + [label for label in group if label not in joined]]
            done = first + 1

    def __str__(self) -> str:
        inner = []
        for group in self.order:
            texts = []
            for label in group:
                part = self.parts[label]
                sign = ("*" if part.many else "?") if part.pages < self.pages else ("+" if part.many else "")
                texts.append(f"{label}{part}{sign if len(group) == 1 else '?'}")
            inner.append(texts[0] if len(texts) == 1 else f"({' '.join(texts)})+")
        own = ["#" if self.text is None else "text"] if self.text != "" else []
        return f"({' '.join(own + inner)})" if own or inner else ""

    def packed(self) -> list:
        return [self.pages, self.many, self.text, self.plain, self.linked, self.order,
                {label: part.packed() for label, part in self.parts.items()}]

    @classmethod
    def unpacked(cls, values: list) -> Part:
        return cls(*values[:6], {label: cls.unpacked(part) for label, part in values[6].items()})


def expression(page: list[Block]) -> Part:
    """The expression that describes one page."""
    whole = Part()
    around = [whole]
    for block in page:
        del around[block.fresh + 1:]
        for label in block.path[len(around) - 1:]:
            around.append(around[-1].inner(label))
        part, text = around[-1], _mark(block.text)
        part.text = text if part.text in ("", text) else None
        part.plain += len(block.text) - block.linked
        part.linked += block.linked
    return whole


class Place(NamedTuple):
    """Where pages hold their article: within the element ``region``, without the elements of ``beside``
    and without the texts of the template."""
    region: tuple[str, ...]
    beside: frozenset[tuple[str, ...]]
    fixed: dict[tuple[str, ...], str]


def _name(label: str) -> str:
    return re.split("[.!]", label, maxsplit=1)[0]


def _weight(part: Part) -> float:
    """Text outside links and outside what is marked as beside the article; fixed texts count a tenth."""
    own = part.plain * (1 if part.text is None else 0.1)
    return own + sum(_weight(p) for label, p in part.parts.items() if label[-1] != "!")


def _sizes(part: Part) -> tuple[int, int]:
    inner = [_sizes(p) for p in part.parts.values()]
    return part.plain + sum(p for p, _ in inner), part.linked + sum(n for _, n in inner)


def article_place(whole: Part) -> Place:
    """Go into the element that holds most of the text until it is an article, or would leave its title out."""
    region, part = (), whole
    while True:
        inner = {label: _weight(p) for label, p in part.parts.items() if label[-1] != "!" and _name(label) in SECTIONS}
        named = {label: w for label, w in inner.items() if _name(label) in ("article", "main")}
        best = max(named or inner, key=lambda label: (inner[label], label), default=None)
        least = 0.2 if named else 0.7
        titled = not named and any(_name(label) == "h1" for label in part.parts)
        if best is None or titled or inner[best] < least * _weight(part):
            break
        region, part = (*region, best), part.parts[best]
        if _name(best) == "article":
            break
    beside, fixed, rest = set(), {}, [(region, part)]
    changing = _weight(part)
    while rest:
        path, at = rest.pop()
        if at.text and at.pages >= FIXED_PAGES and at.pages == whole.pages and path and _name(path[-1]) != "h1":
            fixed[path] = at.text
        for label, p in at.parts.items():
            inner_path, (plain, linked) = (*path, label), _sizes(p)
            menu = _name(label) in ("ul", "ol", "dl", "div", "table", "section") and linked > 4 * plain
            if menu or _name(label) == "form" and _weight(p) < changing / 2:
                beside.add(inner_path)
            else:
                rest.append((inner_path, p))
    if not any(p.text is None for p in _all_parts(part)):
        fixed = {}   # pages that are copies of each other show no template
    return Place(region, frozenset(beside), fixed)


def _all_parts(part: Part) -> Iterator[Part]:
    yield part
    for inner in part.parts.values():
        yield from _all_parts(inner)


def main_text(page: list[Block], place: Place | None) -> str:
    """The article's blocks, a line each. A page that has nothing where its site keeps articles, or no
    site, is judged by its own expression."""
    size = len(place.region) if place else 0
    if place is None or not any(block.path[:size] == place.region for block in page):
        place = article_place(expression(page))
        size = len(place.region)
    taken: dict[tuple[str, ...], bool] = {}
    lines = []
    for path, _, text, _ in page:
        if path not in taken:
            taken[path] = (path[:size] == place.region and not any(label[-1] == "!" for label in path)
                           and not any(path[:i] in place.beside for i in range(size + 1, len(path) + 1)))
        if taken[path] and not (path in place.fixed and place.fixed[path] == _mark(text)):
            lines.append(text)
    return "\n".join(lines)


def site_of(url: str | Column) -> Column:
    """The host name of an address in lower case, null if it has none."""
    host = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.when(host != "", host))


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``site`` and ``wrapper``: the expression, as JSON, that describes all pages of the site."""
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Part] = {}
        for batch in batches:
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = expression(blocks(page.as_py()))
                if site in held:
                    held[site].align(found)
                else:
                    held[site] = found
                if len(held) >= SITES:
                    yield packed(held)
                    held = {}
        if held:
            yield packed(held)

    def packed(held: dict[str, Part]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held)), pa.array([json.dumps(p.packed()) for p in held.values()])],
                                          ["site", "wrapper"])

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Part.unpacked(json.loads(text)) for text in sorted(rows["wrapper"]))
        for other in others:
            first.align(other)
        return pd.DataFrame({"site": [key[0]], "wrapper": [json.dumps(first.packed())]})

    found = stored(pages.select(site_of(url).alias("site"), F.col(html).alias("html")).where("site is not null and html is not null")
                   .mapInArrow(infer, "site string, wrapper string"), "wrappers")
    most = found.groupBy("site").count().agg(F.max("count")).first()[0] or 0
    while most > 1:
        most = -(-most // MERGED)
        share = F.pmod(F.xxhash64("wrapper"), F.lit(most))
        found = stored(found.groupBy("site", share.alias("share")).applyInPandas(merge, "site string, wrapper string"), "wrappers")
    return found


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``, a line for each block.

    Null and empty pages, and pages without an article, have an empty text. Pages without a host name are
    judged one by one. Repeated rows stay repeated, and other columns play no part.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, Place] = {}
        for batch in batches:
            texts = []
            for page, site, wrapper in zip(batch.column(2), batch.column(3).to_pylist(), batch.column(4)):
                if site is not None and site not in places and wrapper.is_valid:
                    if len(places) >= SITES:
                        places.clear()
                    places[site] = article_place(Part.unpacked(json.loads(wrapper.as_py())))
                texts.append(main_text(blocks(page.as_py() or ""), places.get(site)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             [page_id, url, "text"])

    wrappers = infer_wrappers(pages, url, html).withColumnRenamed("site", "site_")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), site_of(url).alias("site"))
    kinds = [pages.schema[c].dataType.simpleString() for c in (page_id, url)]
    return (rows.join(wrappers, F.col("site") == F.col("site_"), "left").drop("site_")
            .mapInArrow(extract, f"`{page_id}` {kinds[0]}, `{url}` {kinds[1]}, text string"))
