"""Main text of web pages, found by what the pages of a site have in common.

1. Each page's containers (``article``, ``div`` with its class, ...) are scored by the
   text that stands in them outside links. Their paths are generalised: digits in class
   names count alike, so that pages made from one template agree.
2. The pages of a host vote with these scores, summed in Spark, on one path.
3. Every page is read again and gives the text under its host's path. Pages without that
   path, or without a host, use their own best one. As a path may lead to only a part of the
   article, the text is taken from the ``article`` or ``main`` around it, or from the highest
   container that adds text of which less than a third is links.

Navigation, notices, adverts, forms, comments and the like never count, wherever they are.
A class or id that names one of these may also describe the layout around the article, as in
``layout-sidebar``; which of the two it is shows in where the page's text stands.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.storage import written
from retentio.llm.units import slices

#: Hosts whose winning paths are broadcast (about 100 bytes each); more are joined by shuffle.
MAX_BROADCAST_HOSTS = 500_000

#: In a tag, only a quote directly after ``=`` opens a quoted value, in which ``>`` doesn't end the tag.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|<\Z|([^<]++|<)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""", re.IGNORECASE)
_VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
#: Their content is no markup, and no text of the page.
_RAW = frozenset("script style title textarea iframe".split())
#: Their content is markup, but no text of the page. Without an end tag before the next of their kind they hold nothing.
_REPLACED = frozenset("noscript template object audio video canvas svg select button annotation annotation-xml".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()) | frozenset(
    "math menclose merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Blocks that hold text but say nothing about the page's layout.
_LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre tr td th tbody thead tfoot caption figcaption blockquote".split())
_CONTENT = frozenset("html body article main".split())
_ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Their ids are link targets, often made from the text itself.
_ANCHORS = _HEADINGS | frozenset("p dt pre blockquote caption figcaption".split())
#: Words for parts that can hold more text than the article beside them.
_WORDY = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice newsletter
    subscribe related recommended comment comments reply replies disqus respond copyright
""".split())
#: Words in class, id or role that mark a part of the page as not being the article.
_ASIDE_WORDS = _WORDY | frozenset("""
    banner popup modal overlay signup login menu nav navbar navigation breadcrumb breadcrumbs sidebar aside widget share sharing
    social footer contentinfo complementary search toolbar pagination pager form dialog alert
""".split())
#: Words for adverts, the only names that set a paragraph or a part of a sentence aside.
_ADVERT_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion".split())
_HEADER_WORDS = frozenset("header masthead topbar".split())
#: ``with-sidebar`` and ``no-comments`` say what stands in or beside an element, not what it is.
_BESIDE = re.compile(r"(?<![^\s_-])(?:has|with|without|no)[_-]\S+")


#: Containers nested deeper count as the one at this depth.
MAX_DEPTH = 100

#: Paths up to their first ``article``, or else ``main``.
_AROUND = [re.compile(rf".*?/{tag}(?:\.[^/]*)?(?=/|\Z)", re.DOTALL) for tag in ("article", "main")]


#: At the end of a tag's attributes: an element without content.
_EMPTY = re.compile(r"(?:^|[\s\"'])/\Z")
_END = {tag: re.compile(rf"<{'/' if tag in _RAW else '(/?)'}{tag}(?![^\s/>])[^>]*(?:>|\Z)", re.IGNORECASE) for tag in _RAW | _REPLACED}


class Block(NamedTuple):
    path: str
    text: str
    linked: int  # characters inside links

    @property
    def prose(self) -> int:
        return max(len(self.text) - 2 * self.linked, 0)


class Part:
    """An element whose blocks are ``first`` up to ``end``; ``opened`` and ``closed`` are its places in the page."""

    __slots__ = ("kind", "opened", "closed", "first", "end")

    def __init__(self, kind: int, opened: int, first: int):
        self.kind, self.opened, self.closed, self.first, self.end = kind, opened, -1, first, -1

    def holds(self, other: Part) -> bool:
        return self.opened <= other.opened and other.closed <= self.closed


#: Kinds of parts: named by a word among others, named by just a word or by one for wordy parts, an ``article`` inside a wordy part, another one, ``main``.
_NAMED, _NAMED_WORDY, _INNER_ARTICLE, _ARTICLE, _MAIN = range(3, 8)


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without those that are no part of any article; white space in a block is one space."""
    out: list[Block] = []
    named: list[Part] = []
    articles: list[Part] = []
    titles: list[int] = []
    parts: list[str] = []
    linked = link = aside = wordy = at = 0
    stack: list[tuple[str, int, str, Part | None]] = [("", 0, "", None)]  # tag, whether it is set aside, path, part
    opened: dict[str, int] = defaultdict(int)  # how many of each tag the stack holds

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                if stack[-1][0] == "h1":
                    titles.append(len(out))
                out.append(Block(stack[-1][2], text, linked))
            parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal aside, wordy
        for tag, hidden, _, part in stack[depth:]:
            opened[tag] -= 1
            aside -= hidden
            if part:
                end_block()
                part.closed, part.end = at, len(out)
                wordy -= part.kind == _NAMED_WORDY
        del stack[depth:]

    def close(tag: str) -> None:
        if opened[tag]:
            leave(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][0] == tag))

    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        closing, tag, attributes, text = token.groups()
        if text is not None:
            if not aside:
                text = html.unescape(text) if "&" in text else text
                parts.append(text)
                linked += len(text) if link else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            link = not closing
        elif tag in _RAW:
            if not closing:
                end = _END[tag].search(page, at)
                at = end.end() if end else len(page)
        elif tag in _REPLACED:
            if not closing and not _EMPTY.search(attributes):
                end = _END[tag].search(page, at)
                at = end.end() if end and end[1] else at
        elif tag in _VOID:
            if tag == "hr":
                end_block()
        elif closing:
            if tag not in _INLINE:
                end_block()
            close(tag)
        else:
            kind, names = _described(tag, attributes, tag in _ANCHORS or stack[-1][0] in _HEADINGS)
            if tag in _INLINE:
                if not _EMPTY.search(attributes) and (kind or opened[tag]):  # inside one that is set aside, to tell their ends apart
                    stack.append((tag, int(kind != 0), stack[-1][2], None))
                    opened[tag] += 1
                    aside += kind != 0
                continue
            end_block()
            if stack[-1][0] == "p" or (tag == stack[-1][0] and tag in ("li", "dt", "dd", "tr", "td", "th")):
                close(stack[-1][0])
            path = stack[-1][2]
            if kind in (2, -2):  # a header: the page's own, unless it stands in the article
                kind = 0 if re.search(r"/(article|main)\b", path) else 1 if kind == 2 else _NAMED
            if tag not in _LEAVES and len(stack) <= MAX_DEPTH:
                path = f"{path}/{tag}{names}"
            part = None
            if kind >= _NAMED:
                part = Part(kind, token.start(), len(out))
                named.append(part)
                wordy += kind == _NAMED_WORDY
            elif tag == "article" or tag == "main":
                part = Part(_MAIN if tag == "main" else _INNER_ARTICLE if wordy else _ARTICLE, token.start(), len(out))
                articles.append(part)
            stack.append((tag, int(kind == 1), path, part))
            opened[tag] += 1
            aside += kind == 1
    end_block()
    leave(1)
    return _without_asides(out, named, articles, titles) if named else out


def _without_asides(page: list[Block], named: list[Part], articles: list[Part], titles: list[int]) -> list[Block]:
    """The blocks outside the ``named`` parts, except for parts that are only a layout around the article.

    Such a layout holds the page's ``main`` or longest ``article``. Where there is none, inside it, or around a title, it
    holds more text than would be left without it; wordy parts must also hold a title, or all there is.
    """
    upto = [0, *accumulate(b.prose for b in page)]
    cover = [0] * (len(page) + 1)
    for part in named:
        cover[part.first] += 1
        cover[part.end] -= 1
    cover = list(accumulate(cover))
    left = sum(b.prose for b, c in zip(page, cover) if not c)
    article = max(articles, key=lambda a: (upto[a.end] > upto[a.first], a.kind, upto[a.end] - upto[a.first]), default=None)

    def keep(part: Part) -> None:
        nonlocal left
        for i in range(part.first, part.end):
            cover[i] -= 1
            if not cover[i]:
                left += page[i].prose

    unsure = []
    for part in named:
        at = bisect_left(titles, part.first)
        titled = at < len(titles) and titles[at] < part.end
        wordy = part.kind == _NAMED_WORDY and not titled
        if article and part.holds(article) and (article.kind == _MAIN or not wordy):
            keep(part)
        elif not article or article.kind == _INNER_ARTICLE or article.holds(part) or titled:
            unsure.append((upto[part.end] - upto[part.first], wordy, part))
    for size, wordy, part in sorted(unsure, key=lambda u: -u[0]):
        if size <= left:
            break
        if not wordy or size == upto[-1]:
            keep(part)
    return [b for b, c in zip(page, cover) if not c]


def _described(tag: str, attributes: str, anchor: bool) -> tuple[int, str]:
    """What the element is, and its class with digits made alike. An ``anchor``'s id says nothing.

    1 is for what is always set aside, 2 for headers, -2 for what is named like one, ``_NAMED`` and ``_NAMED_WORDY`` for
    what is named like something to set aside, else 0.
    """
    kind, label = int(tag in _ASIDE_TAGS) or 2 * (tag == "header"), ""
    if attributes and tag not in ("html", "body"):
        for name, value in _NAMES.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name == "class":
                label = "." + re.sub(r"\d+", "0", value.split()[0]) if value.split() else ""
            if name == "style":
                kind = 1 if "display:none" in value.replace(" ", "") else kind
            elif name == "hidden" or name == "aria-hidden":
                kind = 1 if name == "hidden" or value == "true" else kind
            elif name != "role" and (tag in _INLINE or tag in ("p", "pre")):
                kind = 1 if name == "class" and any(_advert(v) for v in value.split()) else kind
            elif tag not in _CONTENT and not (anchor and name == "id"):
                words = set(re.split(r"[^a-z]+", _BESIDE.sub(" ", value)))
                if kind in (1, 2):
                    continue
                if words & _ASIDE_WORDS:
                    kind = 1 if name == "role" else max(kind, _NAMED_WORDY if words & _WORDY or _ASIDE_WORDS & set(value.split()) else _NAMED)
                elif words & _HEADER_WORDS:
                    kind = 2 if name == "role" else kind or -2
    return kind, label


def _advert(name: str) -> bool:
    """Whether a class names an advert, as ``ad`` and ``ad-banner2`` do but ``ad-hoc`` doesn't."""
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return bool(words & _ADVERT_WORDS) and words <= _ASIDE_WORDS


def votes(page: list[Block]) -> dict[str, float]:
    """What share of a page's text speaks for each container: all of it for the nearest, half for the next one up, and so on."""
    found: dict[str, float] = defaultdict(float)
    total = sum(len(b.text) for b in page) or 1
    prose: dict[str, int] = defaultdict(int)
    for block in page:
        prose[block.path] += block.prose
    for path, size in prose.items():
        weight = size / total
        while path and weight:
            found[path] += weight
            path, weight = path.rpartition("/")[0], weight / 2
    return found


def widened(page: list[Block], path: str) -> str:
    """The container of the whole article of which ``path`` holds a part."""
    for around in _AROUND:
        if found := around.match(path):
            return found[0]
    beside: dict[str, int] = defaultdict(int)
    for block in page:
        beside[block.path] += len(block.text) - 3 * block.linked
    added: dict[str, int] = defaultdict(int)
    for other, size in beside.items():
        steps = takewhile(lambda s: s[0] == s[1], zip(other.split("/"), path.split("/")))
        added["/".join(s[0] for s in steps)] += size
    best, gain = path, 0
    while path:
        path = path.rpartition("/")[0]
        gain += added[path]
        if gain > 0:
            best, gain = path, 0
    return best


def text_under(page: list[Block], path: str | None) -> str:
    """The blocks of the article around the container ``path``, or around the page's own best one, joined by empty lines."""
    if not path or not any(_inside(b, path) for b in page):
        own = votes(page)
        path = max(own, key=lambda p: (own[p], p)) if own else ""
    whole = widened(page, path)
    return "\n\n".join(b.text for b in page if _inside(b, whole))


def _inside(block: Block, path: str) -> bool:
    return f"{block.path}/".startswith(f"{path}/")


def extract(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Replace ``html_col`` of ``pages`` by ``text``, the main text (empty if there is none or the page is null or empty)."""
    host = F.lower(F.regexp_extract(F.col(url_col), r"://([^/?#]+)", 1))
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    source = pages.select(*kept, F.col(html_col).alias("_html"), F.when(host != "", host).alias("_host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_html"):
            total: dict[tuple[str, str], float] = defaultdict(float)
            for name, page in zip(batch.column("_host").to_pylist(), batch.column("_html").to_pylist()):
                for path, share in votes(blocks(page or "")).items():
                    total[name, path] += share
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in total], pa.string()), pa.array([k[1] for k in total], pa.string()), pa.array(total.values(), pa.float64())], names=["_host", "path", "share"]
            )

    counted = source.where("_host is not null").select("_host", "_html").mapInArrow(vote, "_host string, path string, share double")
    # rounded: sums of doubles depend on their order
    containers = counted.groupBy("_host", "path").agg(F.round(F.sum("share"), 6).alias("share")).where("share > 0")
    winners = written(containers.groupBy("_host").agg(F.max_by("path", F.struct("share", "path")).alias("_path")), "host-paths")
    few = winners.count() <= MAX_BROADCAST_HOSTS
    schema = pages.select(*kept).schema.add("text", "string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_html"):
            texts = [text_under(blocks(page or ""), path) for page, path in zip(batch.column("_html").to_pylist(), batch.column("_path").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    joined = source.join(F.broadcast(winners) if few else winners, "_host", "left")
    return joined.select(*kept, "_html", "_path").mapInArrow(read, schema)
