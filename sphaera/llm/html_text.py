"""Main text of web pages from tag-path ratios.

A page's text blocks are grouped by their tag path, the elements from the root
to the block. Paths of an article hold much text and punctuation per block,
those of menus and notices little. Both ratios are smoothed along the page,
multiplied and cut at a threshold. All blocks of the chosen paths are returned,
and the element that holds them adds the article's headings and short paragraphs,
but not the blocks of paths below the threshold that are mostly links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^>\"'])*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_LETTERS = re.compile(r"[a-z]+")
_STOPS = re.compile(r"[.,;:!?]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br".split()
)
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements that never hold article text.
BOILERPLATE = frozenset("head nav footer aside menu dialog button select svg object canvas audio video".split())
#: Names in class, id or role that mark an element as no article text, unless it holds most of the article; so do several joined,
#: or joined with words of ``PLACES``, as in comment-list.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related replies reply respond search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words for the shape or place of an element, which say nothing about what it holds.
PLACES = frozenset(
    "area bar block body bottom box container count entries entry form group header holder inner item items left link links list module "
    "outer panel posts right row section slot stories thread title top unit wrap wrapper zone".split()
)
#: Starting one of these ends an open element of the named kinds that it cannot lie in.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
#: Elements that are part of a text and seldom hold all of it.
_PARTS = frozenset("p ul ol li dl dt dd table thead tbody tfoot tr td th pre blockquote figure section".split())
_SCOPES = frozenset("ul ol dl table article section main body div".split())
THRESHOLD = 0.1


@dataclass
class Block:
    """A run of text between block-level tags, with the elements that it lies in."""

    path: tuple[str, ...]
    places: tuple[int, ...]
    text: str
    linked: int
    doubtful: tuple[int, ...] = ()


@dataclass
class _Page:
    stack: list[tuple[str, str, int, bool, bool]] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def flush(self) -> None:
        text = " ".join(html.unescape("".join(self.pieces)).split())
        if text and not (self.stack and self.stack[-1][3]):
            outer = [e for e in self.stack if e[0] not in INLINE]
            doubtful = tuple(e[2] for e in self.stack if e[4])
            self.blocks.append(Block(tuple(e[1] for e in outer), tuple(e[2] for e in outer), text, self.linked, doubtful))
        self.pieces, self.linked = [], 0

    def close(self, names: set[str] | frozenset[str], until: frozenset[str] = frozenset()) -> None:
        """Ends the innermost open element among ``names``, with all in it, unless one of ``until`` lies between."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in names:
                del self.stack[i:]
                return
            if self.stack[i][0] in until:
                return


def _hidden(name: str, attributes: str, in_article: bool) -> tuple[bool, bool, str]:
    """Whether the element holds no article text for certain, or by its looks, and its class as part of the path."""
    if name in BOILERPLATE or (name == "header" and not in_article):
        return True, False, ""
    if not attributes.strip():
        return False, name == "form", ""
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    marks = " ".join(values.get(k, "") for k in ("class", "id", "role")).split()
    style = values.get("style", "").replace(" ", "")
    unseen = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in style
    labels = LABELS if in_article else LABELS | {"header"}
    labelled = any((parts := set(_LETTERS.findall(m))) & labels and parts <= labels | PLACES for m in marks)
    return unseen, name == "form" or (labelled and name not in ("body", "html", "main", "article")), values.get("class", "")


def _without_doubtful(blocks: list[Block]) -> list[Block]:
    """Leaves out doubtful elements, but for those with most text of the longest article, of main if there is none, or else of the page."""
    held: dict[str, dict[int, int]] = {"article": {}, "main": {}}
    for b in blocks:
        for name, place in zip(b.path, b.places):
            if (sizes := held.get(name.split(".")[0])) is not None:
                sizes[place] = sizes.get(place, 0) + len(b.text)
    sizes = held["article"] or held["main"]
    longest = max(sizes, key=sizes.get, default=None)
    total, inside = 0, {}
    for b in blocks:
        if longest is None or longest in b.places:
            total += len(b.text)
            for place in b.doubtful:
                inside[place] = inside.get(place, 0) + len(b.text)
    return [b for b in blocks if all(2 * inside.get(place, 0) > total for place in b.doubtful)]


def text_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without elements that cannot hold article text. Broken markup is read as browsers do."""
    state, at, place = _Page(), 0, 0
    for tag in iter(lambda: _TAG.search(page, at), None):
        if tag.start() > at:
            text = page[at : tag.start()]
            state.pieces.append(text)
            if any(e[0] == "a" for e in state.stack):
                state.linked += len(text)
        at = tag.end() if tag.end() > tag.start() else tag.start() + 1
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            state.flush()
        elif name == "br":
            state.pieces.append(" ")
        if tag[1]:
            state.close({name}, _SCOPES if name == "p" or name in INLINE else frozenset())
            continue
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            state.close({"p"}, _SCOPES)
        if name in CLOSES:
            state.close(CLOSES[name], _SCOPES)
        place += 1
        outer = state.stack[-1][3] if state.stack else False
        hidden, doubtful, label = _hidden(name, tag[3], any(e[0] in ("article", "main") for e in state.stack))
        state.stack.append((name, f"{name}.{label}" if label else name, place, outer or hidden, doubtful))
    state.pieces.append(page[at:])
    state.flush()
    return _without_doubtful(state.blocks)


def _holder(blocks: list[Block], chosen: np.ndarray) -> tuple[list[str], tuple[int, ...]]:
    """The element of the article, as names and places from the root: it holds most of the ``chosen`` text, given by length."""
    inside: dict[int, float] = {}
    for b, n in zip(blocks, chosen):
        for place in b.places:
            inside[place] = inside.get(place, 0.0) + n
    row = max(zip(chosen, blocks), key=lambda x: (sum(inside[p] >= 0.9 * chosen.sum() for p in x[1].places), x[0]))[1]
    names = [name.split(".")[0] for name in row.path]
    whole = sum(inside[p] >= chosen.sum() for p in row.places)
    depth = sum(inside[p] >= 0.9 * chosen.sum() for p in row.places)
    marked = [d + 1 for d in range(depth) if names[d] in ("article", "main")]
    if marked:
        depth = marked[-1]
    else:
        if whole and names[whole - 1] not in ("html", "body"):
            depth = whole
        while depth > 1 and names[depth - 1] in _PARTS and names[depth - 2] not in ("html", "body"):
            depth -= 1
    return names[:depth], row.places[:depth]


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the article among all text blocks of a page."""
    if not blocks:
        return []
    paths: dict[tuple[str, ...], list[int]] = {}
    for i, b in enumerate(blocks):
        paths.setdefault(b.path, []).append(i)
    length = np.array([len(b.text) for b in blocks], dtype=float)
    stops = np.array([len(_STOPS.findall(b.text)) for b in blocks], dtype=float)
    linked = np.array([min(b.linked, len(b.text)) for b in blocks], dtype=float)
    text_ratio, stop_ratio = np.zeros((2, len(blocks)))
    for rows in paths.values():
        text_ratio[rows] = (length[rows] - linked[rows]).sum() / len(rows)
        stop_ratio[rows] = stops[rows].sum() / len(rows)
    window = np.array([0.25, 0.5, 0.25])
    smooth = lambda x: np.convolve(np.pad(x, 1, mode="edge"), window, mode="valid")
    fused = smooth(text_ratio) * (1 + smooth(stop_ratio))
    score, links = np.zeros((2, len(blocks)))
    for rows in paths.values():
        score[rows] = fused[rows].mean()
        links[rows] = linked[rows].sum() > length[rows].sum() / 2
    chosen = score >= THRESHOLD * score.max()

    names, holder = _holder(blocks, np.where(chosen, length, 0))
    article = bool(names) and names[-1] not in ("html", "body")
    around = holder[:-1] if article else holder
    heading = lambda b: bool(b.path) and re.match(r"h[1-6]\b", b.path[-1])
    within = lambda b, places: b.places[: len(places)] == places
    return [
        b for b, c, menu in zip(blocks, chosen, links) if c or (article and not menu and within(b, holder)) or (heading(b) and within(b, around))
    ]


def main_text(page: str | None) -> str:
    """Article text of one page: its blocks, white space within each as one space, joined by line feeds."""
    return "\n".join(b.text for b in main_blocks(text_blocks(page or "")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``url``, ``text`` (empty for null, empty or text-free
    pages) and ``n_chars``, one row per input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    ids = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(run, f"{ids}, text string, n_chars long")
