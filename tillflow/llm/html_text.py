"""Extract the main text of web pages as the maximum-scoring run of words and tags.

Words score positive and tags negative; words inside an element that labelled
pages show to be a surrounding (a menu, a footer, comments) score nothing. One
linear scan finds the run with the highest sum. The text is that run, completed
to the article or other outer element that holds it, so that short headings and
last lines aren't lost. Where no article is marked up, lists of links at its
edges and discussions with a field for replies are left out by their structure.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from math import log
from typing import Iterable, Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.labelled_pages import LABELLED_PAGES

# A comment, a declaration or a tag with its attributes. Whatever isn't closed
# goes on to the end of the page, so that no part is read twice.
_MARKUP = re.compile(
    r"""<!--(.*?)(?:-->|\Z) | <[!?][^>]*+(?:>|\Z) |
        <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content isn't markup.
RAW_TEXT = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that the next one of their kind closes.
SELF_CLOSING = {"a", "p", "li", "td", "th", "tr", "dt", "dd", "option"}

# Last words of class names that say how an element is laid out, not what it holds.
LAYOUT_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "col", "column", "container", "group", "holder", "icon", "inner", "item", "left",
    "link", "list", "outer", "panel", "right", "row", "section", "slot", "top", "unit", "wrap", "wrapper",
}

# First words of class names that say that a header or footer belongs to the text.
TEXT_WORDS = {"article", "content", "entry", "post", "story"}

# Link-only blocks at an edge of the text are a menu from this number of links on.
MENU_LINKS = 3


class Element:
    """An opened element: its names, the element around it, and the pieces of text it holds."""

    __slots__ = ("tag", "around", "depth", "names", "surrounding", "article", "main", "form", "link", "heading")

    def __init__(self, tag: str, names: frozenset[str], around: Element | None):
        self.tag, self.names, self.around = tag, names, around
        self.depth = around.depth + 1 if around else 0
        # The outermost article and main element that this one is or lies in.
        self.article = around and around.article or (self if tag == "article" else None)
        self.main = around and around.main or (self if tag == "main" else None)
        self.form = self if tag == "form" else around and around.form
        self.link = tag == "a" or bool(around and around.link)
        self.heading = tag in HEADINGS or bool(around and around.heading)
        self.surrounding: bool | None = None

    def lineage(self) -> Iterator[Element]:
        """The element and all around it, from the inside out."""
        element: Element | None = self
        while element:
            yield element
            element = element.around


class Token(NamedTuple):
    """A piece of text or a tag, with the element it stands in; for an opening tag the new one."""

    kind: str  # "text", the tag's name, or "comment"
    value: str
    element: Element


def class_names(attributes: str, in_text: bool) -> Iterator[str]:
    """Each class, id and role as a whole and by its main word, marked with a dot.

    The main word is the last one that doesn't just describe the layout: a
    ``comment-list`` holds comments, but a ``meta-analysis`` is an analysis.
    Names that start with has, no or with tell of something elsewhere. The header
    and footer of the text itself are told from those of the page.
    """
    for name in " ".join(x for found in _NAMES.findall(attributes) for x in found if x).split():
        words = [w.lower().removesuffix("s") for w in re.findall(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}", name)]
        if not words or words[0] in ("ha", "has", "no", "with"):
            continue
        whole = "-".join(words)
        while len(words) > 1 and words[-1] in LAYOUT_WORDS:
            words.pop()
        if words[-1] in ("header", "footer") and (in_text or words[0] in TEXT_WORDS):
            yield f"article {words[-1]}"
        else:
            yield from {f".{whole}", f".{words[-1]}"}


def _opened(tag: str, attributes: str, around: Element) -> Element:
    # The header and footer of an article aren't those of the page, and the
    # classes of a whole page tell of everything on it.
    in_text = bool(around.article or around.main)
    classes = () if tag in ("html", "body", "main") else frozenset(class_names(attributes, in_text))
    text_header = tag in ("header", "footer") and (in_text or f"article {tag}" in classes)
    return Element(tag, frozenset([f"article {tag}" if text_header else tag, *classes]), around)


def tokens(page: str) -> Iterator[Token]:
    """Read a page as texts, tags and comments in page order, in one pass."""
    element = Element("", frozenset(), None)
    open_tags: Counter[str] = Counter()
    at = 0
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            yield Token("text", page[at : found.start()], element)
        at = found.end()
        comment, closing, tag, attributes = found.groups()
        if comment is not None:
            yield Token("comment", comment, element)
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW_TEXT and not closing:
            end = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            if tag == "textarea":
                yield Token(tag, "", element)
            continue
        if closing:
            while open_tags[tag]:
                open_tags[element.tag] -= 1
                last, element = element.tag, element.around
                if last == tag:
                    break
        elif tag not in VOID:
            if element.tag == tag and tag in SELF_CLOSING:
                open_tags[tag] -= 1
                element = element.around
            element = _opened(tag, attributes, element)
            open_tags[tag] += 1
        yield Token(tag, "", element)
    if at < len(page):
        yield Token("text", page[at:], element)


class Weights(NamedTuple):
    """What labelled pages teach: the cost of each tag, and the names of surrounding elements."""

    tags: dict[str, float]
    surroundings: frozenset[str]


def learn_weights(pages: Iterable[str]) -> Weights:
    """Learn from pages whose main text stands between ``<!--main-->`` and ``<!--/main-->``.

    A tag costs the more words, the more it stands outside main text. An element
    name is a surrounding if words inside such elements are much rarer in main
    text than words are in general.
    """
    tags, words = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}
    for page in pages:
        inside = False
        for token in tokens(page):
            if token.kind == "comment":
                inside = {"main": True, "/main": False}.get(token.value, inside)
            elif token.kind == "text":
                names = frozenset().union(*(e.names for e in token.element.lineage()))
                words[inside].update({name: len(token.value.split()) for name in names | {""}})
            else:
                tags[inside][token.kind] += 1
    usual = log((words[True][""] + 1) / (words[False][""] + 1))
    # Text-level elements occur anywhere and say nothing about their surroundings.
    surroundings = {
        name
        for name in words[False].keys() - INLINE
        if log((words[True][name] + 0.5) / (words[False][name] + 0.5)) < usual - 1.5
    }
    costs = {tag: min(3.0, max(0.2, (tags[False][tag] + 0.5) / (tags[True][tag] + 0.5))) for tag in tags[True] | tags[False]}
    return Weights(costs, frozenset(surroundings))


@lru_cache(maxsize=1)
def default_weights() -> Weights:
    return learn_weights(LABELLED_PAGES)


class Piece(NamedTuple):
    """A text outside all surroundings, with the number of its block and its words."""

    block: int
    value: str
    element: Element
    words: int


def _is_surrounding(element: Element, surroundings: frozenset[str]) -> bool:
    """Whether the element or one around it is a surrounding; remembered, so each is looked at once."""
    unknown = []
    at: Element | None = element
    while at and at.surrounding is None:
        unknown.append(at)
        at = at.around
    inherited = bool(at and at.surrounding)
    for at in reversed(unknown):
        inherited = at.surrounding = inherited or not at.names.isdisjoint(surroundings)
    return inherited


def main_text(page: str, weights: Weights | None = None) -> str:
    """The page's main text, one line per block; empty if the page has none.

    White space inside a block becomes one space. Character references are
    decoded. Nothing else of the region is changed, dropped or shortened.
    """
    tags, surroundings = weights or default_weights()
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    pieces: list[Piece] = []
    replies: list[Element] = []  # what holds a field for replies
    block = 0
    for kind, value, element in tokens(page):
        if kind == "text":
            if _is_surrounding(element, surroundings):
                continue
            pieces.append(Piece(block, value, element, len(value.split())))
            total += pieces[-1].words
            if total > best:
                best, region = total, (start, len(pieces))
        elif kind == "textarea":
            replies.append(element.form.around if element.form else element)
        elif kind != "comment":
            if kind == "br":
                pieces.append(Piece(block, " ", element, 0))
            elif kind not in INLINE:
                block += 1
            total -= tags.get(kind, 1.0)
            if total <= 0:
                total, start = 0.0, len(pieces)
    blocks, last = [], -1
    for piece in _completed(pieces, *region, replies) if best else []:
        if piece.block != last:
            blocks.append([])
            last = piece.block
        blocks[-1].append(piece.value)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def _completed(pieces: list[Piece], start: int, end: int, replies: list[Element]) -> list[Piece]:
    """All pieces of the element that holds the main text, given the best run of pieces.

    That is the run's only article, or the one with at least half of its words,
    or else such a main element. Without one it is the outermost element around the run that
    isn't the whole page, less menus and discussions. Inner elements may hold
    the body without its heading.
    """
    run = pieces[start:end]
    half = sum(p.words for p in run) / 2
    for kind in ("article", "main"):
        words: Counter[Element | None] = Counter()
        for piece in run:
            if holder := getattr(piece.element, kind):
                words[holder] += piece.words
        holder, most = words.most_common(1)[0] if words else (None, 0)
        if most and (len(words) == 1 or most >= half):
            return _without_replies([p for p in pieces if getattr(p.element, kind) is holder], replies)
    around = {e for e in run[-1].element.lineage()}
    shared = [e for e in run[0].element.lineage() if e in around and e.tag not in ("", "html", "body")]
    if shared:
        first, last = (_edge(pieces, at, step, shared[-1]) for at, step in ((start, -1), (end - 1, 1)))
        run = pieces[first : last + 1]
    return _without_menus(_without_replies(run, replies))


def _edge(pieces: list[Piece], at: int, step: int, holder: Element) -> int:
    """The last piece in one direction that still lies in the holder."""
    inside = {holder: True}

    def held(element: Element) -> bool:
        passed = []
        while element not in inside and element.depth > holder.depth:
            passed.append(element)
            element = element.around
        found = inside.get(element, False)
        inside.update(dict.fromkeys(passed, found))
        return found

    while 0 <= at + step < len(pieces) and held(pieces[at + step].element):
        at += step
    return at


def _without_replies(run: list[Piece], replies: list[Element]) -> list[Piece]:
    """Leave out discussions: elements with a field for replies that begin after the text does."""
    if not replies or not run:
        return run
    discussions = set(replies) - set(run[0].element.lineage())
    known: dict[Element | None, bool] = {None: False}

    def discussed(element: Element | None) -> bool:
        passed = []
        while element not in known:
            passed.append(element)
            if element in discussions:
                known[element] = True
                break
            element = element.around
        known.update(dict.fromkeys(passed, known[element]))
        return known[element]

    return [p for p in run if not discussed(p.element)]


def _without_menus(run: list[Piece]) -> list[Piece]:
    """Leave out lists of links before and after the text, the latter with their heading."""
    blocks: dict[int, list[Piece]] = {}
    for piece in run:
        if piece.words:
            blocks.setdefault(piece.block, []).append(piece)

    def kind(block: list[Piece]) -> tuple[bool, int]:
        """Whether the block is a heading, and its number of links if it holds nothing else."""
        heading, links = any(p.element.heading for p in block), 0
        for piece in block:
            if not piece.element.link and re.search(r"\w", piece.value):
                return heading, 0
            links += piece.element.link
        return heading, links

    def menu(numbers: list[int]) -> set[int]:
        dropped, links = set(), 0
        for number in numbers:
            heading, found = kind(blocks[number])
            if heading or not found:
                return (dropped | {number} if heading and numbers[0] > number else dropped) if links >= MENU_LINKS else set()
            dropped.add(number)
            links += found
        return set()  # nothing but links

    numbers = list(blocks)
    dropped = menu(numbers) | menu(numbers[::-1])
    return [p for p in run if p.block not in dropped]


def extract_main_text(pages: DataFrame, id_column: str, url_column: str, html_column: str) -> DataFrame:
    """Extract the main text of every whole page.

    Returns one row per input row, repeated rows included: the id, the URL,
    ``text`` (empty for NULL, empty and text-free pages) and ``n_chars``, its
    code points. Other columns play no part.
    """

    @F.arrow_udf(T.StringType())
    def text_of(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in column], pa.string())

    extracted = pages.select(F.col(id_column).alias(id_column), F.col(url_column).alias(url_column), text_of(F.col(html_column)).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
