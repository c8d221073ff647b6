"""Main text of web pages: paragraphs score their ancestors, and the best container is kept."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equisieve.llm.arrow_text import text_slices

# Elements whose content is never the article: code, forms, menus and page furniture.
DROPPED = frozenset(
    "script style noscript template svg math iframe object canvas head title form button select textarea input "
    "nav header footer aside dialog menu".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that a new one of the given kind ends, up to the nearest container.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr"}),
}
# Elements that end an open paragraph, beside the blocks.
ENDS_P = BLOCKS | frozenset("nav header footer aside dialog menu form".split())
# What a head may hold; anything else ends it, except inside the elements of HEAD_INNER.
HEAD_PARTS = frozenset("head title base link meta style script noscript template".split())
HEAD_INNER = frozenset("noscript template svg object title".split())
CONTAINERS = frozenset("html body article section main div table ul ol dl blockquote td th".split())
# Where the search for an element to end stops.
BOUNDS = CONTAINERS | DROPPED
# Words in class, id or role that mark menus, notices, adverts and reader comments, but not after has-, with- or no-.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|cookies?|consent|disqus|footer|header|masthead|menu|"
    r"nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|skip|social|sponsor\w*|"
    r"subscribe|toolbar|widget|complementary|contentinfo|search|alert|modal)(?:$|[\s_-])",
    re.I,
)
# Furniture that may hold more text than the article but never lies around it.
APART = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|comment-?list|cookies?|consent|disqus|popup|promo\w*|related|replies|respond|sponsor\w*)(?:$|[\s_-])",
    re.I,
)
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|page|post|story|text)(?:$|[\s_-])", re.I)
SPACE = re.compile(r"\s+")


class Element:
    """An element of the page: its children, and the text blocks that lie directly in it."""

    __slots__ = ("tag", "parent", "parts", "score", "hint", "shown", "marked")

    def __init__(self, tag: str, parent: Element | None, hint: str = ""):
        self.tag, self.parent, self.hint = tag, parent, hint
        self.parts: list[Element | str] = []
        self.score = 0.0
        self.shown = True
        # The nearest element from here upwards that is marked as furniture.
        self.marked: Element | None = parent.marked if parent else None


class PageTree(HTMLParser):
    """Builds the tree of a page without the elements that never hold the article.

    These are opened and closed like all others, so that a missing end tag loses nothing after
    them, but no parent lists them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        # The open elements below the root, and where those of each tag stand among them.
        self.path: list[Element] = []
        self.places: dict[str, list[int]] = {}
        self.in_head = False
        self.furniture: list[Element] = []
        self.articles: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.in_head and tag not in HEAD_PARTS:
            self._end_head(frozenset() if tag == "body" else HEAD_INNER)
        told = {name: value or "" for name, value in attrs}
        hint = " ".join(told.get(name, "") for name in ("class", "id", "role"))
        hidden = "hidden" in told or told.get("aria-hidden") == "true" or "display:none" in told.get("style", "").replace(" ", "")
        heading = tag == "header" and "article" in self.places
        if tag in ENDS_P:
            self._end_open("p", BOUNDS)
        for other in CLOSED_BY.get(tag, ()):
            self._end_open(other, BOUNDS - {"td", "th"})
        element = Element(tag, self.at, hint)
        wanted = heading or not (tag in DROPPED or hidden)
        element.shown = wanted and self.at.shown
        if wanted:
            self.at.parts.append(element)
        if element.shown and not heading and tag not in ("html", "body"):
            marked = FURNITURE.search(hint)
            if tag in ("article", "main"):
                self.articles += [] if marked else [element]
            elif marked:
                element.marked = element
                self.furniture.append(element)
        if tag not in VOID:
            self.at = element
            self.places.setdefault(tag, []).append(len(self.path))
            self.path.append(element)
            self.in_head = self.in_head or tag == "head"

    def handle_endtag(self, tag: str) -> None:
        if tag == "head":
            self._end_head(frozenset())
        else:
            self._end_open(tag, frozenset() if tag in BLOCKS or tag in DROPPED else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.in_head and self.at.tag == "head" and data.strip():
            self._end_head(frozenset())
        self.at.parts.append(data)

    def _end_head(self, within: frozenset[str]) -> None:
        if self.in_head and self._end_open("head", within):
            self.in_head = False

    def drop_furniture(self) -> None:
        """Empty the elements marked as furniture, except layout around the article.

        That is what holds the only article or main element, or on a page without one, most of
        the points of all text.
        """
        around = next((e for e in self.articles if not e.marked), self.articles[0] if self.articles else None)
        kept = set()
        while around and around.marked:
            kept.add(around.marked)
            around = around.marked.parent
        points, total = dict.fromkeys(self.furniture, 0.0), 0.0
        if self.furniture and not self.articles:
            for owner, text, linked in blocks_of(self.root):
                total += points_of(text, linked)
                if owner.marked:
                    points[owner.marked] += points_of(text, linked)
        for element in reversed(self.furniture):
            if element.parent.marked:
                points[element.parent.marked] += points[element]
            if element not in kept and (APART.search(element.hint) or points[element] <= total / 2):
                # An empty inline element leaves the text around it in one block.
                element.tag, element.parts = "span", []

    def _end_open(self, tag: str, within: frozenset[str]) -> bool:
        """Close the nearest open ``tag`` unless an element of ``within`` lies between; whether it did.

        Takes no longer on deep pages, however many end tags match nothing.
        """
        if tag not in self.places:
            return False
        place = self.places[tag][-1]
        if any(self.places[other][-1] > place for other in self.places.keys() & within):
            return False
        self.at = self.path[place].parent
        while len(self.path) > place:
            closed = self.path.pop().tag
            self.places[closed].pop()
            if not self.places[closed]:
                del self.places[closed]
        return True


def points_of(text: str, linked: int) -> float:
    """Points of a block for its length and its commas, less the more of it lies in links."""
    return (1 + min(len(text) / 100, 3) + text.count(",")) * (1 - linked / len(text))


def blocks_of(element: Element) -> list[tuple[Element, str, int]]:
    """The text blocks under an element in page order, each with its element and its characters in links."""
    blocks: list[tuple[Element, str, int]] = []
    words: list[str] = []
    linked = 0
    owner = element

    def finish() -> None:
        nonlocal linked
        text = SPACE.sub(" ", "".join(words)).strip()
        if text:
            blocks.append((owner, text, min(linked, len(text))))
        words.clear()
        linked = 0

    # A list of steps stands for recursion, which deep pages would exhaust.
    steps: list[tuple[Element | str | None, Element, bool]] = [(element, element, False)]
    while steps:
        part, holder, in_link = steps.pop()
        if isinstance(part, str):
            words.append(part)
            linked += len(part.strip()) if in_link else 0
        elif part is None:
            finish()
            owner = holder
        elif part.tag in BLOCKS:
            finish()
            owner = part
            steps.append((None, holder, False))
            steps += [(inner, part, in_link) for inner in reversed(part.parts)]
        elif part.tag == "br":
            finish()
        else:
            steps += [(inner, holder, in_link or part.tag == "a") for inner in reversed(part.parts)]
    finish()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one on each line.

    Every block of text gives its parent points for its length and its commas, less the more
    of it lies in links, half of them to the grandparent and a third to the next. The element
    with most points is the article's container; neighbours of it that are like it, by points
    or as plain paragraphs, are kept too. White space inside a block becomes one space.
    """
    page = PageTree()
    page.feed(html or "")
    page.close()
    page.drop_furniture()
    blocks = blocks_of(page.root)
    scored: dict[int, Element] = {}
    for owner, text, linked in blocks:
        points = points_of(text, linked)
        above = owner.parent or owner
        for share in (1.0, 0.5, 1 / 3):
            above.score += points * share * (1.25 if above.score == 0 and (above.tag in ("article", "main") or ARTICLE.search(above.hint)) else 1)
            scored[id(above)] = above
            if not above.parent:
                break
            above = above.parent
    if not scored:
        return ""
    best = max(scored.values(), key=lambda e: e.score)
    # An article element around the best container holds its headings and all its sections.
    at = best
    while at:
        if at.tag in ("article", "main"):
            best = at
            if at.tag == "article":
                break
        at = at.parent
    kept = [best]
    if best.parent and best.tag not in ("article", "main", "body", "html"):
        kept = [e for e in best.parent.parts if isinstance(e, Element) and (e is best or _belongs(e, best))]
    return "\n".join(text for element in kept for _, text, _ in blocks_of(element))


def _belongs(element: Element, best: Element) -> bool:
    """Whether a neighbour of the best container is part of the article."""
    if element.score >= max(2.0, 0.2 * best.score):
        return True
    if element.tag not in BLOCKS:
        return False
    blocks = blocks_of(element)
    size, linked = sum(len(text) for _, text, _ in blocks), sum(links for _, _, links in blocks)
    return element.tag in ("p", "h1", "h2", "h3", "blockquote", "pre") and size > 0 and linked < 0.25 * size


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """The main text of every page: ``page_id``, the columns named in ``keep``, ``text``.

    A null or empty page has an empty text. Pages are parsed whole; repeated rows stay.
    """
    schema = T.StructType(
        [T.StructField("page_id", pages.schema[id_column].dataType), *[pages.schema[c] for c in keep], T.StructField("text", T.StringType())]
    )

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "__html"):
            texts = [main_text(html) for html in part.column("__html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], schema.names)

    chosen = pages.select(F.col(id_column).alias("page_id"), *keep, F.col(html_column).alias("__html"))
    return chosen.mapInArrow(extracted, schema)
