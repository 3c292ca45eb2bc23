"""Extract the main text of web pages by composite text density.

Each element of a page gets a density: its characters per tag, raised by little link text and
lowered where most characters or tags belong to links. An element's score is the sum of its
children's densities, so a container of many text blocks beats any single block in it. From the
element with the highest score, the path up to the body gives the threshold: the lowest density
on that path. Every element that reaches the threshold gives the part of it with the highest score.

Headings, closing words and small tables are too short to reach it by themselves. They are kept with the
text they belong to: in an article that holds kept text, in an element most of whose parts are
kept, and as headings right before kept text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never page text.
SILENT = frozenset("script style noscript template head title iframe object svg canvas select textarea button".split())
#: Elements whose content is read as plain characters up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
#: Page furniture by element.
FURNITURE = frozenset("nav header footer aside form dialog menu".split())
#: Page furniture by a word in class, id or role.
FURNITURE_WORDS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
 cookie cookies consent discussion disqus feedback footer header login menu modal nav navbar navigation newsletter notice notices
 pagination pager popup promo promotion related reply replies respond responses share sharing sidebar signup social
 sponsor sponsored subscribe toolbar widget contentinfo complementary search""".split())
#: Words that say nothing about what an element holds.
NEUTRAL_WORDS = frozenset("""area bar block bottom box button buttons container content count form global group inner item items left links
 list main outer page panel reader right section site slot title top unit user wrap wrapper""".split())
#: Elements that do not end a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small
 span strike strong sub sup time tt u var wbr img""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: An opening tag of these ends an open paragraph.
BLOCKS = frozenset("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure
 footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul""".split())
#: An opening tag ends an open element of the same kind of list or table part.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
#: Such an element holds the search for an open sibling.
SCOPES = {"ul", "ol", "dl", "table", "select", "menu"}

#: A comment, a tag, or a declaration. A tag that is never closed ends before the next one.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/><"']*+)((?:[^<>"']|"[^"]*+"|'[^']*+')*+)(?:>|(?=<)|\Z)|<[!?][^<>]*+>?""", re.DOTALL)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)
SPACE = re.compile(r"\s+")


class Element:
    """One element with its own text and what lies below it."""

    __slots__ = ("name", "parent", "parts", "silent", "linked", "block", "outer", "listed", "in_article", "chars", "tags", "link_chars", "link_tags",
                 "density", "loose", "score", "best", "kept", "shown", "taken")

    def __init__(self, name: str, parent: Element | None, silent: bool):
        self.name, self.parent, self.silent = name, parent, silent
        self.linked = name == "a" or parent is not None and parent.linked
        self.block = name not in INLINE and name != "br"
        # The nearest element from here upwards that is not inline, the nearest part or scope of a list or table.
        self.outer = self if parent is None or name not in INLINE else parent.outer
        self.listed = self if parent is None or name in SIBLINGS or name in SCOPES else parent.listed
        self.in_article = name == "article" or parent is not None and parent.in_article
        self.parts: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = self.taken = 0
        self.density = self.loose = self.score = 0.0
        self.best, self.kept, self.shown = self, False, False


def _is_furniture(name: str, attributes: str) -> bool:
    if name in FURNITURE:
        return True
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return True
        if key in ("class", "id", "role"):  # sidebar-left is furniture, has-sidebar is not
            for label in value.split():
                words = set(re.findall(r"[a-z]+", label)) - NEUTRAL_WORDS
                if words and words <= FURNITURE_WORDS:
                    return True
    return False


def parse(page: str) -> Element:
    """The element tree of a page, with unclosed and stray tags put right as browsers do."""
    root = Element("html", None, False)
    at, place = root, 0
    still_open: Counter[str] = Counter()

    def close(node: Element) -> Element:
        """End every open element up to node, and go on in its parent."""
        inner = at
        while inner is not node.parent:
            still_open[inner.name] -= 1
            inner = inner.parent
        return inner

    while (found := TOKEN.search(page, place)) is not None:
        if found.start() > place:
            at.parts.append(page[place:found.start()])
        place = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            if still_open[name] > 0:
                node = at
                while node.name != name:
                    node = node.parent
                at = close(node)
            continue
        if name in ("html", "body"):
            continue
        if name in BLOCKS:
            if at.outer.name == "p":
                at = close(at.outer)
        elif name in SIBLINGS:
            node = at.listed
            while node.parent is not None and node.name not in SCOPES and node.name not in SIBLINGS[name]:
                node = node.parent.listed
            if node.name in SIBLINGS[name]:
                at = close(node)
        own_heading = name == "header" and at.in_article  # an article's own heading is part of its text
        child = Element(name, at, at.silent or name in SILENT or _is_furniture(name, found[3]) and not own_heading)
        at.parts.append(child)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, place)
            place = end.end() if end else len(page)
        elif name not in VOID and not found[3].endswith("/"):
            still_open[name] += 1
            at = child
    if place < len(page):
        at.parts.append(page[place:])
    return root


def _in_order(root: Element) -> list[Element]:
    """Every element, parents first."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [part for part in reversed(node.parts) if isinstance(part, Element)]
    return found


def _density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Composite text density. Counts of zero are read as one, so text without links has one too."""
    if chars <= 0:
        return 0.0
    tags, links, link_tags, other = max(tags, 1), max(link_chars, 1), max(link_tags, 1), max(chars - link_chars, 1)
    base = math.log(chars * links / other + link_share * chars + math.e)
    return chars / tags * max(math.log(chars / links * tags / link_tags) / math.log(base), 0.0)


def measure(root: Element) -> list[Element]:
    """Fill in counts, densities and scores; returns the elements, parents first."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                own = 0 if node.silent else len(SPACE.sub("", part))
                node.chars += own
                node.link_chars += own if node.linked else 0
            else:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.name == "a")
                node.block = node.block or part.block
    link_share = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        if node.silent or not node.chars:
            continue
        node.density = _density(node.chars, node.tags, node.link_chars, node.link_tags, link_share)
        chars, tags, link_chars, link_tags = node.chars, node.tags, node.link_chars, node.link_tags
        inner = [part for part in node.parts if isinstance(part, Element) and part.block]
        for part in inner:
            chars, tags = chars - part.chars, tags - part.tags - 1
            link_chars, link_tags = link_chars - part.link_chars, link_tags - part.link_tags - (part.name == "a")
        node.loose = _density(chars, tags, link_chars, link_tags, link_share)  # text outside inner blocks
        node.score = node.loose + sum(part.density for part in inner)
        for part in inner:
            if part.best.score > node.best.score:
                node.best = part.best
    return nodes


def _keep_what_belongs(node: Element, threshold: float) -> None:
    """Count the kept characters of an element whose parts are done, and keep short parts with them."""
    inner = [part for part in node.parts if isinstance(part, Element) and part.block and not part.silent and part.chars]
    for part, following in zip(reversed(inner[:-1]), reversed(inner[1:]), strict=True):
        if part.name in HEADINGS and following.taken:
            part.kept, part.taken = True, part.chars
    loose = node.chars - sum(part.chars for part in inner)
    node.taken = sum(part.taken for part in inner) + (loose if node.loose >= threshold else 0)
    if node.taken and not node.kept and node.parent is not None:
        largest = max(inner, key=lambda part: part.taken, default=node)
        more = node.taken - largest.taken
        node.kept = node.name == "article" or more > 0 and 2 * more >= node.chars - largest.chars
    if node.kept:
        node.taken = node.chars


def select(root: Element) -> None:
    """Mark the elements whose own text, outside inner blocks, is shown."""
    nodes = measure(root)
    root.kept = root.best.score <= 0
    node, threshold = root.best, root.best.density
    while node is not None:
        threshold, node = min(threshold, node.density), node.parent
    for node in nodes:
        if node.block and not node.silent and node.density >= threshold:
            node.best.kept = True
    for node in reversed(nodes):
        if node.block and not node.silent:
            _keep_what_belongs(node, threshold)
    for node in nodes:
        above = node.parent
        node.kept = node.kept or above is not None and above.kept
        node.shown = node.kept or (node.loose >= threshold if node.block or above is None else above.shown)


def main_text(page: str | None) -> str:
    """The main text of a page; empty for null, for no text, and where all text is furniture."""
    root = parse(page or "")
    select(root)
    blocks: list[list[str]] = [[]]
    waiting: list[Element | str | None] = [root]
    while waiting:
        part = waiting.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif not part.silent:
            own = [x for x in reversed(part.parts) if part.shown or isinstance(x, Element)]
            waiting += own if part.name in INLINE else [None, *own, None]
    texts = (SPACE.sub(" ", html.unescape("".join(block))).strip() for block in blocks)
    return " ".join(text for text in texts if text)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars), one row per row of pages (page_id, url, html).

    Null html has an empty text; other columns are ignored and repeated rows are kept. Character
    references are decoded, white space in a block becomes one space, and blocks are joined in page
    order by one space.
    """
    kinds = dict(pages.dtypes)
    return pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url string, text string, n_chars bigint")
