"""Extraction of the main text of web pages by composite text density.

Every block element of a page gets its characters per tag, lowered where much
of its text is links. The element whose children have the greatest sum of
densities is the core of the page. Of the blocks beside it and beside its
ancestors, those stay that reach the least density on the path from the core to
the body and hold at least half as much unlinked text per tag as the core, with
their headings; sparser ones are menus, adverts, notices or comments. Paragraphs,
headings and lists without any link stay however short they are. Elements made for such parts are left out beforehand, and so are parts
named like them and forms, unless they hold most of the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from quadro.sources.tables import read_raw

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 "
    "header hgroup li main ol p pre section summary table tbody tfoot thead tr ul".split())
# Elements that never hold main text.
ASIDE = frozenset(
    "aside audio button canvas dialog footer head iframe menu nav noscript object script select style svg template "
    "textarea title video".split())
# Words in class, id or role that name such parts.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Parts with these names stay out even where they outweigh the article.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
# Words that say where or how a named part stands. A name with other words besides is about its contents, like share-price.
PLACE_WORDS = frozenset(
    "area article bar block bottom box button buttons container content form global google header inner item items left links list "
    "main outer page panel post posts primary reader readers right secondary section site slot the thread top unit user users wrap "
    "wrapper".split())
# A name with one of these describes the layout of what surrounds such a part.
LAYOUT_WORDS = frozenset("has no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header hgroup".split())
# Elements for running text, as against boxes for anything.
TEXTS = frozenset("blockquote dl figure ol p pre table ul".split())
# Elements that their own kind closes, up to the nearest container.
SIBLINGS = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"),
            "option": ()}
WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    parent: Block | None
    number: int
    name: str = ""
    most: float = 0.0  # left out if it holds no more than this share of the page's text
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    last: int = 0  # number of the last block inside
    prose: bool = True  # whether all text is in paragraphs, headings, lists or tables
    children: list[Block] = field(default_factory=list)

    @property
    def mostly_links(self) -> bool:
        return 2 * self.link_chars > self.chars

    @property
    def fullness(self) -> float:
        """Unlinked characters per tag, the block's own tag counted as in its parent."""
        return (self.chars - self.link_chars) / (self.tags + 1)


def aside_share(tag: str, attrs: list[tuple[str, str | None]]) -> float | None:
    """Up to which share of the page's text an element is left out for its
    name or for being a form; None if it is not."""
    if tag in HEADINGS or tag in ("html", "body", "main", "article"):
        return None
    share = 0.5 if tag == "form" else None
    for key, value in attrs:
        for name in (value or "").split() if key in ("class", "id", "role") else ():
            words = {w.lower() for w in WORDS.findall(name)}
            if words.isdisjoint(ASIDE_WORDS) or words & LAYOUT_WORDS or words - ASIDE_WORDS - PLACE_WORDS:
                continue
            if words & COMMENT_WORDS:
                return 0.95
            share = 0.5
    return share


class PageReader(HTMLParser):
    """Reads a page into blocks and their text runs, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block(None, 0)]
        # open elements: name, nearest block (None inside left-out parts), whether inside a link
        self.open: list[tuple[str, Block | None, bool]] = [("", self.blocks[0], False)]
        self.places: dict[str, list[int]] = {}  # of the open elements by name
        # number of the block, whether the text starts anew, text
        self.runs: list[tuple[int, bool, list[str]]] = []
        self.broken = True

    def left_out(self, tag: str) -> bool:
        return tag in ASIDE or tag == "header" and self.innermost(("article", "main")) < 0

    def innermost(self, names: tuple[str, ...]) -> int:
        """Where the innermost open element with one of ``names`` stands, or -1."""
        return max((places[-1] for name in names if (places := self.places.get(name))), default=-1)

    def close_until(self, names: tuple[str, ...], barriers: tuple[str, ...]) -> None:
        last = self.innermost(names)
        if last > self.innermost(barriers):
            for name, _, _ in self.open[last:]:
                self.places[name].pop()
                self.broken |= name in BLOCKS
            del self.open[last:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in ASIDE:
            self.close_until(("p",), ("td", "th", "table", "button", "article", "section", "div"))
        if tag in SIBLINGS:
            self.close_until((tag,) if tag not in ("dt", "dd") else ("dt", "dd"), SIBLINGS[tag])
        _, block, linked = self.open[-1]
        if block:
            block.tags += 1
            block.link_tags += tag == "a"
        if tag in ("br", "td", "th"):
            self.handle_data(" ")
        if tag in VOID:
            self.broken |= tag == "hr"
            return
        share = aside_share(tag, attrs)
        if block and self.left_out(tag):
            block.tags -= 1
            block = None
        elif block and (tag in BLOCKS or share):
            block = Block(block, len(self.blocks), tag, share or 0.0)
            self.blocks.append(block)
        self.broken |= tag in BLOCKS or tag in ASIDE
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, block, linked or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self.close_until((tag,), ("article", "body") if tag in ("p", "b", "i", "em", "strong", "a", "span") else ())
            self.broken |= tag in BLOCKS

    def handle_data(self, data: str) -> None:
        _, block, linked = self.open[-1]
        if block is None:
            return
        if self.broken or not self.runs or self.runs[-1][0] != block.number:
            self.runs.append((block.number, self.broken, []))
            self.broken = False
        self.runs[-1][2].append(data)
        chars = len(data.strip())
        block.chars += chars
        block.link_chars += chars * linked


def density(block: Block, page: Block) -> float:
    """Characters per tag, less for links: the logarithm's base grows with the
    ratio of link text to other text, in the block and on the page."""
    if not block.chars:
        return 0.0
    links, link_tags = max(1, block.link_chars), max(1, block.link_tags)
    base = log(block.chars / max(1, block.chars - block.link_chars) * block.link_chars
               + page.link_chars / page.chars * block.chars + e)
    return block.chars / block.tags * max(0.0, log(block.chars / links * block.tags / link_tags) / log(max(base, 1.01)))


def leave_out_asides(blocks: list[Block]) -> list[Block]:
    """Take the parts named as asides, and forms, out of the tree unless they
    hold too much of the page's text and no article lies elsewhere; the blocks
    that stay, in page order."""
    held = [b.chars for b in blocks]
    for block in reversed(blocks):  # children come after their parents
        block.last = max(block.number, block.last)
        if up := block.parent:
            up.last = max(up.last, block.last)
            held[up.number] += held[block.number]
    articles = [b.number for b in blocks if b.name in ("article", "main") and held[b.number]]
    stay, gone = [], -1
    for block in blocks:
        if block.number <= gone:
            continue
        bulk = held[block.number] > block.most * held[0] and (
            not articles or any(a <= block.last and block.number <= blocks[a].last for a in articles))
        if block.most and not bulk:
            gone = block.last
            block.parent.tags -= 1
        else:
            stay.append(block)
            if block.parent:
                block.parent.children.append(block)
    return stay


def beside(parent: Block, inner: Block, core: Block, dense: set[int]) -> Iterator[Block]:
    """The children of ``parent``, an ancestor of the core, that belong to the
    main text besides ``inner``, the one that holds the core. ``dense`` are the
    blocks that reach the threshold."""
    declared = parent.name in ("article", "main", "section")
    follows = False  # whether the next block after a heading belongs to the text
    for block in reversed(parent.children):
        if block is inner:
            follows = True
            continue
        if block.name not in HEADINGS:
            follows = block.prose and block.chars > 0 and not block.link_tags or not block.mostly_links and (
                block.number in dense and 2 * block.fullness >= core.fullness
                or declared and (block.name in TEXTS or block.name == core.name == "section"))
        if follows:
            yield block
        elif block.number < core.number:
            inside = [block]
            while inside:  # the title may stand in a box of its own
                part = inside.pop()
                if part.name == "h1":
                    yield part
                inside += part.children


def boxes(core: Block) -> Iterator[Block]:
    """What lies right inside the core without belonging to the text: lists of
    links that no heading introduces and, where the text itself is in
    paragraphs, sparse boxes with links or directly on the page."""
    if core.mostly_links:
        return
    prose = [c for c in core.children if c.name in TEXTS and not c.mostly_links]
    full = sum(c.chars - c.link_chars for c in prose) / max(1, sum(c.tags + 1 for c in prose))
    if 2 * sum(c.chars for c in prose) < core.chars:
        full = 0.0
    for before, block in zip([None, *core.children], core.children):
        if block.mostly_links and block.link_tags > 2:
            if not (before and before.name in HEADINGS):
                yield block
        elif block.name == "div" and 2 * block.fullness < full and (block.link_tags > 2 or core.name in ("", "body")):
            if not any(c.name in TEXTS - {"p", "ul"} or c.name in HEADINGS for c in block.children):
                yield block


def main_text(html: str | None) -> str:
    """The main text of a page: blocks in page order, joined by blank lines,
    with white space inside a block reduced to single spaces. A null, empty or
    textless page gives an empty text; unclosed markup is read to its end."""
    html = html or ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match("</?[A-Za-z!]?", html[cut:])[0] != "<":
        html = html[:cut]  # the page ends within a tag
    reader = PageReader()
    reader.feed(html)
    reader.close()
    loose = {b.number for b in reader.blocks if not b.mostly_links}  # by the text outside inner blocks
    blocks = leave_out_asides(reader.blocks)
    for block in reversed(blocks):
        block.prose = block.name in TEXTS | HEADINGS or block.prose and not block.chars > sum(c.chars for c in block.children)
        if up := block.parent:
            up.prose &= block.prose
            for part in ("chars", "tags", "link_chars", "link_tags"):
                setattr(up, part, getattr(up, part) + getattr(block, part))
    page = blocks[0]
    if not page.chars:
        return ""
    own = {b.number: density(b, page) for b in blocks}
    core = max(blocks, key=lambda b: (sum(own[c.number] for c in b.children) or own[b.number], -b.number))
    path, above = [own[core.number]], core.parent
    while above and above.parent:  # up to the body, without the page around it
        path.append(own[above.number])
        above = above.parent
    dense = {number for number, value in own.items() if value >= min(path)}
    chosen = bytearray(len(reader.blocks))

    def choose(block: Block, value: int = 1) -> None:
        chosen[block.number : block.last + 1] = bytes([value]) * (block.last + 1 - block.number)

    choose(core)
    for block in boxes(core):
        choose(block, 0)
    inner = core
    while parent := inner.parent:
        chosen[parent.number] = parent.number in loose
        for block in beside(parent, inner, core, dense):
            choose(block)
        inner = parent
    staying = {b.number for b in blocks}
    texts, anew = [], True
    for number, broken, parts in reader.runs:
        anew |= broken
        if chosen[number] and number in staying:
            if anew:
                texts.append([])
            texts[-1] += parts
            anew = False
    return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in texts)))


@pandas_udf(StringType())
def main_text_column(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(main_text, na_action=None).astype(object)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``
    (page_id, url, html). Repeated rows and null ids stay as they are; other
    columns are ignored. Pages are independent, so nothing is shuffled."""
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of the whole pages table."""
    return extract_pages(read_raw(spark, root, "pages"))
