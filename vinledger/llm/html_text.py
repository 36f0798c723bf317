"""Main text of web pages from the text-to-tag ratio of their lines.

The parser's events cut a page into blocks ("lines"), each with its text, tag
count and link text.  The ratios of text to tags are smoothed with a Gaussian
over neighbouring blocks and split into two clusters.  The blocks of the high
cluster mark the content region: the article, or else the innermost container,
that holds most of their text.  Menus, notices, forms and the like are left out of it by their element
or by the words of their ``class``, ``id`` and ``role``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav
    ol p pre section summary table tbody td tfoot th thead title tr ul""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never content.
SKIPPED = frozenset("""head script style noscript template svg math canvas iframe object audio video nav
    footer aside form button select option textarea label menu dialog""".split())
#: Words in class, id or role that mark boilerplate.
MARKS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    cookie cookies consent disqus footer masthead menu nav navbar navigation newsletter notice notices
    pagination popup promo promoted related reply replies respond search share sharing sidebar
    social sponsor sponsored subscribe toolbar widget complementary contentinfo""".split())
#: Elements that hold a whole article.  A header outside one is the page's.
ARTICLES = frozenset(("article", "main"))
#: Elements that group blocks; the others hold a block's own text.
CONTAINERS = ARTICLES | frozenset("body center div html section table tbody td tr ul ol dl".split())

NAME = re.compile(r"[a-z]+")

#: Elements that may be left open and end where one of their kind starts.
IMPLIED_END = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
               "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


#: What may stand in a page's head; any other block ends it.
IN_HEAD = frozenset(("html", "head", "title"))
#: Marks of what readers wrote: never the article, however long.
READERS = frozenset("comment comments disqus reply replies respond".split())
#: Share of a page's text that makes a marked element its content after all.
MOST = 0.8


class Block(NamedTuple):
    """A run of text between the starts and ends of block elements."""
    text: str
    element: str
    tags: int
    linked: int                 # characters in links
    around: tuple[int, ...]     # numbers of the containers that hold it
    marked: tuple[int, ...]     # numbers of the forms and marked elements that hold it
    boilerplate: bool


class Element(NamedTuple):
    name: str
    around: tuple[int, ...]
    marked: tuple[int, ...] = ()
    boilerplate: bool = False
    muted: bool = False         # an element within a line whose text doesn't count


class BlockParser(HTMLParser):
    """Turns parser events into ``blocks``, in page order.

    ``articles`` holds the numbers of article elements.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.articles: set[int] = set()
        self._open = [Element("", (0,))]
        self._text: list[str] = []
        self._tags = self._linked = self._links = self._count = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            inner = next(element for element in reversed(self._open) if not element.muted)
            self.blocks.append(Block(text, inner.name, self._tags, self._linked, inner.around, inner.marked,
                                     inner.boilerplate))
        self._text.clear()
        self._tags = self._linked = 0

    def _judge(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether an element is boilerplate for certain, and whether it is marked as such."""
        names = {name for key, value in attrs if key in ("class", "id", "role") and value
                 for name in NAME.findall(value.lower())}
        if tag in ARTICLES or tag in ("html", "body"):
            return "comment" in names, False
        outer = tag == "header" and not any(element.name in ARTICLES for element in self._open)
        certain = outer or (tag in SKIPPED and tag != "form") or not READERS.isdisjoint(names)
        return certain or any(key == "hidden" for key, _ in attrs), tag == "form" or not MARKS.isdisjoint(names)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "a":
            self._links += 1
        if tag == "br":
            self._text.append(" ")
        if tag in VOID and tag != "hr":
            return
        outer = self._open[-1]
        if tag in SKIPPED and tag not in BLOCKS:
            self._open.append(outer._replace(name=tag, muted=True))
        elif tag in BLOCKS:
            self._end_block()
            names = [element.name for element in self._open]
            if "head" in names and tag not in IN_HEAD:      # its end tag was left out
                del self._open[names.index("head"):]
            while len(self._open) > 1 and tag in IMPLIED_END.get(self._open[-1].name, ()):
                self._open.pop()
            if tag == "hr":
                return
            outer = self._open[-1]
            boilerplate, marked = self._judge(tag, attrs)
            self._count += 1
            if tag in ARTICLES:
                self.articles.add(self._count)
            self._open.append(Element(tag, outer.around + (self._count,) * (tag in CONTAINERS),
                                      outer.marked + (self._count,) * marked, outer.boilerplate or boilerplate))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._links = max(0, self._links - 1)
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].name == tag:
                if not self._open[depth].muted:
                    self._end_block()
                del self._open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].muted:
            return
        self._text.append(data)
        if self._links:
            self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()

    def content(self) -> list[bool]:
        """Which blocks may be content.

        A form or a class name doesn't rule out an element that holds most of the page's text.
        """
        sizes: dict[int, int] = {}
        total = sum(len(block.text) for block in self.blocks if not block.boilerplate)
        for block in self.blocks:
            for number in block.marked if not block.boilerplate else ():
                sizes[number] = sizes.get(number, 0) + len(block.text)
        return [not block.boilerplate and all(sizes[number] >= MOST * total for number in block.marked)
                for block in self.blocks]


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing; the ends repeat their last value."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def threshold(values: np.ndarray) -> float:
    """Border between two clusters of ``values`` (two means)."""
    low, high = float(values.min()), float(values.max())
    for _ in range(50):
        border = (low + high) / 2
        above = values >= border
        if above.all() or not above.any():
            return border
        moved = float(values[~above].mean()), float(values[above].mean())
        if moved == (low, high):
            break
        low, high = moved
    return border


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article text of a page: its blocks joined by an empty line."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks, content = parser.blocks, parser.content()
    plain = np.array([max(len(block.text) - block.linked, 0) * good for block, good in zip(blocks, content, strict=True)], float)
    if not plain.any():
        return ""
    ratios = smooth(plain / np.array([1 + block.tags for block in blocks]), sigma)
    chosen = np.flatnonzero((ratios >= threshold(ratios)) & (plain > 0))
    if not len(chosen):
        chosen = np.flatnonzero(plain)
    held: dict[int, float] = {}
    for i in chosen:
        for number in blocks[i].around:
            held[number] = held.get(number, 0.0) + plain[i]
    most = [number for number, size in held.items() if size >= 0.6 * plain[chosen].sum()]
    region = max([number for number in most if number in parser.articles] or most)   # numbers rise with depth
    inside = [i for i, block in enumerate(blocks) if content[i] and region in block.around]
    above = next((i for i in range(inside[0] - 1, -1, -1) if content[i]), None)
    if above is not None and blocks[above].element == "h1":
        inside.insert(0, above)
    return "\n\n".join(blocks[i].text for i in inside)


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Main text of each page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code
    points), one row per input row.  White space inside a block becomes one
    space; blocks follow in page order, two line feeds apart.

    Null or empty pages and pages without content give an empty text.  Broken
    markup is read as far as it goes.  Repeated rows are handled one by one;
    an empty table gives no rows.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(html, sigma) for html in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
