"""Main text of web pages by two passes of block rules.

The first pass judges every block of text by itself: by the element it stands
in, its link density, its length and its density of stop words. Blocks that
these rules leave open, mostly short ones, take in the second pass the label
of the nearest block that is decided.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import output

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he in is it its not of on or she that the their they this to was we
were which will with you
aber als auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit nach
nicht oder sich sie sind um und von war werden wie wir zu zum zur
au aux avec ce ces cette dans des du elle en est et il ils je la le les leur mais nous ont ou par pas pour que qui sa
ses son sont sur un une vous
al como con de del el ella en entre es esta este la las lo los más no para pero por que se ser sin sobre su sus un una
y ya
""".split())

#: Elements that begin a block of their own.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
#: Elements that may stand in a head; any other one, and text, ends it.
HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Elements that never hold text of an article.
DROPPED = frozenset("""
aside button canvas datalist dialog footer head iframe math menu nav noframes noscript object script select style
svg template textarea title
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Words in an element's class or id that hint at what is not the article.
MARKS = frozenset("""
ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs consent cookie cookies footer gdpr login
masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion recommended
related search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
""".split())
#: Words that mark reader comments, which can be longer than the article.
COMMENTS = frozenset("comment comments discussion disqus replies reply respond".split())
#: Words in an element's class or id that hint at the article or what holds it.
ARTICLES = frozenset("article content entry layout main news page post story wrapper".split())
MARK_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MAIN = ("article", "main")

LINK_DENSITY = 0.5
LONG = 70
STOP_DENSITY = 0.15


@dataclass
class Block:
    """Text between two block boundaries; ``links``: characters inside links;
    ``doubtful``: numbers of the doubtful elements around it."""

    text: str
    links: int
    dropped: bool
    main: bool
    doubtful: tuple[int, ...]


def _hidden(attributes: list[tuple[str, str | None]]) -> bool:
    values = {name: value or "" for name, value in attributes}
    if "hidden" in values or values.get("aria-hidden") == "true" or values.get("role", "").lower() in ROLES:
        return True
    return bool(re.search(r"display\s*:\s*none", values.get("style", "")))


def _hints(attributes: list[tuple[str, str | None]]) -> set[str]:
    """The words in an element's class and id, without those of names like ``has-sidebar``."""
    names = " ".join(value or "" for name, value in attributes if name in ("class", "id")).split()
    words = [{w.lower() for w in MARK_WORD.findall(name)} for name in names]
    return set().union(*(w for w in words if not w & {"has", "with", "no", "without"}))


class BlockParser(HTMLParser):
    """Cuts a page into blocks. Unclosed elements end with their parent.

    Forms and elements whose class hints at something else than the article are
    doubtful: ``holds`` says of each whether it could hold the article, as forms
    do and elements with a main heading, an article element or a name for one."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # element, dropped, in the article, doubtful
        self.holds: list[bool] = []
        self.parts: list[str] = []
        self.links = 0
        self.in_link = False

    def _state(self) -> tuple[bool, bool, tuple[int, ...]]:
        return self.open[-1][1:] if self.open else (False, False, ())

    def _in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def _end_head(self) -> None:
        """End a head whose end tag was left out."""
        self.flush()
        del self.open[[x[0] for x in self.open].index("head"):]

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.links, *self._state()))
        self.parts, self.links = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and any(x[0] == "head" for x in self.open) or tag not in HEAD and self._in_head():
            self._end_head()
        if tag == "a":
            self.in_link = True
        if tag in BLOCKS or tag in DROPPED:
            self.flush()
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        dropped, main, doubtful = self._state()
        hints = _hints(attrs)
        if tag == "main":
            dropped, doubtful = False, ()
        elif tag not in ("html", "body"):
            outer_header = tag == "header" and not main
            unwanted = _hidden(attrs) or bool(hints & COMMENTS)
            if unwanted or hints & MARKS:
                self.flush()
            dropped = dropped or tag in DROPPED or outer_header or unwanted
            if not dropped and (tag == "form" or hints & MARKS):
                doubtful = (*doubtful, len(self.holds))
                self.holds.append(tag == "form" or bool(hints & ARTICLES))
            if not dropped and tag in ("article", "h1"):
                for i in doubtful:
                    self.holds[i] = True
        self.open.append((tag, dropped, main or tag in MAIN, doubtful))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                if tag in BLOCKS or any(x[1:] != self._state() for x in self.open[max(0, depth - 1):]):
                    self.flush()
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if self._in_head() and data.strip():
            self._end_head()
        self.parts.append(data)
        if self.in_link:
            self.links += len(data.strip())


def first_pass(block: Block, has_main: bool) -> bool | None:
    """True for text of the article, False for boilerplate, None if open."""
    if block.dropped or has_main and not block.main:
        return False
    if block.links > LINK_DENSITY * len(block.text):
        return None if block.main else False
    if block.main:
        return True
    words = block.text.lower().split()
    if len(block.text) >= LONG and sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
        return True
    return None


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Open blocks take the label of the nearest decided one; when two are as
    near, or none is decided, they count as text."""
    def distances(order: range) -> dict[int, tuple[int, bool]]:
        found, last = {}, None
        for i in order:
            last = i if labels[i] is not None else last
            if last is not None:
                found[i] = (abs(i - last), not labels[last])
        return found

    before, after = distances(range(len(labels))), distances(range(len(labels) - 1, -1, -1))
    return [not min(before.get(i, (len(labels), False)), after.get(i, (len(labels), False)))[1]
            for i in range(len(labels))]


def drop_doubtful(blocks: list[Block], holds: list[bool]) -> None:
    """Drop the blocks of every doubtful element, except one that could hold the
    article and has more than half of the text that the first pass takes for it,
    such as a form around the whole page."""
    for block in blocks:
        block.dropped = block.dropped or not all(holds[i] for i in block.doubtful)
    has_main = any(b.main and not b.dropped and not b.doubtful for b in blocks)
    size: Counter = Counter()
    for block in blocks:
        if first_pass(block, has_main):
            size.update({part: len(block.text) for part in ("page", *block.doubtful)})
    for block in blocks:
        block.dropped = block.dropped or any(2 * size[i] <= size["page"] for i in block.doubtful)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one a line."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    drop_doubtful(parser.blocks, parser.holds)
    has_main = any(b.main and not b.dropped for b in parser.blocks)
    labels = second_pass([first_pass(b, has_main) for b in parser.blocks])
    return "\n".join(b.text for b, good in zip(parser.blocks, labels) if good)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, the main text of ``html`` and its length in code points.

    Needs those three columns; others are ignored. A null or empty page, and
    one without an article, has an empty text. Repeated rows give equal results.
    """
    kind = F.struct("page_id", "url")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            schema = pa.schema([("page", batch.schema.field("page").type), ("text", pa.string()), ("n_chars", pa.int64())])
            yield output({"page": batch["page"], "text": texts, "n_chars": map(len, texts)}, schema)

    rows = pages.select(kind.alias("page"), "html")
    found = rows.mapInArrow(extract, f"page {rows.schema['page'].dataType.simpleString()}, text string, n_chars long")
    return found.select("page.page_id", "page.url", "text", "n_chars")
