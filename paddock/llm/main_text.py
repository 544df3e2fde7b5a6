"""Main text of web pages from text-to-tag ratios.

The standard library's parser streams a page's events; nothing builds a tree.
Block elements end a line, and each line keeps its text, its number of tags and
the chain of containers around it. The ratio of text to tags per line is smoothed
with a Gaussian and cut at its standard deviation: the lines above form the content
clusters. The innermost container that holds most of their text leads to the
article: the article or main element around it or, without one, the outermost
container that adds no marked part. All of its lines belong to the result, short ones included, except
parts that are marked as something else (menus, notices, adverts, forms,
comments) or that are only links outside the clusters.

Defined cases: null, empty and text-free pages give the empty string; markup that
is never closed ends with its container; repeated rows each get a row;
extra columns are not read; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from paddock.llm.column_batches import Columns, map_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("html body main article section div td table ul ol dl blockquote figure center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr th pre hr address figcaption caption details summary".split())
NOT_TEXT = frozenset(
    "head script style noscript template nav header footer aside form button select textarea option svg math iframe object canvas"
    " video audio dialog menu".split()
)
# Words of class, id and role attributes that mark a part as not belonging to the article. In headings and
# paragraphs only whole names count: "related" marks one, "related-work" doesn't.
NOT_ARTICLE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar social"
    " sponsor sponsored subscribe toolbar widget".split()
)
# Beside one of the words above, these make up the name of a part: "social-links" isn't the article's, "social-history" may be.
PART = frozenset("area bar block box buttons container content form icons inner items link links list module outer panel posts section signup wrap wrapper".split())
# What the start of an element ends without an end tag, up to the next container around it; every block ends a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}
SILENT = frozenset("head script style noscript template".split())  # never shown, so they say nothing about what is around them
PROSE = frozenset("p h1 h2 h3 h4 h5 h6".split())
OWN_HEADER = re.compile(r"(article|entry|post|story)[^a-z]*header")
MOSTLY = 0.8  # share of the clusters' text that the article's container holds
SIGMA = 1.0


def _is_marked(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether the attributes mark an element as foreign; an article's own header is part of it."""
    names = [n for name, value in attrs if name in ("class", "id", "role") and value for n in value.lower().split()]
    for name in names:
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if tag in PROSE or (in_article and not words <= NOT_ARTICLE | PART):
            words = {name}
        if in_article or OWN_HEADER.fullmatch(name):
            words.discard("header")
        if not words.isdisjoint(NOT_ARTICLE):
            return True
    return False


class _Lines(HTMLParser):
    """Collects ``(text, tags, characters in links, container)`` for each line of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool]] = []  # containers and skipped elements; True where the text is skipped
        self.inner = 0  # the innermost of them
        self.above = [0]  # all of them and the page, by number
        self.parent = [-1]  # of each container
        self.articles: dict[int, str] = {}  # article and main elements
        self.marked: dict[int, int] = defaultdict(int)  # pieces of skipped text, by their innermost container
        self.skipped = self.tags = self.linked = self.links = self.in_articles = 0
        self.text: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.inner))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        if tag in VOID:
            return
        self._end_implied(tag)
        in_article = self.in_articles > 0
        if tag == "header" and in_article:
            skip = False
        else:
            skip = tag in NOT_TEXT or (tag not in ("html", "body", "article", "main") and _is_marked(tag, attrs, in_article))
        if skip or tag in CONTAINERS or tag in NOT_TEXT or (self.skipped and tag in BLOCKS):
            if skip:
                self.end_line()
            self.open.append((tag, skip))
            self.skipped += skip
            self.in_articles += tag == "article"
            self.parent.append(self.inner)
            self.inner = len(self.parent) - 1
            self.above.append(self.inner)
            if tag in ("article", "main"):
                self.articles[self.inner] = tag

    def _leave(self) -> str:
        """Close the innermost open element."""
        tag, skip = self.open.pop()
        self.skipped -= skip
        self.in_articles -= tag == "article"
        self.above.pop()
        self.inner = self.above[-1]
        return tag

    def _end_implied(self, tag: str) -> None:
        ended = ENDS.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        for depth, (name, _) in enumerate(reversed(self.open), 1):
            if name in ended:
                self.end_line()
                for _ in range(depth):
                    self._leave()
                return self._end_implied(tag)
            if name in CONTAINERS or name in NOT_TEXT:
                return None

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in NOT_TEXT:
            self.end_line()
        elif tag == "a":
            self.links = max(0, self.links - 1)
        if any(t == tag for t, _ in reversed(self.open)):
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            if self.links:
                self.linked += len(data)
        elif not data.isspace() and not any(t in SILENT for t, _ in self.open):
            self.marked[self.inner] += 1

    def summed(self, own: dict[int, int]) -> list[int]:
        """Each container's number and those of all containers inside it; these have higher numbers."""
        found = [own.get(c, 0) for c in range(len(self.parent))]
        for c in range(len(found) - 1, 0, -1):
            found[self.parent[c]] += found[c]
        return found

    def article_around(self, container: int) -> int:
        """The container of the whole article whose main part is ``container``."""
        path = [container]
        while path[-1]:
            path.append(self.parent[path[-1]])
        for kind in ("article", "main"):
            for c in path:
                if self.articles.get(c) == kind:
                    return c
        marked = self.summed(self.marked)
        return next(c for c in reversed(path) if marked[c] == marked[container])


def main_text(html: str | None) -> str:
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _, _ in page.lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SIGMA) ** 2)
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), mode="valid")
    content = smooth >= min(smooth.std(), smooth.max())

    own: dict[int, int] = defaultdict(int)
    for (text, _, linked, container), inside in zip(page.lines, content):
        own[container] += (len(text) - min(linked, len(text))) * bool(inside)
    held, depth = page.summed(own), [0]
    for parent in page.parent[1:]:
        depth.append(depth[parent] + 1)
    article = page.article_around(max((c for c, n in enumerate(held) if n >= MOSTLY * held[0]), key=lambda c: (depth[c], -c)))
    within = [article == 0]
    for c, parent in enumerate(page.parent[1:], 1):
        within.append(c == article or within[parent])
    return "\n\n".join(
        text for (text, _, linked, container), inside in zip(page.lines, content)
        if within[container] and (inside or linked < MOSTLY * len(text))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""

    def run(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch in batches:
            texts = [main_text(h) for h in batch["html"]]
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    page_id = dict(pages.dtypes)["page_id"]
    return map_columns(pages.select("page_id", "url", "html"), run, f"page_id {page_id}, url string, text string, n_chars long")
