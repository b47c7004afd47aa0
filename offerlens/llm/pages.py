"""Main text of web pages, from parser events and the text-to-tag ratio of their lines."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.words import map_texts

#: Elements that start a line of their own.
LINES = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table
tbody td tfoot th thead title tr ul""".split())
#: Elements whose text is never part of an article.
ASIDE = frozenset("""aside button datalist dialog footer form head header iframe menu nav noscript object script select
style svg template textarea title""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPH = frozenset(["p"])
#: Elements around all of a page's text, whatever they are called.
WHOLE = frozenset("body html main".split())
#: Elements that hold a region of a page.
REGIONS = frozenset("article body div main section td".split())
#: Words in class names and ids of elements around an article.
AROUND = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted
related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Those of them that stand for a text of its own, however long it is beside the article.
APART = frozenset("comment comments consent cookie cookies disqus related replies reply respond".split())
#: Words that may stand beside them in such a name; with any other word it names a topic, as in share-price.
BESIDE = frozenset("""area bar block bottom box button buttons container content desktop form group header inline inner item
items left links list mobile panel right section signup site slot text top unit wrap wrapper""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROLES = frozenset("alert banner complementary contentinfo dialog menu menubar navigation search".split())
ROWS = frozenset("tbody tfoot thead tr".split())
CELLS = frozenset("caption td th".split())
#: What the start of an element ends, if that is open and no element of the second set stands in between.
ENDED = {
    "li": (frozenset(["li"]), frozenset("menu ol ul".split())),
    **dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), frozenset(["dl"]))),
    **dict.fromkeys(("td", "th"), (CELLS, frozenset(["table", "tr"]))),
    "tr": (CELLS | {"tr"}, frozenset(["table"])),
    **dict.fromkeys(("tbody", "tfoot", "thead"), (CELLS | ROWS, frozenset(["table"]))),
    "option": (frozenset(["option"]), frozenset("datalist optgroup select".split())),
    **dict.fromkeys(("article", "body", "main"), (frozenset("head header nav".split()), frozenset())),
}
#: Open elements among which the one that a tag ends is sought.
NESTED = 1000


def is_hidden(attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element is hidden or its role marks it as no part of an article."""
    return any(key == "hidden" or key == "role" and value in ROLES for key, value in attributes)


def around(attributes: list[tuple[str, str | None]]) -> set[str]:
    """The words in an element's names that mark it as no part of an article."""
    found = set()
    for key, value in attributes:
        if key in ("class", "id") and value:
            for name in value.lower().split():
                parts = {x for x in re.split(r"[-_]+", name) if x and not x.isdigit()}
                if parts <= AROUND | BESIDE:
                    found |= AROUND & parts
    return found


class Element(NamedTuple):
    """An open element, with what holds for the text in it."""

    tag: str = ""
    region: int = 0
    named: int = -1  # the innermost element around it whose name is no article's
    hidden: bool = False
    skipped: bool = False
    linked: bool = False


class Lines(HTMLParser):
    """Collects a page's lines: text, number of tags, the region that each stands in, and whether that is an article.

    Elements with names of ``AROUND`` are skipped, but for those whose numbers are in ``spared``.
    """

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.spared = spared
        self.lines: list[tuple[str, int, int, bool]] = []
        self.text: list[str] = []
        self.tags = 0
        self.open = [Element()]
        self.count: Counter[str] = Counter()
        self.regions = [("", 0)]  # tag and enclosing region; all that an article or main element holds is one
        self.names: list[tuple[int, bool]] = []  # the named element around each, and whether it's a text apart
        self.sizes = [[0, 0]]  # characters outside links, in all and in articles; first those outside named elements
        self.articles = [0, 0]  # in all and outside named elements

    def end_line(self) -> None:
        words = "".join(self.text).split()
        if words:
            region = self.open[-1].region
            self.lines.append((" ".join(words), self.tags, region, self.regions[region][0] == "article"))
            self.tags = 0
        self.text.clear()

    def count_tag(self, tag: str) -> None:
        self.tags += 1
        if tag in LINES:
            self.end_line()

    def end(self, tags: frozenset[str], border: frozenset[str], all_of_them: bool = False) -> Element | None:
        """Ends the innermost (or outermost) open element of ``tags`` inside ``border``, with all that it holds."""
        found = 0
        if any(self.count[t] for t in tags):
            for i in range(len(self.open) - 1, max(0, len(self.open) - NESTED), -1):
                tag = self.open[i].tag
                if tag in tags:
                    found = i
                    if not all_of_them:
                        break
                elif tag in border:
                    break
        if not found:
            return None
        ended = self.open[found]
        self.count.subtract(x.tag for x in self.open[found:])
        del self.open[found:]
        return ended

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        skipped = self.open[-1].skipped
        if not skipped:
            self.count_tag(tag)
        if tag in LINES and tag != "br" and self.count["p"]:
            self.end(PARAGRAPH, CELLS | {"table"})
        if tag in ENDED:
            self.end(*ENDED[tag], all_of_them=True)
        if skipped and not self.open[-1].skipped:
            self.count_tag(tag)
        if tag in EMPTY:
            return
        _, region, named, hidden, skipped, linked = self.open[-1]
        if not hidden:
            if tag in ASIDE or attrs and tag not in WHOLE and is_hidden(attrs):
                hidden = skipped = True
            elif attrs and tag not in WHOLE and tag not in HEADINGS and (words := around(attrs)):
                self.names.append((named, not APART.isdisjoint(words)))
                self.sizes.append([0, 0])
                named = len(self.names) - 1
                skipped = skipped or named not in self.spared
            if tag in REGIONS and not hidden:
                kind = self.regions[region][0]
                if tag in ("article", "main"):
                    self.articles[0] += 1
                    self.articles[1] += named < 0
                # Sections divide the text of the element that they stand in.
                if kind != "article" and (tag != "section" or kind in ("", "body")):
                    self.regions.append(("article" if tag in ("article", "main") else tag, region))
                    region = len(self.regions) - 1
            linked = linked or tag == "a" and any(key == "href" for key, _ in attrs)
        self.open.append(Element(tag, region, named, hidden, skipped, linked))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        inside = self.open[-1]
        if not inside.skipped:
            self.count_tag(tag)
        if tag in ENDED and tag not in REGIONS:
            border = ENDED[tag][1]
        elif tag in CELLS or tag == "table":
            border = frozenset(["table"])
        elif tag in ASIDE:
            border = frozenset()
        else:
            border = CELLS | {"table"} if tag in LINES else LINES
        ended = self.end(frozenset([tag]), border)
        # The end of what holds a skipped element counts, the skipped one's own doesn't.
        if ended and inside.skipped and not ended.skipped:
            self.count_tag(tag)

    def handle_data(self, data: str) -> None:
        inside = self.open[-1]
        if not inside.skipped:
            self.text.append(data)
        if not inside.hidden and not inside.linked:
            size, n = self.sizes[inside.named + 1], len(data.strip())
            size[0] += n
            if self.regions[inside.region][0] == "article":
                size[1] += n

    def holding_most(self) -> frozenset[int]:
        """The named elements that hold most of the page's text, or of its articles' if one stands outside them.

        Texts apart count only where the page has an article and all text is in them.
        """
        in_article = self.articles[1] > 0
        for apart in (True, False):
            sizes = [list(x) for x in self.sizes]
            for i in range(len(self.names) - 1, -1, -1):
                outer, own = self.names[i]
                if not (apart and own):
                    for k in (0, 1):
                        sizes[outer + 1][k] += sizes[i + 1][k]
            if sizes[0][0] or not self.articles[0]:
                break
        most: set[int] = set()
        for i, (outer, own) in enumerate(self.names):
            if (outer < 0 or outer in most) and not (apart and own) and \
                    2 * sizes[i + 1][in_article] > sizes[0][in_article]:
                most.add(i)
        return frozenset(most)


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """The values under a Gaussian window; the ends count on beyond the borders."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), weights / weights.sum(), mode="valid")


def page_lines(html: str, spared: frozenset[int] = frozenset()) -> Lines:
    parser = Lines(spared)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def main_text(html: str, sigma: float = 1.0) -> str:
    """The article of a page, its lines joined by single spaces.

    Lines whose smoothed ratio of characters to tags is above its standard
    deviation form clusters, and each region that holds one is content, with
    its short lines too.  Where ``article`` or ``main`` elements are among these
    regions, the others only surround them.  All that stands inside a region
    with a tenth or more of the clusters' text belongs to it, such as tables and
    closing sections.
    """
    parser = page_lines(html)
    if spared := parser.holding_most():
        parser = page_lines(html, spared)
    if not parser.lines:
        return ""
    ratio = smoothed(np.array([len(text) / max(1, tags) for text, tags, *_ in parser.lines]), sigma)
    content: Counter[int] = Counter()
    for (text, _, region, _), high in zip(parser.lines, ratio >= min(ratio.std(), ratio.max()), strict=True):
        if high:
            content[region] += len(text)
    articles = Counter({r: size for r, size in content.items() if parser.regions[r][0] == "article"})
    content = articles or content
    whole = {r for r, size in content.items() if 10 * size >= content.total()}
    for region, (_, outer) in enumerate(parser.regions):
        if region and outer in whole:
            whole.add(region)
    return " ".join(x[0] for x in parser.lines if x[2] in content or x[2] in whole)


def extract(pages: DataFrame, html_col: str = "html", keys: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The key columns, ``text`` and ``n_chars`` of every page.

    A null or empty page, and one without an article, has an empty text.
    Broken markup is read as far as it goes; repeated rows each get theirs.
    """
    def run(texts: list[bytes]) -> dict:
        return {"text": pa.array([main_text(t.decode()) for t in texts], pa.string())}

    found = map_texts(pages, {k: F.col(k) for k in keys}, F.col(html_col), "text string", run)
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
