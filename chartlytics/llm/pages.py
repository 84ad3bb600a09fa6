"""Main text of web pages from text-to-tag ratios of their lines."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chartlytics.llm.texts import read_table, slices

#: Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg "
    "template textarea title video audio".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a page's article where they are used.
ARTICLE = frozenset(("article", "main"))
#: Words in class, id and role attributes that mark page furniture.
FURNITURE = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion disqus dropdown footer gdpr login menu modal "
    "nav navbar navigation newsletter notice notification pagination popup promo promoted promotion related reply "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words in compound names that say how a page is laid out around its furniture, as in ``no-sidebar``.
LAYOUT = frozenset("closed disabled enabled has hidden hide no not open with without".split())
#: Parts of a compound name such as ``ad-banner``, ``site_footer`` or ``commentList``.
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Open elements that a start tag closes if they were left open, and the elements that keep them open.
CLOSES = {
    "li": (("li",), "list"),
    "dd": (("dd", "dt"), "list"),
    "dt": (("dd", "dt"), "list"),
    "td": (("td", "th"), "table"),
    "th": (("td", "th"), "table"),
    "tr": (("tr",), "table"),
    "thead": (("tbody", "thead", "tfoot"), "table"),
    "tbody": (("tbody", "thead", "tfoot"), "table"),
    "tfoot": (("tbody", "thead", "tfoot"), "table"),
}
#: Elements that only their own table bounds.
TABLE = frozenset("table tbody td tfoot th thead tr".split())
#: Blocks that a new item of a list closes with the item before it.
LOOSE = frozenset("address div p".split())
#: Elements that nothing inside them closes, other than table parts.
CELLS = frozenset("button caption object table td template th".split())
#: How firmly an element's text is left out: a form may wrap a whole page, and a marked element its article.
KEPT, IN_FORM, MARKED, NEVER = range(4)
#: Width, in lines, of the smoothing.
SIGMA = 1.0


@lru_cache(1 << 12)
def marks_furniture(names: str) -> bool:
    """Whether one of the names in an attribute is a word for page furniture, or is compounded with one."""
    for name in names.split():
        parts = {part.lower() for part in NAME_PARTS.findall(name)}
        if not parts.isdisjoint(FURNITURE) and parts.isdisjoint(LAYOUT):
            return True
    return False


class Element(NamedTuple):
    """An open element: how its text is left out, its region, and the places of the nearest elements that bound it."""

    tag: str
    skipped: int
    region: int
    block: int
    cell: int
    list: int
    table: int


ROOT = Element("", KEPT, 0, -1, -1, -1, -1)


class PageLines(HTMLParser):
    """Collects the lines of a page from parser events, each with its tags and its place.

    Elements whose end tag is left out end where browsers end them: at the next
    item, cell or block, or with the element around them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.at: defaultdict[str, list[int]] = defaultdict(list)
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.places: list[int] = []
        self.parts: list[str] = []
        self.count = self.regions = 0
        self.in_article: set[int] = set()
        self.in_marked: set[int] = set()

    def line_block(self) -> Element:
        """The block that holds the current line."""
        block = self.open[-1].block if self.open else -1
        return self.open[block] if block >= 0 else ROOT

    def end_line(self) -> None:
        """Close the current line; ``places`` gets its region, -2 less its region in forms, or -1 for page furniture."""
        text = " ".join("".join(self.parts).split())
        if text:
            block = self.line_block()
            self.texts.append(text)
            self.tags.append(self.count)
            self.places.append({KEPT: block.region, IN_FORM: -2 - block.region}.get(block.skipped, -1))
            self.count = 0
        self.parts.clear()

    def close_from(self, place: int) -> None:
        """Close the open element at ``place`` and all within it."""
        if self.open and self.open[-1].block >= place:
            self.end_line()
        for element in self.open[place:]:
            self.at[element.tag].pop()
        del self.open[place:]

    def close_left_open(self, tag: str) -> None:
        """Close the elements that the start of ``tag`` ends."""
        if self.at["head"] and tag in BLOCKS:
            self.close_from(self.at["head"][-1])
        tags, bound = CLOSES.get(tag, ((), ""))
        places = [self.at[t][-1] for t in tags if self.at[t]]
        if places and max(places) >= getattr(self.open[-1], bound):
            self.close_from(max(places))
        if tag in BLOCKS and self.at["p"] and self.at["p"][-1] > self.open[-1].cell:
            self.close_from(self.at["p"][-1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.close_left_open(tag)
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a" and self.at["a"]:
            self.end_inline("a")
        self.count += 1
        if tag in VOID:
            return
        if tag == "body":
            self.close_from(0)
        around = self.open[-1] if self.open else ROOT
        skipped, region = around.skipped, around.region
        inside = region in self.in_article
        if tag == "form":
            skipped = max(skipped, IN_FORM)
        elif tag in SKIPPED or (tag == "header" and not inside):
            skipped = NEVER
        if attrs and tag not in ARTICLE and tag not in ("body", "html"):
            if any(v and k in ("class", "id", "role") and marks_furniture(v) for k, v in attrs):
                skipped = max(skipped, MARKED)
        if not inside and (tag in ARTICLE or tag in ("div", "section", "td")):
            self.regions += 1
            region = self.regions
            if tag in ARTICLE and skipped != NEVER:
                self.in_article.add(region)
                if skipped == MARKED:
                    self.in_marked.add(region)
                skipped = KEPT
        place = len(self.open)
        self.at[tag].append(place)
        self.open.append(
            Element(
                tag,
                skipped,
                region,
                place if tag in BLOCKS else around.block,
                place if tag in CELLS else around.cell,
                place if tag in CELLS or (tag in BLOCKS and tag not in LOOSE) else around.list,
                place if tag == "table" else around.table,
            )
        )

    def end_inline(self, tag: str) -> None:
        """End the last open ``tag``; blocks that were opened within it stay open."""
        place = self.at[tag][-1]
        if place > self.open[-1].block:
            self.close_from(place)
            return
        around = self.open[place - 1] if place else ROOT
        self.at[tag].pop()
        self.at[""].append(place)
        self.open[place] = around._replace(tag="")

    def handle_endtag(self, tag: str) -> None:
        self.count += 1
        if tag in BLOCKS:
            self.end_line()
        if not self.at[tag]:
            return
        place, around = self.at[tag][-1], self.open[-1]
        if tag not in BLOCKS and tag not in SKIPPED:
            self.end_inline(tag)
        elif place >= (around.table if tag in TABLE else around.cell) or tag in SKIPPED:
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        """Add text to the line, unless an element within the line's block leaves it out."""
        if not self.open or self.open[-1].skipped == self.line_block().skipped:
            self.parts.append(data)


def settled_places(page: PageLines) -> np.ndarray:
    """The region of every line, or -1 for page furniture, once the whole page is known.

    Articles in marked elements count if the page has no other article and less
    text elsewhere, as such an element then wraps the page. Text in forms counts
    if there is no other.
    """
    places = np.array(page.places, np.int64)
    wrapped = np.isin(places, list(page.in_marked))
    if wrapped.any():
        sizes = np.fromiter(map(len, page.texts), np.int64, len(places))
        others = (places >= 0) & ~wrapped
        if np.isin(places[others], list(page.in_article)).any() or sizes[others].sum() >= sizes[wrapped].sum():
            places[wrapped] = -1
    return places if (places >= 0).any() else np.where(places < -1, -2 - places, places)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one to a line.

    Every line has a ratio of text to tags, smoothed over its neighbours with a
    Gaussian. A region of the page (its article element, or else a division) is
    content if its best smoothed ratio reaches the page's threshold, the lower
    of mean and standard deviation, or is the highest of these regions. All lines of content regions are kept, so
    headings and short paragraphs stay. Null and empty pages, and pages that
    are furniture throughout, give an empty text.
    """
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    places = settled_places(page)
    if not (places >= 0).any():
        return ""
    ratios = np.fromiter(map(len, page.texts), float, len(places)) / np.maximum(page.tags, 1)
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(np.pad(ratios, 3, "edge"), kernel / kernel.sum(), "valid")
    threshold = min(smooth.mean(), smooth.std())
    best = {r: smooth[places == r].max() for r in set(places.tolist()) if r >= 0}
    candidates = {r: ratio for r, ratio in best.items() if r in page.in_article} or best
    least = min(threshold, max(candidates.values()))
    content = {r for r, ratio in candidates.items() if ratio >= least}
    return "\n".join(t for t, r in zip(page.texts, places.tolist(), strict=True) if r in content)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the HTML; other columns stay.

    An existing column named ``text`` is replaced. Repeated rows are extracted
    alike, and an empty table stays empty.
    """
    kept = pages if html_col == "text" else pages.drop("text")
    schema = type(kept.schema)([f for f in kept.schema if f.name != html_col]).add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            text = pa.array(map(main_text, batch.column(html_col).to_pylist()), pa.string())
            columns = [batch.column(n) for n in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, text], schema.names)

    return kept.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
