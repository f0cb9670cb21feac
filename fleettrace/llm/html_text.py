"""Main text of web pages from the ratio of text to tags.

The page is read once as parser events. Every block element starts a new line,
and each line keeps how much text and how many tags it has. The ratios
fall into two clusters, which sets a threshold. Lines above it, by their own
ratio and by the ratios around them, smoothed with a Gaussian, mark the content
core: the innermost section of the page that holds nearly all of their text.
Every line of the core is returned, short ones too. If an article element
encloses it, that is the whole text. Otherwise the text may go on in sections
beside the core: the region then reaches as far as there are marked lines, or
paragraphs or items of lists and tables that are more than links, and only menus are left out.

Parts that are never the article (menus, footers, forms, scripts, comments and
the like) are recognised by their element, role or class and left out. A name
is weaker evidence than an element: a part that holds most of the page's marked
text is kept, whatever it is called.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.llm.tables import text_of

# Elements that begin a new line of text.
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table
tbody td tfoot th thead title tr ul""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never article text.
SKIPPED = frozenset("""aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select
style svg template textarea title video""".split())
# Elements that can be the content region.
SECTIONS = frozenset("article body div main section table td".split())
# Elements that an opening block closes, as browsers do, and the elements that keep them open.
CLOSED_BY_BLOCK = frozenset(["p"])
# Words that name a part as something other than the article, in a class, id or role.
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
OTHER_PARTS = COMMENTS | frozenset("""ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs
complementary contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice notices notification popup
promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words that such names have besides; with any other word, as in "has-sidebar", the name tells of something else.
BESIDE = frozenset("""area articles bar block bottom box button buttons container entry form global header icons inner item items left
link links list main mobile page post posts primary right secondary section site sticky title top widgets wp wrap wrapper""".split())
PAGE_HEADERS = frozenset(["site-header", "page-header"])
# Words of which a name like "header" or "top-header-wrap" consists. Such a part heads the page, or else the article.
HEADER_WORDS = frozenset("area bar container global header inner main page site top wrap wrapper".split())
INCOMPLETE = re.compile("<[a-zA-Z/!?]")
WHOLE_PAGE = frozenset(["html", "body", "main", "article"])
# Elements whose text is content unless it is a link, however short.
ITEMS = frozenset("dd dt li p td th".split())
SPACES = re.compile(r"\s+")
SMOOTHING = 2.0  # standard deviation of the Gaussian, in lines
CORE_SHARE = 0.9  # of the marked text, what the core must hold


def named_words(names: str) -> set[str]:
    """The words of OTHER_PARTS in those of the space-separated ``names`` that name such a part as a whole, or "header"."""
    found = set()
    for name in names.lower().split():
        words = {w for w in re.split("[_-]+", name) if w and not w.isdigit()}
        if name in PAGE_HEADERS:
            found.add("banner")
        elif words <= OTHER_PARTS | BESIDE:
            found |= words & OTHER_PARTS
            if "header" in words and words <= HEADER_WORDS:
                found.add("header")
    return found


class PageLines(HTMLParser):
    """The lines of a page, each with its text, number of tags and section, and whether it is a link or an item."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Element, whether it is skipped, its section, whether it is in a link and in an item.
        self.open: list[tuple[str, bool, int, bool, bool]] = []
        self.sections = [(-1, "")]  # the parent and element of each section
        self.named: dict[int, set[str]] = {}  # sections named as other parts, with the words that say so
        self.headers: list[int] = []  # sections named as headers
        self.places: dict[str, list[int]] = defaultdict(list)  # where each element stands in ``open``
        self.enclosures: list[int] = []  # where the elements of SECTIONS do
        self.endless = False  # whether a comment was found that never ends
        self.lines: list[tuple[str, int, int]] = []
        self.links: list[bool] = []  # for each line, whether most of it is links
        self.items: list[bool] = []  # for each line, whether it stands in a paragraph, list or table
        self.text: list[str] = []
        self.linked = 0
        self.tags = 0

    def end_line(self) -> None:
        text = SPACES.sub(" ", "".join(self.text)).strip()
        if text:
            self.lines.append((text, self.tags, self.section))
            self.links.append(2 * self.linked > len(text))
            self.items.append(bool(self.open) and self.open[-1][4])
            self.tags = 0
        self.text.clear()
        self.linked = 0

    @property
    def section(self) -> int:
        return self.open[-1][2] if self.open else 0

    @property
    def skipped(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def close_from(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        for tag, *_ in self.open[place:]:
            self.places[tag].pop()
            if tag in SECTIONS:
                self.enclosures.pop()
        del self.open[place:]

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = -1 if self.endless else super().parse_comment(i, report)
        self.endless = end < 0  # nor does any later one end then, so none is searched for it
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if tag != "br" and self.open and self.open[-1][0] in CLOSED_BY_BLOCK:
                self.close_from(len(self.open) - 1)
        self.tags += 1
        if tag in VOID:
            return
        # The page's own header is not the article's: a header inside an article holds its title.
        skip = self.skipped or tag in SKIPPED or (tag == "header" and not (self.places["article"] or self.places["main"]))
        words: set[str] = set()
        if not skip and tag not in WHOLE_PAGE:
            words = named_words(" ".join(value for name, value in attrs if name in ("class", "id", "role") and value))
            # A name inside a line of text is not worth a section of its own.
            skip = any(name == "hidden" for name, _ in attrs) or bool(words - {"header"}) and tag not in BLOCKS
        section = self.section
        if (tag in SECTIONS or words) and not skip:
            self.sections.append((section, tag))
            section = len(self.sections) - 1
            if words - {"header"}:
                self.named[section] = words
            elif words:
                self.headers.append(section)
        linked, item = self.open[-1][3:] if self.open else (False, False)
        self.places[tag].append(len(self.open))
        if tag in SECTIONS:
            self.enclosures.append(len(self.open))
        self.open.append((tag, skip, section, linked or tag == "a", item or tag in ITEMS))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        place = self.places[tag][-1] if self.places[tag] else -1
        # A stray end tag does not close what encloses it.
        if place >= 0 and (tag in SECTIONS or tag in SKIPPED or not self.enclosures or place > self.enclosures[-1]):
            self.close_from(place)

    def leave_out(self, sections: set[int]) -> None:
        """Remove the lines of ``sections``; their tags count for the next line, as those of skipped elements do."""
        lines, links, items, tags = [], [], [], 0
        for (text, own, section), link, item in zip(self.lines, self.links, self.items):
            tags += own
            if section not in sections:
                lines.append((text, tags, section))
                links.append(link)
                items.append(item)
                tags = 0
        self.lines, self.links, self.items = lines, links, items

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            if self.open and self.open[-1][3]:
                self.linked += len(data.strip())


def smoothed(values: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """``values`` averaged with a Gaussian; at the ends, over the values there are."""
    reach = int(3 * deviation)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def threshold(ratios: np.ndarray) -> float:
    """The midpoint between two clusters of ``ratios``; the lowest ratio when there is only one."""
    logs = np.log1p(ratios)
    low, high = logs.min(), logs.max()
    if high - low < 1.0:
        return float(ratios.min())
    for _ in range(20):
        upper = logs > (low + high) / 2
        new = logs[~upper].mean(), logs[upper].mean()
        if new == (low, high):
            break
        low, high = new
    return float(np.expm1((low + high) / 2))


def main_text(html: str) -> str:
    """The text of the content region, lines joined by one space; empty when the page has none."""
    page = PageLines()
    # After the last ">" no tag can end any more. What starts one there is not text either.
    cut = INCOMPLETE.search(html, html.rfind(">") + 1)
    page.feed(html[:cut.start()] if cut else html)
    page.close()
    page.end_line()
    if page.lines and page.named:
        other = other_parts(page)
        if any(section not in other for _, _, section in page.lines):
            page.leave_out(other)
    if not page.lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in page.lines], float)
    marked = marked_text(page)
    held = held_by_section(page, marked)
    core = max(k for k in range(len(held)) if held[k] >= CORE_SHARE * held[0])
    # An article is one region, even if most of its text stands in one of its parts.
    for up in enclosing(page, core)[1:]:
        if page.sections[up][1] in ("article", "main"):
            return text_within(page, up)
    # Articles that are left out, such as readers' comments, say nothing about the rest.
    if any(element in ("article", "main") and size for (_, element), size in zip(page.sections, held_by_section(page, sizes))):
        return text_within(page, core)
    links = np.array(page.links)
    held = held_by_section(page, (marked > 0) | np.array(page.items) & ~links)
    region = max(k for k in range(len(held)) if held[k] == held[0])
    without = menu_lines(page, core, np.where(links, sizes, 0), sizes) | header_lines(page, core)
    return text_within(page, region, without) or text_within(page, region)


def marked_text(page: PageLines) -> np.ndarray:
    """The length of each line that reads as content, 0 for the others."""
    sizes = np.array([len(text) for text, _, _ in page.lines], float)
    ratios = sizes / np.array([max(1, tags) for _, tags, _ in page.lines])
    content = threshold(ratios)
    # A line marks the region if it is like text itself and stands among such lines.
    marked = np.where((ratios >= content) & (smoothed(ratios) >= content), sizes, 0)
    return marked if marked.any() else sizes


def other_parts(page: PageLines) -> set[int]:
    """The sections that are not the article by their name, unless most of the page's marked text is in them.

    Readers' comments are prose too, and can be longer than the article, so
    they must hold all of it. An article element elsewhere confirms the name.
    """
    held, last = held_by_section(page, marked_text(page)), last_inside(page)
    articles = np.array([element in ("article", "main") for _, element in page.sections]) & (held > 0)
    before = np.concatenate([[0], np.cumsum(articles)])  # articles among the sections before each one
    around = np.zeros(len(held), int)  # articles that enclose each section
    for k in range(1, len(held)):
        parent = page.sections[k][0]
        around[k] = around[parent] + articles[parent]
    found: set[int] = set()
    for k, words in page.named.items():
        if k in found:
            continue
        most = held[k] == held[0] if words & COMMENTS else 2 * held[k] > held[0]
        elsewhere = before[-1] - (before[last[k] + 1] - before[k]) - around[k]
        if not most or elsewhere:
            found.update(range(k, last[k] + 1))
    return found


def last_inside(page: PageLines) -> list[int]:
    """For each section the last one inside it: those inside follow it without a gap."""
    last = list(range(len(page.sections)))
    for k in range(len(last) - 1, 0, -1):
        parent = page.sections[k][0]
        last[parent] = max(last[parent], last[k])
    return last


def held_by_section(page: PageLines, amounts: np.ndarray) -> np.ndarray:
    """The sum of the lines' ``amounts`` in each section, its inner sections included."""
    held = np.zeros(len(page.sections))
    np.add.at(held, [section for _, _, section in page.lines], amounts)
    for k in range(len(held) - 1, 0, -1):  # inner sections come after the outer one
        held[page.sections[k][0]] += held[k]
    return held


def enclosing(page: PageLines, section: int) -> list[int]:
    """The section and all that enclose it, from the inside."""
    found = []
    while section >= 0:
        found.append(section)
        section = page.sections[section][0]
    return found


def within(page: PageLines, region: int) -> set[int]:
    """The section ``region`` and all inside it, which follow it without a gap."""
    inside = {region}
    for k in range(region + 1, len(page.sections)):
        if page.sections[k][0] not in inside:
            break
        inside.add(k)
    return inside


def menu_lines(page: PageLines, core: int, linked: np.ndarray, sizes: np.ndarray) -> set[int]:
    """The lines outside the core that are links among links; cells are judged by their whole table."""
    inside, around = within(page, core), set(enclosing(page, core))
    linked, sizes_held = held_by_section(page, linked), held_by_section(page, sizes)
    found = set()
    for k, (_, _, section) in enumerate(page.lines):
        if page.links[k] and section not in inside:
            table = page.sections[section][0]
            if page.sections[section][1] == "td" and table not in around:
                section = table
            if section in around or 2 * linked[section] > sizes_held[section]:
                found.add(k)
    return found


def header_lines(page: PageLines, core: int) -> set[int]:
    """The lines of parts named as headers that head the page: outside the core, or directly in the body."""
    inside, around, last = within(page, core), set(enclosing(page, core)), last_inside(page)
    found: set[int] = set()
    for k in page.headers:
        if k not in found and k not in around and (k not in inside or page.sections[page.sections[k][0]][1] in ("", "body")):
            found.update(range(k, last[k] + 1))
    return {k for k, (_, _, section) in enumerate(page.lines) if section in found}


def text_within(page: PageLines, region: int, without: Collection[int] = ()) -> str:
    inside = within(page, region)
    return " ".join(text for k, (text, _, section) in enumerate(page.lines) if section in inside and k not in without)


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """Main text of every page: the id, ``url``, ``text`` and ``n_chars``, its code points.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order. Null, empty and
    text-free pages give an empty text. Broken markup is read as far as it
    goes. Repeated rows give repeated results. Other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "url", "text"])

    kind = pages.schema[id_column].dataType.simpleString()
    found = (pages.select(F.col(id_column).alias("id"), F.col("url").cast("string").alias("url"),
                          text_of(html_column).alias("html"))
             .mapInArrow(extract, f"id {kind}, url string, text string"))
    return found.select(F.col("id").alias(id_column), "url", "text", F.length("text").cast("long").alias("n_chars"))
