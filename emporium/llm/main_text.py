"""Main text of web pages, from the container that pages of a host agree on.

A first pass parses each page, scores its containers by the text they hold and
votes for the path of the best one. A path is the chain of tags with their
classes, digits generalised, so pages made from one template share it. Spark
counts the votes of each host; a second pass extracts every page from the winning
path, or from its own best container if that path holds little or none of its text.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.staging import Staging, small_side
from emporium.llm.words import parts

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>|<[!?/][^>]*>""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""([A-Za-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(\bhidden\b)""")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that are never part of the main text.
DROPPED = frozenset(
    "nav aside footer script style noscript template button select textarea title iframe head svg canvas object "
    "dialog menu noembed noframes audio video map math".split()
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr "
    "ul".split()
)
#: Blocks that hold text but are no candidates for the main container.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote caption figcaption summary tr ul ol dl table tbody thead tfoot".split())
#: Words in class, id or role that mark a part as no main text, unless it holds most of the page's text.
SIDE_WORDS = frozenset(
    "banner breadcrumb breadcrumbs complementary contentinfo footer login masthead menu modal nav navbar navigation notice "
    "pager pagination promo promotion recommended related search share sharing sidebar signup social subscribe "
    "subscription toolbar widget".split()
)
#: Words that do so however long the part is: adverts, notices and readers' comments.
NEVER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense comment comments consent cookie cookies disqus gdpr newsletter "
    "popup replies reply respond sponsor sponsored".split()
)
#: Before or after such a word, these say what an article has or lacks, as in "has-comments" or "comments-open".
STATE_BEFORE = frozenset("has no with without".split())
STATE_AFTER = frozenset("open closed enabled disabled".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Fewest characters of a block that is prose and no label, date or button.
PROSE_CHARS = 40


#: Least part of the page's own best score that its host's container must reach, or the page is of another layout.
SAME_LAYOUT = 0.1


@dataclass
class Element:
    tag: str
    step: str  # tag and generalised classes
    parent: int
    dropped: bool
    by_name: bool = False
    unwanted: bool = False
    path_hash: int = 0
    in_article: bool = False
    end: int = 0
    score: float = 0.0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links


def path_of(page: Page, i: int) -> str:
    """The steps from the page down to an element."""
    steps = []
    while i > 0:
        steps.append(page.elements[i].step)
        i = page.elements[i].parent
    return "".join(reversed(steps))


def _marks(name: str) -> set[str]:
    """The words of a class, id or role, without those that only tell the state of something else."""
    words = [w.lower() for w in _NAME_PART.findall(name)]
    return {
        w for before, w, after in zip(["", *words], words, [*words[1:], ""])
        if before not in STATE_BEFORE and after not in STATE_AFTER
    }


def _attributes(source: str) -> tuple[str, bool, bool, bool]:
    """Generalised classes, and whether the part is hidden, a side part by its name, or never wanted by its name."""
    classes, names, hidden = "", [], False
    for m in _ATTRIBUTE.finditer(source):
        name, value = (m[1] or m[5]).lower(), m[2] or m[3] or m[4] or ""
        if name == "class":
            classes = ".".join(sorted({re.sub(r"\d+", "#", c.lower()) for c in value.split()}))
        if name in ("class", "id", "role"):
            names += value.split()
        hidden |= name == "hidden" or name == "style" and "display:none" in value.replace(" ", "").lower()
    words = set().union(*map(_marks, names))
    return classes, hidden, not SIDE_WORDS.isdisjoint(words), not NEVER_WORDS.isdisjoint(words)


def parse_page(source: str) -> Page:
    """The page's elements in order and its blocks of text, white space already collapsed."""
    page = Page([Element("", "", -1, False)])
    elements, stack, text, links = page.elements, [0], [], 0
    link, done = False, 0

    def close_block():
        nonlocal links
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                page.blocks.append((stack[-1], words, links))
            text.clear()
        links = 0

    def pop(to: int):
        while len(stack) > to:
            elements[stack.pop()].end = len(elements)

    size = len(source)
    while done < size:
        m = _MARKUP.search(source, done)
        piece = source[done : m.start() if m else size]
        if piece:
            text.append(piece)
            links += len(piece) if link else 0
        if not m:
            break
        done = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in BLOCKS:
            close_block()
        if m[1]:
            if tag == "a":
                link = False
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].tag == tag:
                    if tag not in BLOCKS:
                        close_block()
                    pop(depth)
                    break
            continue
        if tag in ("br", "td", "th"):
            text.append(" ")
        if tag in VOID:
            continue
        if tag == "a":
            link = True
        if tag in BLOCKS and tag != "body":  # a block ends an open paragraph, an item the item before it
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[depth]].tag
                if open_tag == "p" or open_tag == tag and tag in ("li", "dt", "dd", "tr"):
                    pop(depth)
                    break
                if open_tag in ("div", "article", "section", "ul", "ol", "dl", "table", "td"):
                    break
        classes, hidden, side, unwanted = _attributes(m[3]) if m[3].strip() else ("", False, False, False)
        whole = tag in ("html", "body", "main", "article")
        dropped = tag in DROPPED or hidden and not whole
        if tag in BLOCKS or dropped or side or unwanted:
            if tag not in BLOCKS:
                close_block()
            above = elements[stack[-1]]
            if tag == "header":
                dropped |= not above.in_article
            step = f"/{tag}" + (f".{classes}" if classes else "")
            # A form can be a small part of the page, or be wrapped around all of it.
            unwanted |= tag == "form"
            elements.append(Element(
                tag, step, stack[-1], dropped, side and not whole, unwanted and not whole,
                zlib.crc32(step.encode("utf-8", "replace"), above.path_hash), above.in_article or tag in ("article", "main"),
            ))
            stack.append(len(elements) - 1)
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(source, done)
            done = end.start() if end else size
    close_block()
    pop(0)
    _settle(page)
    return page


def _sizes(page: Page) -> list[int]:
    """Characters of text below each element, without dropped parts."""
    elements = page.elements
    for e in elements[1:]:
        e.dropped |= elements[e.parent].dropped
    size = [0] * len(elements)
    for at, text, _ in page.blocks:
        size[at] += 0 if elements[at].dropped else len(text)
    for i in range(len(elements) - 1, 0, -1):
        size[elements[i].parent] += size[i]
    return size


def _title(page: Page) -> int:
    """The page's first ``h1``, rather one outside parts with unwanted names; 0 if there is none."""
    first, end = 0, 0
    for i, e in enumerate(page.elements):
        if e.unwanted:
            end = max(end, e.end)
        if e.tag == "h1" and not e.dropped:
            if i >= end:
                return i
            first = first or i
    return first


def _settle(page: Page) -> None:
    """Decides which parts are dropped, and scores containers by the text below them."""
    elements = page.elements
    size = _sizes(page)
    if any(e.unwanted for e in elements):
        title = _title(page)
        for i, e in enumerate(elements):
            e.dropped |= e.unwanted and not i < title < e.end
        size = _sizes(page)
        for i, e in enumerate(elements):  # with the title and most of the other text, it is the article, whatever its name
            e.dropped |= e.unwanted and 2 * size[i] <= size[0]
        size = _sizes(page)
    for i, e in enumerate(elements[1:], 1):  # what holds most of the text is no side part, whatever its name
        e.dropped |= e.by_name and 2 * size[i] <= size[0] or elements[e.parent].dropped
    for at, text, links in page.blocks:
        if elements[at].dropped:
            continue
        while at > 0 and elements[at].tag in LEAVES:
            at = elements[at].parent
        worth = max(0, len(text) - 2 * links)
        while at >= 0 and worth >= 1:
            elements[at].score += worth * (2 if elements[at].tag in ("article", "main") else 1)
            at, worth = elements[at].parent, worth * 0.6


def best_container(page: Page) -> int:
    """The element with the highest score, the first one if there are several, or the one around it that has the whole article."""
    return _whole_article(page, max(range(len(page.elements)), key=lambda i: (page.elements[i].score, -i)))


def _whole_article(page: Page, best: int) -> int:
    """The element around ``best`` that adds the title and introduction, if they are outside.

    Goes up while headings and prose are added, not links, and ends where a title is inside.
    """
    elements = page.elements
    blocks = [(at, len(text), links) for at, text, links in page.blocks if not elements[at].dropped]
    inside = at = best
    while at > 0 and elements[at].tag not in ("article", "main", "body"):
        if any(e.tag == "h1" and not e.dropped for e in elements[inside : elements[inside].end]):
            break
        at = elements[at].parent
        added = [b for b in blocks if at <= b[0] < elements[at].end and not inside <= b[0] < elements[inside].end]
        if not added:
            continue
        prose = sum(size for i, size, links in added if elements[i].tag in HEADINGS or size >= PROSE_CHARS and 4 * links <= size)
        if added[0][0] >= inside or 2 * prose < sum(size for _, size, _ in added):
            break
        inside = at
    return inside


def text_below(page: Page, container: int) -> str:
    end = page.elements[container].end
    return "\n\n".join(t for at, t, _ in page.blocks if container <= at < end and not page.elements[at].dropped)


def extract_text(source: str, path: str | None = None) -> str:
    """The text of the best container on ``path``, or of the page's own best one if that holds far more."""
    page = parse_page(source)
    if path:
        wanted, least = zlib.crc32(path.encode("utf-8", "replace")), SAME_LAYOUT * max(e.score for e in page.elements)
        there = [i for i, e in enumerate(page.elements) if e.path_hash == wanted and e.score > 0 and e.score >= least]
        if there:
            return text_below(page, max(there, key=lambda i: (page.elements[i].score, -i)))
    return text_below(page, best_container(page))


def _votes(batches):
    for batch in batches:
        for part in parts(batch, "html"):
            paths, scores = [], []
            for source in part.column("html").to_pylist():
                page = parse_page(source or "")
                best = best_container(page)
                scores.append(page.elements[best].score)
                paths.append(path_of(page, best) if scores[-1] > 0 else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("host"), pa.array(paths, pa.string()), pa.array(scores, pa.float64())],
                names=["host", "path", "score"],
            )


def _texts(batches):
    for batch in batches:
        for part in parts(batch, "html"):
            found = [extract_text(h or "", p) for h, p in zip(part.column("html").to_pylist(), part.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(found, pa.string())], names=["page_id", "url", "text"]
            )


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the container path with most votes of each host, ties to the longer texts."""
    return (
        pages.where("host != ''").select("host", "html")
        .mapInArrow(_votes, "host string, path string, score double")
        .where("path IS NOT NULL")
        .groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"), F.sum("score").alias("score"))
        .groupBy("host").agg(F.max(F.struct("votes", "score", "path")).alias("best"))
        .select("host", "best.path")
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by an empty line. NULL or empty HTML, and pages without any main
    text, give an empty text. A page whose URL is NULL or has no host uses its own best
    container. Repeated rows are returned as often as they come; other columns are ignored.
    """
    stage = Staging(pages.sparkSession)
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1)).alias("host"),
    )
    winners = stage.table(host_paths(pages), "host-paths")
    return (
        pages.join(small_side(winners), "host", "left")
        .select("page_id", "url", "html", "path")
        .mapInArrow(_texts, "page_id long, url string, text string")
    )
