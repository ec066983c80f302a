"""Main text of web pages: a page is compared with the one nearest to it by
address, and the lines both share are page furniture."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.reputation import host_of, path_of
from tripcast.llm.texts import read_table

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>?|</?[A-Za-z](?:[^<>\"']|\"[^\"]*\"|'[^']*')*(?:>|$)|</?[A-Za-z][^>]*(?:>|$)", re.S)
TAG_NAME = re.compile(r"</?([A-Za-z][\w:-]*)")
ATTRIBUTES = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
SPACES = re.compile(r"\s+")
#: Elements whose content is never shown as text; they end at their own end tag.
RAW = {"script", "style", "template", "noscript", "iframe", "svg", "object", "textarea", "title", "math", "audio", "video", "canvas"}
#: Elements that start a new line of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul html head".split()
)
#: Blocks that may hold others, so their end tags matter.
HOLDERS = BLOCKS - {"p", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "html", "head", "body"}
#: Blocks that pages set furniture apart with, also inside an article.
BOXES = {"div", "section"}
FURNITURE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog", "head", "button", "select", "label", "fieldset"}
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer form login masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo recommended related "
    "replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "menu", "dialog", "alert"}
ARTICLE_NAMES = {"articlebody", "article-body", "article-content", "post-content", "entry-content", "story-body", "main-content"}


def _kind(tag: str, markup: str, in_article: bool) -> str:
    """What an element says its content is: furniture, article or nothing."""
    names, role = [], ""
    for name, *values in ATTRIBUTES.findall(markup) if " " in markup or "\n" in markup else ():
        value = "".join(values).lower()
        name = name.lower()
        if name == "role":
            role = value
        elif name == "hidden" or name == "aria-hidden" and value == "true":
            return "furniture"
        elif name in ("class", "id", "itemprop"):
            names += value.split()
    if tag in FURNITURE_TAGS or tag == "header" and not in_article or role in FURNITURE_ROLES:
        return "furniture"
    if tag in ("article", "main") or role in ("main", "article") or ARTICLE_NAMES.intersection(names):
        return "article"
    if any(n in FURNITURE_NAMES or re.split(r"[-_]+", n)[0] in FURNITURE_NAMES for n in names):
        return "furniture"
    return ""


def read_lines(page: str | None) -> list[tuple[str, str, int]]:
    """The text lines of a page in order, each with what its elements call it
    ("furniture", "article" or "") and the number of the innermost box inside the
    article that holds it, or 0. Unclosed and stray tags are tolerated."""
    lines: list[tuple[str, str, int]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, str, int]] = []
    kind, box, boxes, at, page = "", 0, 0, 0, page or ""

    def end_line() -> None:
        if parts:
            text = SPACES.sub(" ", html.unescape("".join(parts))).strip()
            if text:
                lines.append((text, kind, box))
            parts.clear()

    while at < len(page):
        found = MARKUP.search(page, at)
        if not found:
            parts.append(page[at:])
            break
        parts.append(page[at : found.start()])
        at, markup = found.end(), found.group()
        name = TAG_NAME.match(markup)
        if not name:
            continue
        tag, closes = name[1].lower(), markup[1] == "/"
        if tag in RAW and not closes and not markup.endswith("/>"):
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        elif tag in BLOCKS or tag in FURNITURE_TAGS:
            end_line()
            if tag not in HOLDERS and tag not in FURNITURE_TAGS:
                continue
            if closes:
                depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
                if depth is not None:
                    _, kind, box = open_tags[depth]
                    del open_tags[depth:]
            elif not markup.endswith("/>"):
                open_tags.append((tag, kind, box))
                if kind == "article" and tag in BOXES:
                    box = boxes = boxes + 1
                if kind != "furniture":
                    kind = _kind(tag, markup, kind == "article") or kind
    end_line()
    return lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in `a` of a longest common subsequence with `b`.

    A row of the alignment is one integer with a bit for each line of `b`; a
    row in every `block` is kept and the others are worked out again.
    """
    places: dict[str, int] = defaultdict(int)
    for i, line in enumerate(b):
        places[line] |= 1 << i
    full = (1 << len(b)) - 1

    def rows(row: int, lines: list[str]) -> Iterator[int]:
        for line in lines:
            kept = row & places.get(line, 0)
            row = (row + kept | row - kept) & full
            yield row

    block = int(len(a) ** 0.5) + 1
    starts = [full]
    for at in range(0, len(a), block):
        *_, last = rows(starts[-1], a[at : at + block])
        starts.append(last)
    found, right = set(), len(b)
    for k in range(len(starts) - 2, -1, -1):
        part = a[k * block : (k + 1) * block]
        table = [starts[k], *rows(starts[k], part)]
        for i in range(len(part), 0, -1):
            # A zero bit marks a place where the common length grows.
            length = lambda row: right - (row & ((1 << right) - 1)).bit_count()
            if length(table[i]) > length(table[i - 1]):
                here = places.get(part[i - 1], 0) & ((1 << right) - 1)
                found.add(k * block + i - 1)
                right = here.bit_length() - 1
    return found


def main_text(lines: list[tuple[str, str, int]], neighbour: list[str]) -> str:
    """What is left of a page without furniture and shared lines.

    Where an element is marked as the article, nothing outside it is main text, and
    inside it a box goes if the neighbour has all of its lines. Single lines stay, since
    two articles may have some in common; so does everything if the neighbour has most
    of the article, which makes it a version of the same one.
    """
    shared = shared_lines([text for text, _, _ in lines], neighbour) if neighbour else set()
    article = [i for i, (_, kind, _) in enumerate(lines) if kind == "article"]
    if article:
        if 2 * sum(len(lines[i][0]) for i in article if i in shared) > sum(len(lines[i][0]) for i in article):
            shared = set()
        own = {0} | {lines[i][2] for i in article if i not in shared}
        return "\n".join(lines[i][0] for i in article if lines[i][2] in own)
    if all(i in shared or kind == "furniture" for i, (_, kind, _) in enumerate(lines)):
        shared = set()  # a copy of its neighbour: nothing tells text from furniture
    return "\n".join(text for i, (text, kind, _) in enumerate(lines) if kind != "furniture" and i not in shared)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of `pages` (page_id, url, html).

    Pages are laid out by host and path, and each is compared with whichever
    page beside it in its partition, on the same host, shares the longer path.
    A null page gives an empty text; a page with a null url or alone on its
    host has no neighbour. Repeated rows are extracted each.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [read_lines(page) for page in batch.pop("html")]
            yield batch.assign(**{name: [[line[i] for line in x] for x in lines] for i, name in enumerate(("texts", "kinds", "boxes"))})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "url", "text", "n_chars"]

        def finish(before: tuple | None, row: tuple, after: tuple | None) -> tuple:
            near = [n for n in (before, after) if n and row[2] and n[2] == row[2]]
            best = max(near, key=lambda n: len(commonprefix([n[3], row[3]])), default=None)
            text = main_text(list(zip(*row[4:])), list(best[4]) if best else [])
            return row[0], row[1], text, len(text)

        before = row = None
        for batch in batches:
            done = []
            for after in batch.itertuples(index=False, name=None):
                if row:
                    done.append(finish(before, row, after))
                before, row = row, after
            yield pd.DataFrame(done, columns=names)
        if row:
            yield pd.DataFrame([finish(before, row, None)], columns=names)

    placed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    columns = "page_id long, url string, host string, path string, texts array<string>, kinds array<string>, boxes array<int>"
    parsed = placed.mapInPandas(parse, columns)
    order = ["host", "path", "page_id"]
    laid_out = parsed.repartitionByRange(*order).sortWithinPartitions(*order)
    return laid_out.mapInPandas(compare, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
