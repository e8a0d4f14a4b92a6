"""Extract the main text of web pages by comparing neighbouring pages of a site.

Pages built from one template repeat its menus, notices and footers. Within each host, pages are
ordered by URL path, and each page is aligned with the neighbour whose path has more in common:
lines of their longest common subsequence belong to the template and are deleted. Markup decides
what the comparison cannot: lines in an article element are never deleted, as sites do repeat
passages in articles, and elements that name themselves menus, adverts and the like always are.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import islice
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.batches import map_rows
from metricwatch.session import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
                 r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*?)>""", re.S)
HINT = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in (
    "script", "style", "textarea", "title", "noscript", "iframe", "template")}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("address article aside blockquote body dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary "
             "table tbody tfoot thead tr ul".split())
CHROME = set("nav footer aside form button select head svg dialog menu".split())
CHROME_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
                   "comments consent cookie cookies disqus footer menu modal nav navbar navigation "
                   "newsletter notice popup promo promotion related share sharing sidebar social "
                   "sponsor sponsored subscribe".split())
CONTAINERS = {"div", "section", "aside", "ul", "ol", "dl"}
# Inside an article many of these words also name text, as in "social-history"; these don't, wherever they stand.
CLEAR_WORDS = set("advert adverts advertisement advertising comment comments cookie cookies disqus newsletter "
                  "signup sponsored subscribe".split())
LINKED = set("articles content items links news pages posts products reading stories".split())
OPEN, ARTICLE, TEMPLATE = range(3)


class Element(NamedTuple):
    tag: str
    part: int


def is_chrome(name: str) -> bool:
    """Whether a class or id inside an article tells of comments, links to other pages, adverts and the like."""
    parts = set(re.split("[^a-z]+", name))
    return name in CHROME_WORDS or bool(parts & CLEAR_WORDS) or "related" in parts and bool(parts & LINKED)


def part_of(tag: str, attributes: str, outer: int) -> int:
    """Whether an element is article text, template or undecided."""
    if outer == TEMPLATE or tag in CHROME or HIDDEN.search(attributes):
        return TEMPLATE
    names = {n for m in HINT.finditer(attributes) for n in m[m.lastindex].lower().split()}
    hints = {w for n in names for w in re.split("[^a-z]+", n)}
    if tag in ("article", "main"):
        return TEMPLATE if hints & {"comment", "comments"} else ARTICLE
    if outer == ARTICLE:  # a heading or paragraph there is text, whatever its name
        return TEMPLATE if tag in CONTAINERS and any(map(is_chrome, names)) else ARTICLE
    if tag not in ("html", "body") and hints & CHROME_WORDS:
        return TEMPLATE
    if outer == OPEN and (tag == "header" or "header" in hints and tag == "div"):
        return TEMPLATE
    return outer


def lines_of(page: str | None) -> list[tuple[str, int]]:
    """Text blocks of a page in order, each with the part of the page it belongs to."""
    page, out, text = page or "", [], []
    stack, at = [Element("", OPEN)], 0

    def flush():
        if line := " ".join("".join(text).split()):
            out.append((line, stack[-1].part))
        text.clear()

    while found := TAG.search(page, at):
        text.append(html.unescape(page[at:found.start()]))
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not found[1]:
                end = RAW[tag].search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in BLOCKS or tag in CHROME:
            flush()
        elif tag in ("br", "td", "th"):
            text.append(" ")
        if found[1]:
            close(stack, tag)
        elif tag not in VOID:
            if tag in BLOCKS and stack[-1].tag == "p":
                stack.pop()
            part = part_of(tag, found[3], stack[-1].part)
            if part != stack[-1].part:
                flush()
            stack.append(Element(tag, part))
    text.append(html.unescape(page[at:]))
    flush()
    return out


def close(stack: list[Element], tag: str) -> None:
    """Close the innermost element of this name and all in it; ignore a stray end tag."""
    for n in range(len(stack) - 1, 0, -1):
        if stack[n].tag == tag:
            del stack[n:]
            return
        if stack[n].tag in ("article", "main", "body") and tag not in ("article", "main", "body", "html"):
            return


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both lists.

    A row of bits per line of ``a`` has a zero at each place of ``b`` where the subsequence grows. The way
    back needs all rows, so only some are kept and the others are worked out again, block by block.
    """
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    found, a, b = set(range(head)), a[head:], b[head:]
    wanted, places = set(a), {}
    for n, line in enumerate(b):
        if line in wanted:
            places[line] = places.get(line, 0) | 1 << n
    if not places:
        return found

    full, step = (1 << len(b)) - 1, isqrt(len(a)) + 1

    def rows(row: int, lines: list[str]) -> Iterator[int]:
        for line in lines:
            yield row
            grown = row & places.get(line, 0)
            row = (row + grown | row - grown) & full
        yield row

    kept = list(islice(rows(full, a), 0, None, step))
    column = len(b)
    for block in reversed(range(len(kept))):
        first = block * step
        at = list(rows(kept[block], a[first:first + step]))
        for n in reversed(range(len(at) - 1)):
            while column and at[n + 1] >> column - 1 & 1:
                column -= 1
            if column and at[n] >> column - 1 & 1:
                found.add(head + first + n)
                column -= 1
    return found


def main_text(lines: list[tuple[str, int]], neighbour: list[str]) -> str:
    """The lines that are left once template lines are deleted.

    A page that has no line of its own is a copy, which tells nothing about the template.
    """
    loose = [n for n, (_, part) in enumerate(lines) if part != ARTICLE]
    shared = {loose[k] for k in common_lines([lines[n][0] for n in loose], neighbour)}
    if len(shared) == len(loose):
        shared = set()
    left = [(line, part) for n, (line, part) in enumerate(lines) if n not in shared and part != TEMPLATE]
    articles = [line for line, part in left if part == ARTICLE]
    return "\n".join(articles or [line for line, _ in left])


def shared_start(a: str, b: str) -> int:
    """Number of leading path parts that two paths share."""
    parts = list(zip(a.split("/"), b.split("/")))
    return next((n for n, (x, y) in enumerate(parts) if x != y), len(parts))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text: the main text of every page, one block per line.

    A null page is empty, and so is its text. Pages without a URL form a host of their own. Each
    row gives one row, also repeated ones; other columns are not read. Pages are spread by range of
    host and path, so a large site is no burden to one task; the first and last page of a range
    are compared with the neighbour they have there.
    """
    def start():
        def step(page_id, url, host, path, page):
            lines = lines_of(page)
            yield page_id, url, host, path, [t for t, _ in lines], [p for _, p in lines]
        return step

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 64)
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns)))
        out, before, page = [], None, next(rows, None)
        while page:
            after = next(rows, None)
            near = [p for p in (before, after) if p and p[2] == page[2]]
            best = max(near, key=lambda p: shared_start(p[3], page[3]), default=None)
            loose = [t for t, part in zip(best[4], best[5]) if part != ARTICLE] if best else []
            out.append((page[0], page[1], main_text(list(zip(page[4], page[5])), loose)))
            before, page = page, after
            if len(out) >= 256 or not page:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string()))],
                    names=["page_id", "url", "text"])
                out = []

    url = F.coalesce("url", F.lit(""))
    placed = pages.select("page_id", "url",
                          F.lower(F.regexp_extract(url, "^[^/?#]*//([^/?#]*)", 1)).alias("host"),
                          F.regexp_extract(url, "^[^/?#]*//[^/?#]*([^?#]*)", 1).alias("path"), "html")
    read = map_rows(placed, start, "page_id long, url string, host string, path string, "
                                   "lines array<string>, parts array<int>")
    order = ["host", "path", "url", "page_id"]
    return (read.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(compare, "page_id long, url string, text string"))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
