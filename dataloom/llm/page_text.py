"""Main text of web pages: what a page does not share with its neighbours, and the article that it marks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataloom.llm.ranks import running_positions
from dataloom.llm.tables import ship_library, stored, table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
# Elements that never hold main text.
ASIDE = set("script style noscript template iframe object svg math canvas audio video head title nav footer aside "
            "form button select textarea input dialog menu".split())
# Classes, ids and roles that name the same parts of a page.
ASIDE_NAMES = set("nav navbar navigation menu breadcrumb breadcrumbs footer contentinfo sidebar complementary ad ads "
                  "advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices "
                  "alert newsletter subscribe signup share sharing social comment comments reply replies discussion "
                  "related recommended popup modal search".split())
IN_MAIN, IN_ARTICLE = 1, 2
MAIN = {"article": IN_ARTICLE, "main": IN_MAIN}
BY_NAME, BY_TAG = 1, 2
STRETCH = 1000  # pages of a host that are compared in one group


class PageBlocks(HTMLParser):
    """Collects the blocks of a page in order, each with the mark it lies in: 0, IN_MAIN or IN_ARTICLE."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.words: list[str] = []
        self.open: list[tuple[str, int, int]] = []  # tag, is aside (by its tag or by name), mark
        self.has_article = False
        cut = html.rfind("<")
        if cut > html.rfind(">") and re.match(r"<[a-zA-Z/!?]", html[cut:cut + 2]):
            html = html[:cut]  # a tag that the end of the page cuts off is no text
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((text, self.open[-1][2] if self.open else 0))
        self.words = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
            for k in range(len(self.open) - 1, -1, -1):  # a new block ends an open paragraph
                if self.open[k][0] not in INLINE:
                    if self.open[k][0] == "p" or self.open[k][0] == tag == "li":
                        del self.open[k:]
                    break
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        aside, article = self.open[-1][1:] if self.open else (0, 0)
        values = {name: (value or "").lower() for name, value in attrs}
        names = set(" ".join(values.get(a, "") for a in ("class", "id", "role")).split())
        if (tag in ASIDE or "hidden" in values or values.get("aria-hidden") == "true"
                or "display:none" in values.get("style", "").replace(" ", "") or not article and tag == "header"):
            aside = BY_TAG
        elif tag not in ("html", "body", *MAIN) and (names & ASIDE_NAMES or not article and "header" in names):
            aside = max(aside, BY_NAME)
        if tag in MAIN or values.get("role") == "main":
            if aside == BY_NAME and not self.has_article:
                aside = 0  # what holds the article is no side part, whatever its name; articles after it may be comments
            if not aside:
                article = max(article, MAIN.get(tag, IN_MAIN))
                self.has_article = True
        self.open.append((tag, aside, article))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.words.append(data)


def common_lines(a: list[str], b: list[str]) -> list[bool]:
    """Which lines of ``a`` lie in a longest common subsequence of both, in memory linear in their length."""
    if not a or not b:
        return [False] * len(a)
    if len(a) == 1:
        return [a[0] in b]
    numbers = {line: k for k, line in enumerate(dict.fromkeys([*a, *b]))}
    x, y = (np.array([numbers[line] for line in lines]) for lines in (a, b))

    def lengths(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        row = np.zeros(len(y) + 1, np.int64)
        for value in x:
            row[1:] = np.maximum.accumulate(np.maximum(row[1:], (row[:-1] + 1) * (y == value)))
        return row

    half = len(a) // 2
    cut = int((lengths(x[:half], y) + lengths(x[half:][::-1], y[::-1])[::-1]).argmax())
    return common_lines(a[:half], b[:cut]) + common_lines(a[half:], b[cut:])


def shared_lines(a: list, b: list) -> list[bool]:
    """``common_lines``, looking only at lines that occur in both."""
    both = set(a) & set(b)
    if not both:
        return [False] * len(a)
    same = iter(common_lines([x for x in a if x in both], [x for x in b if x in both]))
    return [x in both and next(same) for x in a]


def main_lines(lines: list, marks: list[int], has_article: bool, neighbours: list[list]) -> list[bool]:
    """Which lines are main text: those that no neighbour has, and all of the innermost mark.

    A neighbour that has every line is a copy and tells nothing. On a page with
    a marked article, lines outside every mark are never main text.
    """
    shared = [False] * len(lines)
    for other in neighbours:
        same = shared_lines(lines, other)
        if not all(same):
            shared = [x or y for x, y in zip(shared, same, strict=True)]
    article = max(marks, default=0)
    return [mark == article > 0 or not site and (mark > 0 or not has_article)
            for mark, site in zip(marks, shared, strict=True)]


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pages = [PageBlocks(html or "") for html in batch["html"]]
        yield pd.DataFrame({
            "page_id": batch["page_id"], "url": batch["url"], "page": batch["page"],
            "lines": [[text for text, _ in p.blocks] for p in pages],
            "marks": [[mark for _, mark in p.blocks] for p in pages], "has_article": [p.has_article for p in pages]})


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = zip(batch["lines"], batch["marks"], batch["has_article"], batch["previous"], batch["next"], strict=True)
        yield pd.DataFrame({"page": batch["page"], "kept": [
            main_lines(list(lines), list(marks), has_article, [list(x) for x in near if x is not None])
            for lines, marks, has_article, *near in rows]})


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page of ``page_id, url, html``.

    Every page is compared with its nearest neighbours, the pages of its host
    before and after it in the order of URL paths: lines that both have in the
    same order (a longest common subsequence) belong to the site and are
    deleted. The article that a page marks is protected, so that text which
    articles share stays. Menus, footers, adverts and other parts that tags or
    class names give away are left out from the start.

    Pages are compared by hashes of their lines, so that only these are sorted;
    texts are read again and moved once. What is kept of each page grows with
    the table, so it is joined by sorting at any size and never broadcast.

    Returns ``page_id, url, text, n_chars``, one row per row. White space in a
    block becomes one space and blocks are joined by line ends. Null or empty
    html gives an empty text; a page without URL has no neighbour; repeated rows
    are kept; an empty table gives no rows; other columns are ignored.
    """
    ship_library(pages.sparkSession)
    pages = (pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
             .withColumn("page", F.unhex(F.md5(F.to_json(F.struct("page_id", "url", "html"))))))
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = pages.mapInPandas(_parsed, f"page_id {kind}, url string, page binary, lines array<string>, "
                                        "marks array<int>, has_article boolean")
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    # Rows that are equal in all columns are one page.
    outlines = stored(parsed.select("page", F.coalesce(host, F.lit("")).alias("host"),
                                    F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*(.*)", 1).alias("path"),
                                    F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"), "marks", "has_article")
                      .dropDuplicates(["page"]), "page-outlines")
    placed = running_positions(outlines, ["path", "page"], ["host"], label="page-order")
    # Neighbours meet in stretches of a host's pages; a page at the end of one also goes to the next, as a neighbour only.
    stretch = lambda step: F.floor((F.col("position") + step) / STRETCH)
    spread = placed.withColumn("stretch", F.explode(F.array_distinct(F.array(*map(stretch, (-1, 0, 1))))))
    order = Window.partitionBy("host", "stretch").orderBy("position")
    beside = [F.when(F.col("host") != "", line.over(order)).alias(name)
              for name, line in (("previous", F.lag("lines")), ("next", F.lead("lines")))]
    near = spread.select("*", *beside).where(F.col("stretch") == stretch(0))
    kept = stored(near.select("page", "lines", "marks", "has_article", "previous", "next")
                  .mapInPandas(_compared, "page binary, kept array<boolean>"), "page-lines")
    text = F.array_join(F.filter("lines", lambda line, k: F.get("kept", k)), "\n")
    return (parsed.select("page_id", "url", "page", "lines").join(kept.hint("merge"), "page").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(table(spark, root, "pages"))
