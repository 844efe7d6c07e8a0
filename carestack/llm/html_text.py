"""Main text of web pages by template deduction.

Pages of one host come from a template. A token of it (a tag with its class, or
a text block such as a slogan) occurs equally often on the same pages as the
template's other tokens: their occurrence vectors over the host's pages are
equal. Tokens are grouped by (host, vector) into equivalence classes. A vector
has as many entries as the host has pages, so each is kept as a digest that
aggregates like a sum. A class is valid if it spans at least ``SUPPORT`` of the
host's different pages with tags, and ``MIN_PAGES`` of them, and holds tags and not
text alone; so a few error pages don't hide a template. The valid classes together,
one nested in another, are the host's template. What the template
doesn't fill are slots; the text in them is what a page has to say.

Slots inside menus, adverts and the like are left out by the elements that
hold them, and where a page marks its article, only that counts, with all its
blocks: pages may be copies of one article with few changes. An article inside
such an element, say a form around the whole page, is still read: a main element
always, others if the page has no article elsewhere, as comments may be articles too.
Parts of a class name count (``cookie-banner``), unless the name tells a state or a
layout (``has-sidebar``). If a host's
pages are all the same, everything would be template; then such a page keeps
the text of its article.

Defined results: null counts as an empty page, which has the text ``""``;
unclosed and cut-off elements end with the page; a quote that isn't closed is an
ordinary character of its tag; a null or odd url is a host
like others; repeated rows are extracted alike; an empty table gives an empty
result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.llm.tables import saved, whole_text

MIN_PAGES = 5
SUPPORT = 0.5
# Every alternative takes all it has read, so odd markup is read once as well.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)|<(?:[!?]|/(?![a-z]))[^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that never hold the article's text, and those that do.
OUTSIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
ARTICLE = {"article", "main"}
# Words in classes, ids and roles that mark other parts of a page.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "masthead", "search",
    "cookie", "cookies", "consent", "notice", "notices", "alert", "popup", "modal", "newsletter", "subscribe",
    "share", "sharing", "social", "related", "recommended", "comment", "comments", "respond", "replies", "complementary", "contentinfo",
}
# Words of names that tell a page's state or layout, such as has-sidebar.
STATES = {"has", "with", "without", "no", "not", "is", "open", "closed", "enabled", "disabled", "layout", "content", "results"}
# What a header's name may hold if it is that of the page.
PAGE_HEADER = {"header", "site", "page", "top", "main", "global"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr"}


def _key(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


@lru_cache(maxsize=10_000)
def marked(names: str) -> str:
    """What the names of an element say it is: "aside", "comment" for reader
    comments, "header" for that of the page, or nothing."""
    found = ""
    for name in names.split():
        words = set(re.split(r"[-_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
        if words & STATES:
            continue
        if "header" in words and words <= PAGE_HEADER:
            found = found or "header"
        elif words & MARKS:
            found = "comment" if "comment" in words else "aside"
    return found


def parsed_page(page: str) -> tuple[Counter, list[tuple[int | None, str]]]:
    """A page's tokens, counted, and its text blocks outside menus and such.
    Blocks of a marked article have no key, as no template takes them away."""
    tokens: Counter = Counter()
    inside: list[tuple[int | None, str]] = []
    enclosed: list[tuple[int | None, str]] = []
    around: list[tuple[int | None, str]] = []
    piece: list[str] = []
    left_out, depth, article, at = "", 0, 0, 0
    # Left-out elements around the open article: what to go back to at its end,
    # and whether only main elements were opened inside them.
    outer: list[tuple[str, int, int, bool]] = []

    def close() -> None:
        if text := " ".join(html.unescape("".join(piece)).split()):
            key = _key(text)
            tokens[key, False] += 1
            if not depth:
                (around if not article else inside if not outer or outer[-1][3] else enclosed).append((None if article else key, text))
        piece.clear()

    for found in TOKEN.finditer(page):
        piece.append(page[at : found.start()])
        at = found.end()
        tag, ends = (found["tag"] or "").lower(), bool(found["end"])
        if not tag:
            continue
        marks = " ".join("".join(m) for m in ATTRIBUTE.findall(found["rest"])) if found["rest"] and not ends else ""
        tokens[_key(f"<{found['end']}{tag} {marks}>"), True] += 1
        # Inside a line, "comment" is a colour of program code.
        if tag in INLINE and marked(marks) != "aside" and tag != left_out:
            piece.append(" " if tag in ("br", "td", "th") else "")
            continue
        close()
        if depth and tag in ARTICLE and not ends:
            outer.append((left_out, depth, article, tag == "main" and (not outer or outer[-1][3])))
            left_out, depth, article = "", 0, article + 1
        elif depth:
            if tag == left_out:
                depth += -1 if ends else 1
        elif ends:
            article -= tag in ARTICLE and article > 0
            if outer and article == outer[-1][2]:
                left_out, depth, article, _ = outer.pop()
        elif tag not in VOID and tag not in ARTICLE and tag not in ("html", "body") and (tag in OUTSIDE or marked(marks) in ("aside", "comment") or not article and (tag == "header" or marked(marks) == "header")):
            left_out, depth = tag, 1
        else:
            article += tag in ARTICLE
    piece.append(page[at:])
    close()
    return tokens, inside or enclosed or around


def parsed(pages: DataFrame, keep: Column, html_column: str = "html", url_column: str = "url") -> DataFrame:
    """``keep`` as ``doc`` with the page's host, tokens and text blocks."""

    @F.pandas_udf("tokens array<struct<key:bigint,n:int,tag:boolean>>, blocks array<struct<key:bigint,text:string>>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                tokens, blocks = parsed_page(text)
                rows.append(([{"key": k, "n": n, "tag": tag} for (k, tag), n in tokens.items()], [{"key": k, "text": t} for k, t in blocks]))
            yield pd.DataFrame(rows, columns=["tokens", "blocks"])

    host = F.lower(F.regexp_extract(whole_text(url_column), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)", 1))
    rows = pages.select(keep.alias("doc"), host.alias("host"), F.xxhash64(whole_text(url_column), whole_text(html_column)).alias("page"), parse(whole_text(html_column)).alias("parsed"))
    return rows.select("doc", "host", "page", "parsed.*")


def templates(pages: DataFrame) -> DataFrame:
    """One row per host: the keys of the text blocks in its template."""
    # Null, empty and plain text pages have no part in a template, and copies
    # of a page count once.
    pages = pages.where(F.exists("tokens", lambda t: t["tag"])).dropDuplicates(["host", "page"])
    sizes = pages.groupBy("host").agg(F.greatest(F.count(F.lit(1)) * SUPPORT, F.lit(MIN_PAGES)).alias("enough"))
    tokens = pages.select("host", "page", F.explode("tokens").alias("token"))
    # The digest of an occurrence vector: an exclusive or over its entries.
    vector = F.bit_xor(F.xxhash64("page", "token.n"))
    vectors = tokens.groupBy("host", "token.key", "token.tag").agg(F.count(F.lit(1)).alias("n_pages"), vector.alias("vector"))
    frequent = vectors.join(sizes, "host").where("n_pages >= enough")
    classes = frequent.groupBy("host", "vector").agg(F.bool_or("tag").alias("valid"), F.collect_list(F.when(~F.col("tag"), F.col("key"))).alias("keys"))
    return classes.where("valid").groupBy("host").agg(F.flatten(F.collect_list("keys")).alias("template"))


def main_text(pages: DataFrame, keep: Column) -> DataFrame:
    """``keep`` as ``doc`` with the main text of every page."""
    rows = saved(parsed(pages, keep), "pages")
    found = rows.join(saved(templates(rows), "page-templates"), "host", "left")
    slots = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("template", b["key"]), F.lit(False)))
    blocks = F.when(F.size(slots) > 0, slots).otherwise(F.col("blocks"))
    return found.select("doc", F.array_join(F.transform(blocks, lambda b: b["text"]), "\n").alias("text"))
