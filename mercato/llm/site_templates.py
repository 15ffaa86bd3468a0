"""Main text of web pages: what a site repeats on its pages is found by counting, and removed.

Every element's subtree is hashed. Spark counts each hash over the different articles of a host, and
subtrees that recur with several of them are the site's template: menus, footers, notices, adverts. A
second pass reads each page and leaves those of its subtrees out. Elements
that never hold an article, such as scripts and forms, go on hosts with few pages, too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import tables

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th tr ul".split())
#: Elements inside an article that can be part of a template; its paragraphs and headings never are.
BOXES = frozenset("aside details div dl fieldset figure footer form nav ol section table ul".split())
CELLS = ("td", "th")
NEVER_TEXT = frozenset("aside button dialog footer form head menu nav select".split())
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]++)(?:\s*+=\s*+(\"[^\"]*\"|'[^']*'|[^\s\"'>]*+))?")
#: Names of what stands beside an article, and words that such names are put together with.
ASIDE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies disqus footer menu nav navbar navigation newsletter notice notices popup promo promotion "
                  "related share sharing sidebar social sponsor sponsored".split())
PLACES = frozenset("area bar block bottom box container left links list right section slot top widget wrapper".split())
BREAK = None


def named_aside(attributes: str) -> bool:
    """Whether an element's class, id or role names it as something beside an article: "ad" and
    "sidebar-left" do, "social-history" does not."""
    for m in ATTRIBUTE.finditer(attributes):
        if m[2] and m[1].lower() in ("class", "id", "role"):
            for name in m[2].strip("\"'").lower().split():
                parts = set(re.split("[-_]+", name))
                if parts & ASIDE and parts <= ASIDE | PLACES:
                    return True
    return False


class _Element:
    __slots__ = ("tag", "drop", "start", "begin", "parts", "inside", "holds", "titled")

    def __init__(self, tag: str, drop: bool, start: int, begin: int, inside: bool):
        self.tag, self.drop, self.start, self.begin, self.inside = tag, drop, start, begin, inside
        self.parts, self.holds, self.titled = [tag], False, False


def read_page(html: str, template: frozenset[int] = frozenset()) -> tuple[str, list[tuple[int, int]]]:
    """The main text without the subtrees in ``template``, and the hashes of all that could be one,
    each with a hash of the article that it stands with.

    An article is known by its heading and its longest block of text. A subtree that holds this block
    may be the article itself, between menus and adverts that change, so there the heading decides."""
    out: list[tuple[str, int] | None] = []  # texts and where they begin
    stack = [_Element("", False, 0, 0, False)]
    subtrees: list[tuple[int, int, int]] = []
    headings: list[str] = []
    title = ""
    articles: list[tuple[int, int]] = []
    opened: Counter = Counter()
    blocks_at: list[int] = []  # places of the open block elements in the stack

    def close() -> None:
        e = stack.pop()
        opened[e.tag] -= 1
        if e.tag in BLOCKS:
            blocks_at.pop()
        value = xxhash.xxh3_64_intdigest("\x1f".join(e.parts)) >> 1
        above = stack[-1]
        above.parts.append(str(value))
        above.titled |= e.titled or e.tag == "h1"
        main = e.tag in ("article", "main")
        above.holds |= e.holds or main
        possible = (e.tag in BOXES and not e.titled) if e.inside else not (main or e.holds or e.tag in ("html", "body"))
        if possible:
            subtrees.append((value, e.begin, at))
        if e.tag == "h1":
            headings.extend(x[0] for x in out[e.start:] if x is not BREAK)
        if e.drop or possible and value in template:
            del out[e.start:]
            while articles and articles[-1][1] > len(out):
                articles.pop()
        elif main and not e.inside:
            articles.append((e.start, len(out)))
        if e.tag in BLOCKS:
            out.append(BREAK)

    at = 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            out.append((html[at:m.start()], at))
            stack[-1].parts.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            if m[1] and m[1].lower() == "title":
                title = title or m[0]
            continue
        if m[2]:
            if opened[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag in VOID:
            out.append(BREAK if tag == "hr" else (" ", at))
        else:
            if tag in BLOCKS:
                out.append(BREAK)
                # A new block ends an open paragraph, and an item or a cell the one before it.
                last = stack[blocks_at[-1]].tag if blocks_at else ""
                if last == "p" or last == tag == "li" or last in CELLS and tag in CELLS:
                    while len(stack) > blocks_at[-1] + 1:
                        close()
                    close()
            above = stack[-1]
            inside = above.inside or above.tag in ("article", "main")
            drop = tag in NEVER_TEXT or tag == "header" and not inside or bool(
                m[4] and (tag in BOXES if inside else tag not in ("html", "body")) and named_aside(m[4]))
            opened[tag] += 1
            if tag in BLOCKS:
                blocks_at.append(len(stack))
            stack.append(_Element(tag, drop, len(out), m.start(), inside))
    if at < len(html):
        out.append((html[at:], at))
        stack[-1].parts.append(html[at:])
        at = len(html)
    while len(stack) > 1:
        close()

    kept = [x for a, b in articles for x in (*out[a:b], BREAK)] if articles else out
    blocks, block, longest, place = [], [], "", -1
    for x in (*kept, BREAK):
        if x is not BREAK:
            block.append(x)
        elif block:
            if text := " ".join(unescape("".join(t for t, _ in block)).split()):
                blocks.append(text)
                if len(text) > len(longest):
                    longest, place = text, next(p for t, p in block if not t.isspace())
            block = []
    heading = " ".join("".join(headings).split()) or title
    named, known = (xxhash.xxh3_64_intdigest(x) >> 1 for x in (heading, f"{heading}\x1f{longest}"))
    return "\n".join(blocks), [(value, named if a <= place < b else known) for value, a, b in subtrees]


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))


def templates(pages: DataFrame, least_articles: int = 5) -> DataFrame:
    """For each different page (``host``, ``version``, ``html``) that has any, the hashes of its subtrees
    that stand with at least ``least_articles`` different articles of the host. That number is the same
    for every host, as large ones have more adverts and notices, not the same ones on more pages."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"hash": s, "article": a} for s, a in set(read_page(h or "")[1])] for h in batch["html"].to_pylist()]
            subtree = pa.struct([("hash", pa.int64()), ("article", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch["host"], batch["version"], pa.array(found, pa.list_(subtree))],
                                             names=["host", "version", "found"])
        tables.end_task()

    seen = tables.saved(pages.select("host", "version", "html").mapInArrow(
        work, "host long, version long, found array<struct<hash: long, article: long>>")
        .select("host", "version", F.inline("found")).distinct())
    recurring = (seen.select("host", "hash", "article").distinct().groupBy("host", "hash").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= least_articles).select("host", "hash"))
    return tables.saved(seen.join(recurring, ["host", "hash"]).groupBy("version").agg(F.collect_set("hash").alias("template")))


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with their main ``text``, its blocks joined by a line feed.

    Null html counts as empty and gives an empty text; pages without a host count as one host.
    Paragraphs and headings of an article stay even where other pages repeat them.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read_page(h or "", frozenset(t or ()))[0]
                     for h, t in zip(batch["html"].to_pylist(), batch["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])
        tables.end_task()

    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    pages = pages.withColumn("host", F.xxhash64(host_of(F.col("url")))).withColumn("version", F.xxhash64("host", "html"))
    return (pages.join(templates(pages), "version", "left")
            .select("page_id", "url", "html", "template").mapInArrow(work, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return main_text(tables.read(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
