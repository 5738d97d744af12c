"""Extracts the main text of web pages with a style tree for each site.

The pages of a host are merged into one tree of elements.  An element that
looks and reads the same on all pages carries little information: the entropy
of its layouts and of its contents over the site's pages is low, and the whole
branch is removed.  Elements that say by their tag, class or role that they
are navigation, adverts, comments and the like are left out beforehand, which
also serves sites with too few pages to compare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.llm.host_reputation import host_of
from finsheets.llm.tables import read
from finsheets.operators.blocks import sized_broadcast
from finsheets.store import stage

#: A branch goes when the entropy of its layouts and contents, as a share of the largest possible, is below this.
LEAST_IMPORTANCE = 0.2
#: Sites with fewer different pages than this are not compared.
LEAST_PAGES = 4

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary
    table tbody td tfoot th thead tr ul""".split())
LEFT_OUT = frozenset("""aside audio button canvas datalist dialog footer form head iframe input math menu nav noscript
    object script select style svg template textarea title video""".split())
#: What may stand in a page's head; anything else ends it, with or without an end tag.
HEAD_PARTS = frozenset("base head link meta noscript script style template title".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of an article or main part that are judged by themselves; headings, paragraphs and the like stay with them.
CONTAINERS = frozenset("address article details div dl fieldset figure main ol section table ul".split())
#: Words in a class, id or role that mark a branch as something other than the page's own text.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies consent disqus footer header masthead menu modal nav navbar navigation
    newsletter notice notices popup promo promotion related replies respond search share sharing sidebar signup social
    sponsor sponsored sponsors subscribe toolbar widget""".split())
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WHITE = re.compile(r"[\x20\x09-\x0D]+")


class PageReader(HTMLParser):
    """Collects the text blocks of one page, each with the path of its elements.

    The page's main element and its first article are never left out for a
    name, their own or that of an element around them.  An article inside an
    element with such a name may also be a comment or a teaser: it is only
    read with ``named_too``, and ``passed_over`` tells that there is one.
    """

    def __init__(self, named_too: bool = False):
        super().__init__(convert_charrefs=True)
        self.named_too, self.passed_over, self.has_article = named_too, False, False
        self.open: list[tuple[str, str, bool]] = [("", "", False)]
        self.blocks: list[tuple[str, str]] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        if text := _WHITE.sub(" ", "".join(self.text)).strip(" "):
            self.blocks.append((self.open[-1][1], text))
        self.text = []

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self.handle_endtag("head")
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.end_block()
            if self.open[-1][0] == "p" or tag in ("li", "td", "tr", "dd", "dt") and self.open[-1][0] == tag:
                self.open.pop()
        if tag in EMPTY or tag not in BLOCKS and tag not in LEFT_OUT and not self.is_aside(tag, attributes):
            return
        _, path, left_out = self.open[-1]
        name = " ".join(sorted({v for k, v in attributes if k == "class" and v}))
        # Numbers in names differ from page to page, and a slash divides the elements of a path.
        path = f"{path}/{tag}" + (f".{re.sub('[0-9/]+', '', name)}" if name else "")
        if left_out and tag in ("article", "main") and self.only_named():
            own = tag == "main" or not self.has_name(attributes) and not self.is_inside()
            self.passed_over |= own and tag == "article"
            left_out = not (own and (tag == "main" or self.named_too))
        elif not left_out and (tag in LEFT_OUT or self.is_aside(tag, attributes)):
            self.end_block()
            left_out = True
        self.has_article |= tag == "article" and not left_out
        self.open.append((tag, path, left_out))

    def is_inside(self) -> bool:
        return any(name == "article" for name, _, _ in self.open)

    def only_named(self) -> bool:
        """Whether the elements around are left out for their names alone; a form may hold a whole page."""
        return not any(name in LEFT_OUT and name != "form" for name, _, _ in self.open)

    @staticmethod
    def has_name(attributes: list) -> bool:
        named = " ".join(value for key, value in attributes if key in ("class", "id", "role") and value)
        return not ASIDE_WORDS.isdisjoint(word.lower() for word in _NAME_PART.findall(named))

    def is_aside(self, tag: str, attributes: list) -> bool:
        if tag in ("html", "body", "main") or tag == "article" and not self.has_article:
            return False
        inside = any(name in ("article", "main") for name, _, _ in self.open)
        if tag == "header" and not inside:
            return True
        return self.has_name(attributes) and not (inside and tag in ("header", "h1", "h2", "h3", "h4", "h5", "h6"))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.open[-1][2]:
            self.text.append(data)


def _read_blocks(html: str, named_too: bool) -> tuple[list[tuple[str, str]], bool]:
    reader = PageReader(named_too)
    reader.feed(html)
    reader.close()
    reader.end_block()
    own = [block for block in reader.blocks if re.search(r"/(article|main)\b", block[0])]
    return own or reader.blocks, reader.passed_over


def page_blocks(html: str) -> list[tuple[str, str]]:
    """Path and text of each block; of pages with an article or a main part only what lies in it.

    An article inside an element named like a sidebar is the page's own when it outweighs all other text.
    """
    blocks, passed_over = _read_blocks(html, False)
    if passed_over:
        more, _ = _read_blocks(html, True)
        if sum(len(text) for _, text in more) > 2 * sum(len(text) for _, text in blocks):
            return more
    return blocks


def _number(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=100_000)
def branches_around(path: str) -> tuple[int, ...]:
    """A 64-bit number for every element around a block that can be removed, from the outermost to its own.

    Sites use the same subheadings in many articles, so inside one only containers count.
    """
    names = path.split("/")
    tags = [name.split(".", 1)[0] for name in names]
    own = next((depth for depth, tag in enumerate(tags) if tag in ("article", "main")), len(tags))
    return tuple(_number("/".join(names[:depth + 1]).encode()) for depth in range(1, len(names))
                 if depth < own or tags[depth] in CONTAINERS)


def page_elements(blocks: list[tuple[str, str]]) -> list[dict[str, int]]:
    """Hashes of the layout (paths) and the content (texts) of the blocks in each element of a page."""
    elements: dict[int, tuple] = {}
    for path, text in blocks:
        layout, content = path.encode() + b"\n", text.encode() + b"\n"
        for branch in branches_around(path):
            if branch not in elements:
                elements[branch] = blake2b(digest_size=8), blake2b(digest_size=8)
            elements[branch][0].update(layout)
            elements[branch][1].update(content)
    return [{"branch": branch, **{name: int.from_bytes(value.digest(), "little", signed=True)
                                  for name, value in zip(("layout", "content"), hashes)}}
            for branch, hashes in elements.items()]


_ELEMENTS = pa.list_(pa.struct([(name, pa.int64()) for name in ("branch", "layout", "content")]))
_BLOCKS = pa.list_(pa.struct([("branches", pa.list_(pa.int64())), ("text", pa.string())]))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            pages = [page_blocks(html or "") for html in part.column(3).to_pylist()]
            blocks = [[{"branches": branches_around(path), "text": text} for path, text in page] for page in pages]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.array(map(page_elements, pages), _ELEMENTS), pa.array(blocks, _BLOCKS)],
                ["page_id", "url", "host", "elements", "blocks"])


def branch_importance(pages: DataFrame) -> DataFrame:
    """``host, branch, importance`` of every element of the merged tree of each site with enough pages.

    Pages with the same text count once.  A branch's layout is the sequence of the
    paths of its blocks, its content their texts; importance is the larger of the two
    entropies, with the number of pages as the base of the logarithm.  Only hashes are
    shuffled, never texts.
    """
    elements = pages.select("host", "elements").distinct().select("host", F.explode("elements").alias("e"))
    views = elements.select("host", "e.branch", F.explode(F.array(
        F.struct(F.lit("layout").alias("view"), F.col("e.layout").alias("value")),
        F.struct(F.lit("content").alias("view"), F.col("e.content").alias("value")))).alias("v"))
    counts = views.groupBy("host", "branch", "v.view", "v.value").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n").cast("double")
    entropies = (counts.groupBy("host", "branch", "view")
                 .agg(F.sum(n).alias("pages"), F.sum(n * F.log(n)).alias("n_log_n"))
                 .where(F.col("pages") >= LEAST_PAGES)
                 .withColumn("entropy", 1 - F.col("n_log_n") / (F.col("pages") * F.log("pages"))))
    return entropies.groupBy("host", "branch").agg(F.max("entropy").alias("importance"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Blocks are joined in page order by a line feed; null and empty pages have an empty text.
    """
    source = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                          host_of(F.col(url_col)).alias("host"), F.col(html_col).cast("string").alias("html"))
    spark = pages.sparkSession
    parsed = stage(spark, source.mapInArrow(
        _read_pages, "page_id long, url string, host string, elements array<struct<branch: long, layout: long, "
                     "content: long>>, blocks array<struct<branches: array<long>, text: string>>"), "blocks")
    removed = stage(spark, branch_importance(parsed).where(F.col("importance") < LEAST_IMPORTANCE)
                    .groupBy("host").agg(F.collect_set("branch").alias("removed")), "removed")
    n_removed = removed.agg(F.sum(F.size("removed"))).first()[0] or 0
    kept = F.when(F.col("removed").isNull(), F.col("blocks")).otherwise(
        F.filter("blocks", lambda block: ~F.arrays_overlap(block.branches, "removed")))
    text = F.array_join(F.transform(kept, lambda block: block.text), "\n")
    return (parsed.join(sized_broadcast(removed, n_removed), "host", "left").select("page_id", "url", text.alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_main_text(read(spark, folder, "pages"))
