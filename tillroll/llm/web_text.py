"""Main text of web pages by consensus of each host's pages.

1. Every page scores its containers and votes for the deepest one that holds most of
   its running text, widened to the article around it. Containers are named by a generalised path: the tags from the
   top with their classes, digits left out.
2. The votes are summed per host in Spark; the path with most votes wins.
3. Every page is read again, and its text is taken from the winning path. A page
   without that path uses its own vote.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import new_run_path

#: Share of a page's running text that a container must hold to be its main part.
MAIN_SHARE = 0.8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that a page's text ends in; containers are all other blocks.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead tfoot caption blockquote pre figcaption ul ol dl table".split())
_NOT_TEXT = frozenset("aside button dialog footer form menu nav option select title".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Whole names in class, id or role of parts by others than the page's author.
_FOREIGN = frozenset(
    "ad ads advert adverts advertisement ad-banner comment comments comment-list comments-area comments-section consent cookie cookies cookie-banner"
    " cookie-consent cookie-notice disqus disqus-thread sponsor sponsored".split()
)
#: Whole names of other parts that are not the article, unless they turn out to hold it.
_NOT_ARTICLE = frozenset(
    "banner breadcrumb breadcrumbs footer site-footer menu main-menu nav navbar navigation nav-menu site-nav newsletter newsletter-signup notice popup promo"
    " promotion related related-articles related-posts search search-form share share-buttons sharing sidebar social social-links social-share subscribe"
    " toolbar widget".split()
)


def _attribute(pattern: re.Pattern, attributes: str) -> str:
    return " ".join(x for found in pattern.findall(attributes) for x in found if x)


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with the generalised path of its element,
    without those in menus, footers, forms, adverts, comments and the like.

    A form, or a part that only its name marks, stays if it holds `main`, the page's only
    articles or most of its text. Adverts and comments stay only if they hold `main`.
    References are decoded, and white space becomes one space. Unclosed elements end with
    their parent, an open paragraph at the next block.
    """
    stack: list[tuple[str, str, frozenset[int]]] = [("", "", frozenset())]
    blocks: list[tuple[str, str, frozenset[int]]] = []
    # Parts that may be hidden, by number: whether they are by others, and which hold main or articles.
    foreign: list[bool] = []
    never, with_main, with_article, open_article = set(), set(), set(), False
    held: list[str] = []
    at, page = 0, page or ""

    def flush() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text and never.isdisjoint(stack[-1][2]):
                blocks.append((stack[-1][1], text, stack[-1][2]))
            held.clear()

    for token in _TOKEN.finditer(page):
        held.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            held.append(" ")
        if tag not in _BLOCKS or tag in ("html", "body"):
            continue
        flush()
        if token[2]:
            if any(tag == x[0] for x in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in _VOID:
            continue
        while stack[-1][0] == "p" or stack[-1][0] in _HEADINGS or stack[-1][0] == tag in ("li", "dt", "dd", "option", "tr", "td", "th"):
            stack.pop()
        _, path, hidden = stack[-1]
        if tag == "main":
            with_main |= hidden
        elif tag == "article":
            with_article |= hidden
            open_article = open_article or not hidden
        words = set(_attribute(_NAMES, token[4]).lower().replace("_", "-").split()) if "=" in token[4] else set()
        names = set() if tag in _HEADINGS else words
        by_tag = tag in _NOT_TEXT and tag != "form" or tag == "header" and not re.search(r"/(?:article|main)\b", path)
        if by_tag or tag == "form" or not _FOREIGN.isdisjoint(names) or not _NOT_ARTICLE.isdisjoint(names):
            if by_tag:
                never.add(len(foreign))
            hidden = hidden | {len(foreign)}
            foreign.append(not _FOREIGN.isdisjoint(names))
        classes = "".join(f".{x}" for x in sorted(set(re.sub(r"\d+", "", _attribute(_CLASS, token[4])).split()))) if words else ""
        stack.append((tag, f"{path}/{tag}{classes}", hidden))
    held.append(page[at:])
    flush()
    size = [0] * len(foreign)
    total = 0
    for _, text, parts in blocks:
        if not any(foreign[i] for i in parts):
            total += len(text)
            for i in parts:
                size[i] += len(text)
    shown = {i for i, other in enumerate(foreign) if i in with_main or not other and (2 * size[i] > total or i in with_article and not open_article)}
    return [(path, text) for path, text, parts in blocks if parts <= shown]


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def _container(path: str) -> str:
    """The path of the container that a text block stands in."""
    parts = path.split("/")
    while len(parts) > 1 and parts[-1].split(".")[0] in _TEXT_BLOCKS:
        parts.pop()
    return "/".join(parts)


def _widened(path: str, blocks: list[tuple[str, str]]) -> str:
    """The article or main around a container. Without one, the highest container around it
    whose further text stands directly in it, as a heading and a lead do."""
    parts = path.split("/")
    tags = [part.split(".")[0] for part in parts]
    for tag in ("article", "main"):
        if tag in tags:
            return "/".join(parts[: len(tags) - tags[::-1].index(tag)])
    widest = path
    while path:
        parent = path.rpartition("/")[0]
        further = [at for at, _ in blocks if _within(at, parent) and not _within(at, path)]
        if any(_container(at) != parent for at in further):
            break
        # Text at the top of a page is often a link or a note; with a heading it is the article's.
        if further and (parent or any(at.rpartition("/")[2].split(".")[0] in _HEADINGS for at in further)):
            widest = parent
        path = parent
    return widest


def main_container(blocks: list[tuple[str, str]]) -> str | None:
    """The deepest container that holds MAIN_SHARE of the text, widened to the whole
    article; null without text."""
    if not blocks:
        return None
    held: dict[str, int] = defaultdict(int)
    for path, text in blocks:
        parts = _container(path).split("/")
        for n in range(1, len(parts) + 1):
            held["/".join(parts[:n])] += len(text)
    enough = MAIN_SHARE * held[""]
    deepest = max((path for path, n in held.items() if n >= enough), key=lambda path: (path.count("/"), held[path], path))
    return _widened(deepest, blocks)


def host_of(url: Column) -> Column:
    """The lower-case host of an address, without user and port; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """host and path: the container that most of the host's pages vote for, ties by path."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [main_container(page_blocks(page.as_py())) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.string())], ["host", "path"])

    votes = pages.select(host_of(F.col("url")).alias("host"), F.col("html").cast("string").alias("html")).mapInArrow(vote, "host string, path string")
    counted = votes.where("path is not null").groupBy("host", "path").count()
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), "path"))
    return counted.withColumn("place", first).where("place = 1").select("host", "path")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page: its main text, blocks joined by an
    empty line. Null or textless pages have an empty text. Pages whose url is null or has
    no host vote together; repeated rows each get their row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, path in zip(batch.column("html"), batch.column("path").to_pylist()):
                blocks = page_blocks(page.as_py())
                inside = [text for at, text in blocks if path is not None and _within(at, path)]
                if not inside:
                    own = main_container(blocks)
                    inside = [text for at, text in blocks if _within(at, own)]
                texts.append("\n\n".join(inside))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    # Read back as a table, the paths have a known size: if they are few, Spark sends them to
    # the pages and need not shuffle the pages by host.
    folder = new_run_path(pages.sparkSession, "host_paths")
    host_paths(pages).write.parquet(folder)
    known = rows.withColumn("host", host_of(F.col("url"))).join(pages.sparkSession.read.parquet(folder), "host", "left")
    return known.select("page_id", "url", "html", "path").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
