"""The main text of web pages, from their markup and their hosts.

A page's markup is read into blocks of text.  Marks settle most of them:
menus, headers, footers, sidebars, adverts, notices, forms and comments go,
and what an article element holds stays, also when other pages repeat it.

Text under no such mark is settled by the host.  The doubtful blocks of a
host's pages are joined into one stream of words and its suffixes sorted.
Neighbours in that order that share their first ``RUN_WORDS`` words, or a
whole shorter block, on distinct pages are boilerplate: their words go and
unique runs stay.  A
page that would lose all its text is a copy of another page and stays
whole.  A large host is dealt into parts of at most about ``HOST_PAGES``
pages; runs that pages of different parts share are found before, by
counting the hashes of all runs of the host.
"""

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.batches import table, text_chunks, utf8
from salesloom.llm.files import new_folder

RUN_WORDS = 8
HOST_PAGES = 4096

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
                    re.DOTALL)
ARTICLE = re.compile(r"<(?:article|main)[\s/>]", re.IGNORECASE)
HINTS = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""\s(?:hidden|aria-hidden\s*=\s*["']?true)(?=[\s=/>]|["']|\Z)|display\s*:\s*none""", re.IGNORECASE)

# Elements whose content is no text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "math", "object", "canvas",
          "audio", "video", "select", "button"}
# Elements whose text is never the page's own.
FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that leave the block they stand in as it is.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr", "ruby", "rt", "rp", "br"}
# Per element whose end tag may be left out, the starting elements that end
# it, and the elements beyond which they do not reach.
BLOCKS = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main",
          "menu", "nav", "ol", "p", "pre", "search", "section", "table", "ul", "li", "dt", "dd"}
CELLS, ROWS, GROUPS = {"td", "th"}, {"tr"}, {"tbody", "thead", "tfoot"}
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": CELLS | ROWS | GROUPS,
            "th": CELLS | ROWS | GROUPS, "tr": ROWS | GROUPS, "tbody": GROUPS, "thead": GROUPS, "tfoot": GROUPS,
            "caption": ROWS | GROUPS | {"colgroup"}, "colgroup": ROWS | GROUPS, "option": {"option", "optgroup"},
            "optgroup": {"optgroup"}, "rt": {"rt", "rp"}, "rp": {"rt", "rp"}}
ENDING = set().union(*ENDED_BY.values())
LIMITS = {"p": {"td", "th", "caption", "table", "button", "object"}, "li": {"ul", "ol", "menu", "dir", "table"},
          "dt": {"dl", "table"}, "dd": {"dl", "table"}, "rt": {"ruby"}, "rp": {"ruby"}}
# Words in class names, ids and roles that mark text beside the article.
BESIDE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
          "comments", "cookie", "cookies", "consent", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation",
          "newsletter", "notice", "notices", "popup", "promo", "promotion", "related", "replies", "respond", "share",
          "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "complementary",
          "contentinfo", "search", "alert", "gdpr", "modal", "discussion"}
# Of these, the words for what readers wrote.
READERS = {"comment", "comments", "disqus", "replies", "respond", "discussion"}
# First or last words of names that only say what a page has, such as
# has-sidebar and comments-open.
STATES = {"has", "no", "with", "without", "open", "closed", "enabled", "disabled"}


def _beside(attributes: str, marks: set[str] = BESIDE) -> bool:
    if HIDDEN.search(attributes):
        return True
    for name in " ".join(value.strip("\"'") for value in HINTS.findall(attributes)).split():
        words = re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
        if marks.intersection(words) and not STATES.intersection((words[0], words[-1])):
            return True
    return False


def _ended_at(open_elements: list[tuple[str, bool, bool]], name: str) -> int:
    """The place of the outermost open element that the start of element
    ``name`` ends, or the number of open elements."""
    found, beyond = len(open_elements), set()
    for depth in range(len(open_elements) - 1, -1, -1):
        holder = open_elements[depth][0]
        if name in ENDED_BY.get(holder, ()) and not beyond & LIMITS.get(holder, {"table", "select"}):
            found = depth
        beyond.add(holder)
        if holder in ("table", "article", "main", "body"):
            break
    return found


def blocks_of(html: str) -> tuple[list[str], list[str]]:
    """The blocks of a page's article, and those that no mark settles.  A
    page with an article has no doubtful blocks: the rest is beside it.

    A name can mislead, as on a frame around the whole page that is called
    after its sidebar.  So without an article, one that only names hide
    counts if it is longer than all other text."""
    article, doubtful = _marked_blocks(html, BESIDE)
    if not article and ARTICLE.search(html):
        hidden, _ = _marked_blocks(html, READERS)
        if sum(map(len, hidden)) > sum(map(len, doubtful)):
            return hidden, []
    return article, [] if article else doubtful


def _marked_blocks(html: str, around: set[str]) -> tuple[list[str], list[str]]:
    """The blocks inside and outside articles, where outside them only names
    with the words ``around`` hide an element."""
    article: list[str] = []
    doubtful: list[str] = []
    parts: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = []  # name, beside the article, in an article
    beside = inside = False
    at, size = 0, len(html)

    def end_block():
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            (article if inside else doubtful).append(text)

    while at < size:
        tag = MARKUP.search(html, at)
        if not beside:
            parts.append(html[at:tag.start() if tag else size])
        if not tag:
            break
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in SILENT:
            if not closing and not tag[0].endswith("/>"):
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>]|\Z)[^>]*+(?:>|\Z)", re.IGNORECASE).search(html, at)
                at = end.end() if end else size
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_block()
        if not closing and name in ENDING and (depth := _ended_at(open_elements, name)) < len(open_elements):
            _, beside, inside = open_elements[depth]
            del open_elements[depth:]
        if name in VOID:
            continue
        if not closing:
            if tag[0].endswith("/>") and name not in INLINE:
                continue
            open_elements.append((name, beside, inside))
            top_header = name == "header" and not inside
            if not beside and (name in FURNITURE or top_header or name not in ("html", "body") and tag[3] and _beside(tag[3], BESIDE if inside else around)):
                if name in INLINE:
                    parts.append(" ")
                beside = True
            inside = inside or name in ("article", "main") and not beside
        else:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == name:
                    _, beside, inside = open_elements[depth]
                    del open_elements[depth:]
                    break
    end_block()
    return article, doubtful


def repeated_words(words: np.ndarray, blocks: np.ndarray, pages: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """Which words of a stream lie in a run of ``run`` words, or in a whole
    shorter block, that another page has too.

    ``words`` are numbers from 0; ``blocks`` and ``pages`` say where each
    stands, in ascending order.  Suffixes end with their block.  They are
    ranked by their first 1, 2, 4, ... words, each ranking by pairs of the
    one before, up to ``run`` words."""
    place = np.arange(len(words))
    end = np.searchsorted(blocks, blocks, side="right")
    rank, length = words.astype(np.int64), 1
    while length < run:
        step = min(length, run - length)
        following = np.where(place + step < end, rank[np.minimum(place + step, len(rank) - 1)], -1)
        _, rank = np.unique((rank + 1) * (rank.max(initial=0) + 2) + following + 1, return_inverse=True)
        length += step
    first = np.searchsorted(blocks, blocks) == place
    starts = np.flatnonzero((place + run <= end) | first)
    order = starts[np.lexsort((pages[starts], rank[starts]))]
    group = np.flatnonzero(np.diff(rank[order], prepend=-1))
    sizes = np.diff(group, append=len(order))
    several = pages[order[group]] != pages[order[group + sizes - 1]]
    shared = order[np.repeat(several, sizes)]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, shared, 1)
    np.add.at(cover, np.minimum(shared + run, end[shared]), -1)
    return np.cumsum(cover)[:-1] > 0


def run_hashes(block: str, run: int = RUN_WORDS) -> list[int]:
    """A signed hash of each run of ``run`` words, or of a whole shorter
    block."""
    words = block.split(" ")
    return [xxhash.xxh64_intdigest(" ".join(words[i:i + run]).encode("utf-8", "replace")) - (1 << 63)
            for i in range(max(1, len(words) - run + 1))]


def unique_text(pages: list[list[str]], run: int = RUN_WORDS, known: list[list[int] | None] | None = None) -> list[str]:
    """The text of each page of a host, given as blocks, without words in
    runs that its other pages repeat.  ``known`` has, per page, hashes of
    runs that pages not given here repeat."""
    codes: dict[str, int] = {}
    words = [[b.split(" ") for b in blocks] for blocks in pages]
    flat = [w for blocks in words for b in blocks for w in b]
    page = np.repeat(np.arange(len(pages)), [sum(map(len, blocks)) for blocks in words])
    sizes = [len(b) for blocks in words for b in blocks]
    repeated = repeated_words(np.array([codes.setdefault(w, len(codes)) for w in flat], np.int64),
                              np.repeat(np.arange(len(sizes)), sizes), page, run)
    at = 0
    for blocks, elsewhere in zip(pages, known or []):
        hashes = set(elsewhere or [])
        for block in blocks:
            size = block.count(" ") + 1
            for i, code in enumerate(run_hashes(block, run) if hashes else []):
                if code in hashes:
                    repeated[at + i:at + min(i + run, size)] = True
            at += size
    found, at = [], 0
    for blocks, whole in zip(words, pages):
        kept = []
        for block in blocks:
            text = " ".join(w for w, gone in zip(block, repeated[at:at + len(block)]) if not gone)
            at += len(block)
            if text:
                kept.append(text)
        found.append("\n".join(kept or whole))
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with their main text, blocks joined by
    line breaks: page_id, url, text.  NULL and empty pages, and pages
    without text, have empty text."""
    @F.arrow_udf("struct<text: string, doubtful: array<string>>")
    def parsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            article, doubtful = zip(*(blocks_of(t.decode("utf-8", "replace")) for t in texts))
            yield pa.StructArray.from_arrays([pa.array(["\n".join(b) for b in article], pa.string()),
                                              pa.array(doubtful, pa.list_(pa.string()))], names=["text", "doubtful"])

    spark, folder = pages.sparkSession, new_folder(pages.sparkSession, "page-blocks")
    pages.select("page_id", "url", parsed(utf8("html")).alias("p")).select(
        "page_id", "url", "p.*", F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    settled = blocks.where(F.size("doubtful") == 0).select("page_id", "url", "text")

    open_pages = blocks.where(F.size("doubtful") > 0).withColumn(
        "host", F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit("")))
    parts = open_pages.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / HOST_PAGES).alias("parts"))

    @F.arrow_udf("array<long>")
    def hashes(doubtful: pa.Array) -> pa.Array:
        return pa.array([list({h for b in blocks.as_py() for h in run_hashes(b)}) for blocks in doubtful], pa.list_(pa.int64()))

    # A page has each of its hashes once, so their count is one of pages.
    runs = (open_pages.join(parts.where("parts > 1"), "host").select("host", "row", hashes("doubtful").alias("runs"))
            .select("host", "row", F.explode("runs").alias("run")))
    shared = runs.groupBy("host", "run").count().where("count > 1").select("host", "run")
    known = runs.join(shared, ["host", "run"]).groupBy("row").agg(F.collect_list("run").alias("known"))

    def of_host(group: pa.Table) -> pa.Table:
        text = unique_text(group["doubtful"].to_pylist(), known=group["known"].to_pylist())
        return pa.table({"page_id": group["page_id"], "url": group["url"], "text": pa.array(text, pa.string())})

    by_host = (open_pages.join(parts, "host").join(known, "row", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), "parts"))
               .groupBy("host", "part").applyInArrow(of_host, "page_id long, url string, text string"))
    return settled.unionByName(by_host)


def page_texts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    return extract_text(table(spark, landing_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
