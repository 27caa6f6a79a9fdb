"""The main text of web pages, by a style tree of each site.

Pages of one host share a template.  Their element trees are merged into a style tree: a
node stands for all elements with the same path of tags and classes.  A node whose text is
much the same on every page has low entropy and so low importance, whatever its tag; it is
removed from each page of the host.  Pages with the same text count once, so a page with
many copies is not taken for a template.

Markup says more than entropy where it speaks plainly.  Menus, footers, adverts, comments
and the like are removed by tag, role or class even where their text differs from page to
page, and what lies inside an article is kept even where pages repeat it.  Entropy decides
about the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ensure_checkpoint_dir
from rivulet.sources.tables import table_path

#: Elements that hold no text of the article.
NOISE_TAGS = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "header", "aside",
              "form", "button", "select", "textarea", "iframe", "svg", "canvas", "object", "dialog", "menu"}
#: Whole names in class and id, and roles, that mark such elements.  Names that articles use
#: as well, such as "header", "related" or "search", are not here.
NOISE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "sponsored", "nav", "navbar", "navigation",
               "breadcrumb", "breadcrumbs", "footer", "masthead", "sidebar", "notice", "notices", "cookie-banner",
               "cookie-bar", "cookie-consent", "cookie-notice", "newsletter", "comment", "comments", "comment-list",
               "commentlist", "comment-section", "comments-area", "comments-section", "disqus_thread"}
NOISE_ROLES = {"banner", "complementary", "contentinfo", "menu", "navigation", "search"}
#: Inside an article an id names the subject of a section, except for these.
NOISE_IDS = {"comments", "comment-list", "comment-section", "comments-area", "disqus_thread"}
ARTICLE_TAGS = {"article", "main"}
#: Elements that hold the page or belong to the article, whatever they are called.
KEPT_TAGS = ARTICLE_TAGS | {"html", "body", "h1", "h2", "h3", "h4", "h5", "h6"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
               "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strong", "sub", "sup", "time",
               "tt", "u", "var", "wbr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ITEM_TAGS = {"li", "dt", "dd", "tr", "td", "th", "option"}
#: A node is noise when its text has less than this share of the largest possible entropy
#: and it is on at least half of a site's different pages, and on more than one.
IMPORTANCE = 0.3
#: The part of a task's pages that one host may fill, and how many pages it may have there in any case.
SHARE, FEW = 0.5, 100


class Blocks(HTMLParser):
    """Collects a page's blocks of text: (path of the block, in an article or not, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, str]] = []
        #: Open elements: tag, and whether it is noise or an article's.
        self.open: list[tuple[str, str, bool, bool]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            path = "/".join(step for _, step, _, _ in self.open if step)
            self.blocks.append((path, any(article for *_, article in self.open), text))

    def _marked_as_noise(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in KEPT_TAGS:
            return False
        ids = NOISE_IDS if any(article for *_, article in self.open) else NOISE_NAMES
        known = {"class": NOISE_NAMES, "id": ids, "role": NOISE_ROLES}
        return any(name in known and not known[name].isdisjoint((value or "").lower().split())
                   for name, value in attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in INLINE_TAGS
        if not inline:
            self._flush()
        if tag in VOID_TAGS:
            return
        if not inline:  # a block ends an open paragraph, and an item the item before it
            for ended in ("p", tag if tag in ITEM_TAGS else "p"):
                if next((own for own, *_ in reversed(self.open) if own not in INLINE_TAGS), None) == ended:
                    self.handle_endtag(ended)
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        # The header of an article holds its title.
        own_header = tag == "header" and any(own == "article" for own, *_ in self.open)
        noise = tag in NOISE_TAGS and not own_header or bool(marks) and self._marked_as_noise(tag, attrs)
        noise = noise or any(name == "hidden" for name, _ in attrs)
        self.open.append((tag, "" if inline else f"{tag}.{marks}" if marks else tag, noise, tag in ARTICLE_TAGS))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._flush()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                # The end of an inline element leaves the blocks inside it open.
                del self.open[k:k + 1 if tag in INLINE_TAGS else None]
                break

    def handle_data(self, data: str) -> None:
        if not any(noise for _, _, noise, _ in self.open):
            self.text.append(data)


def node_key(path: str) -> int:
    return int.from_bytes(hashlib.blake2b(path.encode(), digest_size=8).digest(), "little", signed=True)


def style_nodes(pages: DataFrame) -> DataFrame:
    """host, page, node and content (hashes) of each block that markup leaves undecided.

    Pages with the same text are the same page.  Each also has a row without node.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(*(column.to_pylist() for column in batch.columns)):
                blocks = Blocks(html).blocks
                page = node_key("\n".join(text for *_, text in blocks))
                rows.append((host, page, None, None))
                rows += [(host, page, node_key(path), node_key(text))
                         for path, text in {(path, text) for path, article, text in blocks if not article}]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(
                (pa.string(), pa.int64(), pa.int64(), pa.int64()))], ["host", "page", "node", "content"])
    return pages.select("host", "html").mapInArrow(collect, "host string, page long, node long, content long")


def low_importance(pages: DataFrame) -> DataFrame:
    """For each host, the style tree's nodes that are noise.

    Each is on half of the host's pages, so a host has at most twice as many as a page.
    """
    counts = style_nodes(pages).distinct().groupBy("host", "node", "content").agg(F.count(F.lit(1)).alias("n"))
    nodes = counts.groupBy("host", "node").agg(
        F.sum("n").alias("uses"), F.sum(F.col("n") * F.log("n")).alias("logs")).checkpoint()
    # Entropy of the contents, as a share of what all-different contents would have.
    entropy = (F.log("uses") - F.col("logs") / F.col("uses")) / F.log("uses")
    sites = nodes.where(F.col("node").isNull()).select("host", F.col("uses").alias("pages"))
    noise = nodes.where(F.col("node").isNotNull()).join(sites, "host").where(
        (F.col("uses") * 2 >= F.col("pages")) & (F.col("uses") > 1))
    return noise.where(entropy < IMPORTANCE).groupBy("host").agg(F.collect_set("node").alias("noise"))


def with_noise(pages: DataFrame, noise: DataFrame) -> DataFrame:
    """Adds the ``noise`` nodes of its host to each page.

    Pages of a host that would fill much of a task are dealt to all tasks; there are fewer
    than 1 / SHARE such hosts for each task, so their nodes are broadcast.
    """
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = pages.groupBy("host").count().checkpoint()
    most = max(FEW, SHARE * (sizes.agg(F.sum("count")).first()[0] or 0) / tasks)
    large = sizes.where(F.col("count") > most).join(noise, "host", "left").select(
        F.col("host").alias("large"), F.col("noise").alias("large_noise"))
    dealt = F.concat(F.lit("\n"), F.xxhash64("page_id", "url").cast("string"))  # no host's name
    placed = pages.join(F.broadcast(large), F.col("host") == F.col("large"), "left").withColumn(
        "site", F.when(F.col("large").isNotNull(), dealt).otherwise(F.col("host")))
    return placed.join(noise.withColumnRenamed("host", "site"), "site", "left").select(
        *pages.columns, F.coalesce("large_noise", "noise").alias("noise"))


def host_of(url: Column) -> Column:
    """The host in lower case; empty where the url has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of each page (``page_id``, ``url``, ``html``).

    Blocks are joined in page order by a space.  A null or empty page has an empty text.
    Pages without a url share one style tree.  Rows with repeated ids are read one by one;
    other columns are not read; an empty table gives no rows.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, noise in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                noise = set(noise or ())
                texts.append(" ".join(text for path, article, text in Blocks(html).blocks
                                      if article or not noise or node_key(path) not in noise))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    ensure_checkpoint_dir(pages.sparkSession)
    known = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"),
                         host_of(F.col("url")).alias("host"))
    noise = low_importance(known).checkpoint()
    return with_noise(known, noise).select("page_id", "url", "html", "noise").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(spark.read.parquet(table_path(base_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
