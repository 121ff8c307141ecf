"""Main text of web pages by a style tree per site.

Pages of one host share templates.  Their element trees are merged: a node of the
site's tree is an element path with its classes, and holds how often each
presentation (the tags it contains) and each content occurred there.  A node has
little importance when both hardly vary from page to page, measured by entropy;
such branches are menus, notices and other template parts, and are removed from
every page.  Branches that name their role, such as ``nav`` or ``class="ad"``,
go too, and an ``article`` or ``main`` element that holds much of the text limits
it to its content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wakeline.llm.corpus import read_corpus
from wakeline.session import new_work_dir

# A node is judged from this many pages of a host on.
LEAST_PAGES = 4
# Nodes below this importance are removed; content counts for this part of the importance, presentation for the rest.
LEAST_IMPORTANCE, CONTENT_PART = 0.3, 0.9

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
_NOISE_TAGS = frozenset("head title script style noscript template nav footer aside form button select textarea iframe svg canvas dialog menu object".split())
_NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
_NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "cookie cookies consent gdpr notice notices alert popup modal newsletter subscribe subscription signup login share sharing social related "
    "footer header masthead search widget copyright toolbar pagination pager comment comments commentlist disqus replies reply".split())
# Words that leave a name such as "site-footer" or "ad-box" what it is; any other word, as in "with-sidebar", makes it a layout.
_PLAIN_NAMES = frozenset("area bar block bottom box container global inner item left list main outer page primary right secondary section site slot top unit wrap wrapper".split())
_COMMENTS = frozenset("comment comments commentlist disqus replies reply".split())
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_CUT_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")


def _number(text: str) -> int:
    return xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


class _Element:
    """An open element: its node in the site's tree, why it is noise if it is, and the container that its text counts for.

    ``pieces`` has its text, with a number for each block in it, so that a node's
    content costs the same at any depth.  Inline elements add to the block around them.
    """
    __slots__ = ("tag", "node", "noise", "kind", "tags", "pieces", "content")

    def __init__(self, tag: str, node: int, noise: str, kind: str, pieces: list[str]):
        self.tag, self.node, self.noise, self.kind, self.pieces = tag, node, noise, kind, pieces
        self.tags: list[str] = []
        self.content = False


class PageReader(HTMLParser):
    """Reads one page; leaves its text in ``parts`` by kind of container and its template nodes in ``nodes``.

    ``low`` has the nodes to leave out.  ``trusted`` says which of "form" and "name"
    (classes and ids) make a branch noise.
    """

    def __init__(self, low: frozenset[int] = frozenset(), trusted: tuple[str, ...] = ("form", "name")):
        super().__init__(convert_charrefs=True)
        self.low, self.trusted = low, trusted
        self.open = [_Element("", 0, "", "body", [])]
        self.counts: Counter[str] = Counter()
        # "named" has the text that only a name or a form made noise.
        self.parts: dict[str, list[str]] = {"article": [], "main": [], "body": [], "named": []}
        self.nodes: dict[int, tuple[int, int]] = {}

    def read(self, html: str) -> PageReader:
        html = _CUT_TAG.sub("", html)
        comment = html.rfind("<!--")
        if comment >= 0 and html.find("-->", comment) < 0:
            # A comment that never ends hides the rest, unless it only stands in a script.
            before = html[:comment].lower()
            if before.rfind("<script") <= before.rfind("</script"):
                html = html[:comment]
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._close()
        return self

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections such as ``<![if IE]>`` end at the next ``>``, whatever they hold."""
        return self.rawdata.find(">", i) + 1 or -1

    def _noise(self, tag: str, attrs: dict[str, str | None], node: int) -> str:
        above = self.open[-1]
        named = reader = False
        if "name" in self.trusted and tag not in ("html", "body"):
            for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
                words = {word.lower() for word in _NAME_PART.findall(name)}
                reader |= bool(words & _COMMENTS)
                named |= bool(words & _NOISE_NAMES) and words <= _NOISE_NAMES | _PLAIN_NAMES
        if tag in ("article", "main") and not reader and above.noise != "comments":
            # A name around the article does not make it noise.
            return "" if above.noise in ("", "form", "name") else above.noise
        if above.noise and (above.noise not in ("form", "name") or not reader):
            return above.noise
        if reader:
            return "comments"
        if tag == "form":
            return "form" if "form" in self.trusted else "name" if named else ""
        if tag in _NOISE_TAGS or (tag == "header" and above.kind == "body"):
            return "tag"
        if (attrs.get("role") or "").lower() in _NOISE_ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (
                attrs.get("style") or "").replace(" ", "").lower():
            return "role"
        return "name" if named else "low" if node in self.low else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._text(" ")
            closes = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "br": ()}.get(tag, ("p",))
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in closes:
                    while len(self.open) > k:
                        self._close()
                    break
                if self.open[k].tag not in _INLINE and self.open[k].tag != "p":
                    break
        self.open[-1].tags.append(tag)
        if tag in _VOID:
            return
        given = dict(attrs)
        above = self.open[-1]
        inline = tag in _INLINE
        node = above.node if inline else _number(f"{above.node}/{tag}.{given.get('class') or ''}#{given.get('id') or ''}")
        kind = "article" if "article" in (tag, above.kind) else "main" if "main" in (tag, above.kind) else "body"
        self.open.append(_Element(tag, node, self._noise(tag, given, node), kind, above.pieces if inline else []))
        self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.open[-1].tag in ("svg", "path", "use"):
            self._close()

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._text(" ")
        for k in range(len(self.open) - 1, 0, -1) if self.counts[tag] else ():
            if self.open[k].tag == tag:
                while len(self.open) > k:
                    self._close()
                break
            if self.open[k].tag in ("article", "main", "body") and tag in _INLINE | {"p"}:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in ("script", "style"):
            self._text(data)

    def _text(self, data: str) -> None:
        element = self.open[-1]
        element.pieces.append(data)
        if not element.noise:
            self.parts[element.kind].append(data)
        elif element.noise in ("form", "name"):
            self.parts["named"].append(data)

    def _close(self) -> None:
        element = self.open.pop()
        self.counts[element.tag] -= 1
        above = self.open[-1]
        above.content |= element.content or element.tag in ("article", "main", "body")
        if element.tag in _INLINE:
            return
        content = _number(" ".join("".join(element.pieces).split()))
        above.pieces.append(f" {content} ")
        if not element.content and above.kind == "body" and element.tag not in ("html", "head", "body", "article", "main", "script", "style"):
            style, text = self.nodes.get(element.node, (0, 0))
            self.nodes[element.node] = _number(f"{style}|{' '.join(element.tags)}"), _number(f"{text}|{content}")

    def text(self) -> str:
        """The text of the articles, of the main element or of the rest of the body.

        Articles count double and the rest of the main element half more, so that a
        short teaser does not hide a story that stands beside it.
        """
        texts = {kind: " ".join("".join(parts).split()) for kind, parts in self.parts.items()}
        weights = {"article": 2, "main": 1.5, "body": 1}
        return texts[max(weights, key=lambda kind: weights[kind] * len(texts[kind]))]

    def named(self) -> int:
        """Length of the text that only names and forms made noise."""
        return len("".join(self.parts["named"]))


def text_of(html: str, low: frozenset[int] = frozenset()) -> str:
    """The main text of a page.

    A form or a name that hides most of a page without an article belongs to the
    layout around its text: then forms, and if need be names too, are not trusted.
    """
    for trusted in (("form", "name"), ("name",), ()):
        reader = PageReader(low, trusted).read(html)
        text = reader.text()
        if reader.named() <= 2 * len(text) or reader.parts["article"] or reader.parts["main"]:
            break
    return text


def _nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Page, host, node, presentation and content of every template node of the pages."""
    for batch in batches:
        rows = [(page, host, node, style, text) for page, host, html in zip(batch.page, batch.host, batch.html)
                for node, (style, text) in PageReader().read(html).nodes.items()]
        yield pd.DataFrame(rows, columns=["page", "host", "node", "style", "content"])


def host_of(url: str) -> Column:
    """The host of a URL in lower case, without user and port; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def unimportant_nodes(nodes: DataFrame) -> DataFrame:
    """The (host, node) of low importance among ``nodes``, one row per page and node.

    The entropy of a presentation or content that ``n`` of ``m`` pages share is
    ``log(m) - sum(n * log(n)) / m``.  Divided by ``log(m)`` it is 0 if all pages
    agree and 1 if all differ.
    """
    def entropy(column: str) -> DataFrame:
        return (
            nodes.groupBy("host", "node", column).agg(F.count("*").alias("n"))
            .groupBy("host", "node").agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("shared")).where(F.col("m") >= LEAST_PAGES)
            .select("host", "node", (1 - F.col("shared") / (F.col("m") * F.log("m"))).alias(f"{column}_entropy"))
        )

    importance = (1 - CONTENT_PART) * F.col("style_entropy") + CONTENT_PART * F.col("content_entropy")
    return entropy("style").join(entropy("content"), ["host", "node"]).where(importance < LEAST_IMPORTANCE).select("host", "node")


def _texts(html: pd.Series, low: pd.Series) -> pd.Series:
    return pd.Series([text_of(page or "", frozenset() if nodes is None else frozenset(nodes)) for page, nodes in zip(html, low)], dtype="object")


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and more) with ``text``, the main text of each page.

    White space is one space, character references are decoded, and nothing of
    the main text is left out.  Null and empty pages have the empty text.  Pages
    without a host are read without a style tree.  A column ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c.lower() != "text"]
    page = F.xxhash64(host_of("url"), "html")
    path = new_work_dir(pages.sparkSession, "page-nodes")
    (pages.where(F.col("html").isNotNull() & host_of("url").isNotNull()).select(page.alias("page"), host_of("url").alias("host"), "html")
     .mapInPandas(_nodes, "page long, host string, node long, style long, content long").write.mode("overwrite").parquet(path))
    nodes = pages.sparkSession.read.parquet(path)
    # A page has few nodes, so the list of those to leave out is short however many its host has.
    low = nodes.join(unimportant_nodes(nodes), ["host", "node"]).groupBy(F.col("page").alias("__page")).agg(F.collect_set("node").alias("__low"))
    return (
        pages.select(*kept).join(low, page == F.col("__page"), "left")
        .withColumn("text", F.pandas_udf(_texts, "string")("html", "__low")).select(*kept, "text")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page with its length."""
    return main_text(read_corpus(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
