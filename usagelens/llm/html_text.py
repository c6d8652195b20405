"""The main text of web pages, with a site style tree for each host.

Pages of one host share templates. Their element trees are merged: a node of the merged tree is a
path of tags and classes, and each page contributes the lines that it has there. A node whose
lines are much the same on all pages has a low entropy, hence a low importance, and the lines that
repeat there are removed, unless a page marks them as part of its article. Elements that are never text (menus, scripts ...) go without such
evidence, and so do parts whose names hint at adverts, comments and the like, but not an article
inside them. Where a page marks its main part, text beside it stays only if the tree finds it
important.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shipping import importable
from .staging import staged
from .text import by_bytes, mix, utf8, words

#: A node counts as boilerplate below this importance, once so many different pages have it. Of its
#: contents, those below the second importance go.
IMPORTANCE, PAGES, REPEATED = 0.2, 10, 0.5
#: Pages are near copies from this share of common words on. It is measured on so many minima, and
#: so many keys of four minima find the pages to compare.
ALIKE, MINIMA, KEYS = 0.8, 64, 8
_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)

#: Elements whose content is never part of the main text.
NOISE_TAGS = frozenset((
    "aside", "button", "dialog", "footer", "head", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea"))
#: The same for ARIA roles.
NOISE_ROLES = frozenset((
    "alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu",
    "menubar", "navigation", "search", "toolbar"))
#: Words in class names and ids that hint at noise; the second list holds beginnings of words.
NOISE_WORDS = frozenset((
    "ad", "ads", "adv", "banner", "footer", "login", "menu", "modal", "nav", "navbar", "navigation",
    "notice", "overlay", "pagination", "popup", "related", "replies", "respond", "search", "share",
    "sharing", "signup", "social", "toolbar"))
NOISE_STARTS = ("advert", "breadcrumb", "comment", "consent", "cookie", "disqus", "newsletter",
                "promo", "recommend", "sidebar", "sponsor", "subscri")
#: Words with such a beginning that name real text: an author's comments, a report's last section.
TEXT_STARTS = ("commentar", "commentat", "recommendation")
#: A name with one of these before such a word tells of a layout, as in ``has-sidebar``.
LAYOUT_WORDS = frozenset(("has", "hide", "no", "with", "without"))
#: Beginnings of names of parts that follow an article and may hold articles of their own.
FOLLOWING = ("comment", "disqus", "recommend", "related", "replies", "respond")
#: Page headers are noise, but an article's own header holds its title.
HEADERS = frozenset(("header", "masthead"))
BLOCKS = frozenset((
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hgroup", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul")) | NOISE_TAGS
VOID = frozenset((
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
    "track", "wbr"))
#: Elements that end an open one of the same kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",),
            "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Node(NamedTuple):
    tag: str
    path: int  # a hash of the tags and classes down to the node
    noise: int  # 2 for good, 1 up to an article or main part inside
    main: int  # 2 inside an article, 1 inside the main part


def _starts(word: str, beginnings: tuple[str, ...]) -> bool:
    return word.startswith(beginnings) and not word.startswith(TEXT_STARTS)


def _hints_at_noise(names: list[str]) -> bool:
    for name in names:
        before = ""
        for word in map(str.lower, _WORDS.findall(name)):
            if (word in NOISE_WORDS or _starts(word, NOISE_STARTS)) and before not in LAYOUT_WORDS:
                return True
            before = word
    return False


class _Reader(HTMLParser):
    """Collects the text blocks of a page: path, how central the part is, and text.

    Without ``hints``, only parts that are noise for good are left out.
    """

    def __init__(self, hints: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.hints, self.articles = hints, False
        self.stack = [_Node("", 0, 0, 0)]
        self.open = Counter()  # elements on the stack by tag, so that most searches end at once
        self.blocks: list[tuple[int, int, str]] = []
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((self.stack[-1].path, self.stack[-1].main, text))

    def close(self) -> None:
        super().close()
        self.flush()

    def drop(self, first: int) -> None:
        """Close the elements from position ``first`` of the stack on."""
        self.open.subtract(node.tag for node in self.stack[first:])
        del self.stack[first:]

    def close_upto(self, tags: tuple[str, ...], fence: frozenset[str]) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                self.flush()
                self.drop(i)
                return
            if self.stack[i].tag in fence:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self.close_upto(("p",), _P_FENCE)
        if tag in SIBLINGS:
            self.close_upto(SIBLINGS[tag], _LIST_FENCE)
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        above, named = self.stack[-1], dict(attrs)
        kind = named.get("class") or ""
        role = (named.get("role") or "").lower()
        central = tag in ("article", "main") or role == "main"
        main = 2 if tag == "article" else max(above.main, int(central))
        noise = 0 if central and above.noise == 1 else above.noise
        if tag in NOISE_TAGS or role in NOISE_ROLES or "hidden" in named \
                or named.get("aria-hidden") == "true" \
                or "display:none" in (named.get("style") or "").replace(" ", "").lower():
            noise = 2
        elif self.hints and noise < 2 and tag not in ("html", "body"):
            names = f"{kind} {named.get('id') or ''}".split()
            if self.articles and any(_starts(x.lower(), FOLLOWING) for x in names):
                noise = 2
            elif not central and (tag == "form" or _hints_at_noise(names) or not above.main and (
                    tag == "header" or any(x.lower() in HEADERS for n in names
                                           for x in _WORDS.findall(n)))):
                # Articles inside a part of an article are comments or teasers.
                noise = 2 if above.main == 2 else 1
        self.articles |= tag == "article" and not noise
        path = above.path if tag not in BLOCKS else xxhash.xxh3_64_intdigest(
            f"{above.path}/{tag}.{kind}") - 2**63
        self.stack.append(_Node(tag, path, noise, main))
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if self.open[tag]:
            self.drop(next(i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].tag == tag))

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].noise:
            self.text.append(data)


_P_FENCE = frozenset(("td", "th", "table", "button", "object", "caption", "template"))
_LIST_FENCE = frozenset(("ul", "ol", "dl", "table", "select"))


class _Block(NamedTuple):
    node: int  # its place in the tree, odd for those beside main parts
    beside: bool  # outside the part that the page marks as its main one
    article: bool
    text: str


def _blocks(html: str) -> list[_Block]:
    """The text blocks of a page.

    Articles and main parts with less text than the rest of the page are teasers, and nothing is
    beside them. Where hints leave no text at all, they are wrong.
    """
    for hints in (True, False):
        reader = _Reader(hints)
        reader.feed(html)
        reader.close()
        if reader.blocks:
            break
    inside = sum(len(text) for _, main, text in reader.blocks if main)
    marked = 2 * inside >= sum(len(text) for _, _, text in reader.blocks)
    return [_Block(path & ~1 | (marked and not main), marked and not main, marked and main == 2, text)
            for path, main, text in reader.blocks]


def page_blocks(html: str) -> list[str]:
    """The text of the blocks in a page's main part, as far as the page alone tells."""
    return [block.text for block in _blocks(html) if not block.beside]


def _content(node: int, text: str) -> int:
    return xxhash.xxh3_64_intdigest(text, node & 2**64 - 1) - 2**63


def _sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, keys that near copies are likely to share, and bits that tell how alike.

    Both come from minima of the hashes of its words: two texts agree on as many minima as the
    share of words that they have in common.
    """
    found = words(*utf8(pa.array(texts, pa.string())))
    least = np.stack([np.minimum.reduceat(found.hashes * factor, found.first[:-1])
                      for factor in _FACTORS], 1)
    least = mix(least)
    keys = mix(least[:, :4 * KEYS].reshape(-1, KEYS, 4) * _FACTORS[:4]).sum(2, dtype=np.uint64)
    # Four bits of each minimum.
    bits = np.ascontiguousarray(least.astype(np.uint8) & 15)
    packed = np.ascontiguousarray(bits[:, ::2] << 4 | bits[:, 1::2])
    return keys.view(np.int64), packed.view(np.int64)


def _lists(rows: list[list[int]] | np.ndarray) -> pa.Array:
    return pa.array(list(rows), pa.list_(pa.int64()))


def _contents(pages: DataFrame) -> DataFrame:
    """Each page with text: its hash, its sketch, and the nodes and contents that it has."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "html"):
            rows, texts, nodes, contents = [], [], [], []
            for i, html in enumerate(batch.column("html").to_pylist()):
                if not (blocks := _blocks(html or "")):
                    continue
                own = {}
                for node, _, _, text in blocks:
                    own[node] = own[_content(node, text)] = node
                rows.append(i)
                texts.append("\n".join(block.text for block in blocks))
                nodes.append(list(own.values()))
                contents.append(list(own))
            if rows:
                keys, bits = _sketches(texts)
                page = [xxhash.xxh3_64_intdigest(text) - 2**63 for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("host").take(pa.array(rows, pa.int64())),
                     pa.array(page, pa.int64()), _lists(keys), _lists(bits), _lists(nodes),
                     _lists(contents)], ["host", "page", "keys", "bits", "node", "content"])

    return importable(pages).mapInArrow(
        read, "host long, page long, keys array<long>, bits array<long>, node array<long>, "
              "content array<long>")


def _near_copies(pages: DataFrame) -> DataFrame:
    """``(host, page, first)`` for pages that are much like the page ``first`` of their host."""
    keyed = pages.select("host", "page", "bits", F.posexplode("keys").alias("k", "key")).select(
        "host", "page", "bits", F.xxhash64("host", "k", "key").alias("key"))
    firsts = keyed.groupBy("key").agg(F.min(F.struct("page", "bits")).alias("first"),
                                      F.count("*").alias("n")).where("n > 1").drop("n")
    differing = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("first.bits")[i]))
                     for i in range(MINIMA // 16)), F.lit(0))
    # Half of the bits of differing minima agree by chance.
    return keyed.join(firsts, "key").where(F.col("first.page") < F.col("page")) \
        .where(differing <= 2 * MINIMA * (1 - ALIKE)) \
        .groupBy("host", "page").agg(F.min("first.page").alias("first"))


def site_marks(pages: DataFrame) -> DataFrame:
    """What the merged tree of each ``host`` tells about its pages, as numbers ``mark``.

    On m different pages with a node, a content that n of them have there has the importance
    1 - log n / log m: 1 if only one has it, 0 if all do. A node's importance is the mean over
    its contents on all pages, an entropy. Near copies of a page count once. Marked are repeated
    contents of nodes of low importance, and nodes beside main parts that are important.
    """
    one = staged(_contents(pages), "page-contents")
    counted = one.select("host", "page", "node", "content").join(
        _near_copies(one), ["host", "page"], "left").select(
        "host", F.coalesce("first", "page").alias("page"),
        F.explode(F.arrays_zip("node", "content")).alias("x")).select("host", "page", "x.*")
    alike = staged(counted.distinct().groupBy("host", "node", "content").agg(
        F.count("*").alias("n")), "node-contents")
    is_node = F.col("content") == F.col("node")
    nodes = alike.groupBy("host", "node").agg(
        F.max(F.when(is_node, F.col("n"))).alias("m"),
        F.sum(F.when(~is_node, F.col("n") * F.log("n"))).alias("nlogn"),
        F.sum(F.when(~is_node, F.col("n"))).alias("all")).where(F.col("m") >= PAGES).withColumn(
        "importance", 1 - F.col("nlogn") / (F.col("all") * F.log("m")))
    low = nodes.where(F.col("importance") < IMPORTANCE).select("host", "node", "m")
    repeated = alike.where(~is_node & (F.col("n") > 1)).join(low, ["host", "node"]).where(
        1 - F.log("n") / F.log("m") < REPEATED).select("host", F.col("content").alias("mark"))
    beside = nodes.where((F.col("importance") >= IMPORTANCE) & (F.col("node") % 2 != 0))
    return repeated.unionByName(beside.select("host", F.col("node").alias("mark")))


def _main_text(html: str, marks: set[int]) -> str:
    return "\n".join(
        block.text for block in _blocks(html) if (not block.beside or block.node in marks)
        and (block.article or _content(block.node, block.text) not in marks))


def main_texts(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Replace the html of each page by its main ``text`` and ``n_chars``, its code points.

    Blocks follow in page order, one per line, with white space inside them reduced to single
    spaces. A null or textless page gives an empty text. A page without a readable host shares
    a tree with others of that kind. The other columns stay, but for any with the new names.
    """
    names = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    name = F.coalesce(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit(""))
    hosted = pages.select(F.struct(*names).alias("row"), F.col(html_col).alias("html"),
                          F.xxhash64(name).alias("host"))
    marks = staged(site_marks(hosted.select("host", "html")), "site-marks") \
        .groupBy("host").agg(F.collect_list("mark").alias("marks"))
    joined = hosted.join(marks, "host", "left").select("row", "html", "marks")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "html"):
            texts = [_main_text(html or "", set(marks or ())) for html, marks in zip(
                batch.column("html").to_pylist(), batch.column("marks").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())],
                                             ["row", "text"])

    row = joined.schema["row"].dataType.simpleString()
    return importable(joined).mapInArrow(read, f"row {row}, text string").select(
        "row.*", "text", F.char_length("text").cast("long").alias("n_chars"))
