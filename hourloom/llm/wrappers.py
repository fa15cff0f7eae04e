"""Main text of web pages by wrapper induction.

Pages of one host come from one template. A few pages of each host are parsed
and their element trees aligned by simple tree matching: elements whose text
is the same on all of them belong to the template, elements whose text varies
are slots. The part of the page that holds the varying text outside menus,
headers, footers and the like is the host's content part. Every page of the
host is then read by this wrapper.

The sample of a host has a fixed size and only decides where text is looked
for. An ``article`` or ``main`` element there is kept but for known kinds of
boilerplate. Of a content part without one, the blocks are dropped that nearly
all different pages of the host have at the same place, unless they make up most
of a page: then the pages are versions of one article. What holds a page's
article or most of its text is never boilerplate.

Defined results: NULL html gives an empty text; a NULL or broken URL is a host
of its own; a host with one page, or a page without its host's content part,
is read by its ``article`` or ``main`` element, else its body; repeated rows
each give a row; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.common import written
from hourloom.session import configure
from hourloom.sources.tables import read_table

#: Pages of a host that are aligned: the first and the last by so many hashes.
SAMPLE_HASHES = 3
#: A block is constant if this share of a host's different pages has it, and
#: the least number of such pages for telling.
CONSTANT_SHARE = 0.8
LEAST_FOR_CONSTANT = 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article's text, and those that aren't
#: unless they hold the article.
UNREAD = frozenset("head script style noscript template button select textarea input iframe svg canvas object dialog menu".split())
ASIDE = frozenset("nav footer aside".split())
SKIPPED = ASIDE | {"form"}
CONTAINERS = frozenset("html body div section article main td table tbody tr center".split())
#: Elements inside a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in class, id or role that mark boilerplate.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup "
    "modal overlay newsletter subscribe subscription signup login search menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "sidebar complementary contentinfo footer comment comments disqus replies respond related recommended share sharing social toolbar widget alert".split()
)
#: Marks of readers' comments, which can be longer than the article.
DISCUSSION = frozenset("comment comments disqus replies respond".split())
#: Words that say nothing of what an element holds. Inside an article, a name
#: marks boilerplate only if its other words are of these.
PLAIN_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container content feed form group header icons inner item items label left "
    "links list module outer panel posts right row section slot stories text thread title top unit wrap wrapper".split()
)
NOT_THE_ARTICLE = frozenset({"comment", "comments", "ad", "related"})
#: A start tag that ends open elements of the same kind.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)


NAME_WORD = re.compile(r"[a-z]+")
LOWER_TO_UPPER = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Element:
    """An element with its children: elements and strings."""

    __slots__ = ("tag", "marks", "is_marked", "name", "children", "hidden", "wraps")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.children, self.wraps = tag, [], False
        named = " ".join(attrs.get(k) or "" for k in ("class", "id", "role"))
        names = [set(NAME_WORD.findall(n)) for n in LOWER_TO_UPPER.sub("-", named).lower().split()]
        self.marks = set().union(*names)
        self.is_marked = any(n & MARKS and n <= MARKS | PLAIN_NAMES for n in names)
        self.name = ".".join([tag, *sorted((attrs.get("class") or "").split())])
        self.hidden = "hidden" in attrs or (attrs.get("aria-hidden") or "").lower() == "true"

    def elements(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]


class TreeBuilder(HTMLParser):
    """Builds an element tree from real-world HTML, closing what is left open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#page", {})
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._end_within("p", CONTAINERS)
        for kind in ENDS.get(tag, ()):
            self._end_within(kind, {"ul", "ol", "dl", "table", "select"})
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        # the end of an inline element doesn't end the blocks around it
        self._end_within(tag, CONTAINERS | {"nav", "footer", "aside", "header"} if tag in INLINE or tag == "p" else ())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)

    def _end_within(self, tag: str, limits) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in limits:
                return


def parse(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    mark_wrapping(builder.root)
    return builder.root


def mark_wrapping(root: Element) -> None:
    """Mark the elements that hold the page's main element, its longest article
    or most of its text, links not counted."""
    order: list[tuple[Element, int]] = []
    sizes: list[int] = []
    held, articles = [], []
    stack = [(root, -1, False)]
    while stack:
        e, parent, aside = stack.pop()
        if e.hidden or e.tag in UNREAD or e.tag == "a":
            continue
        at, aside = len(order), aside or e.tag in ASIDE
        order.append((e, parent))
        sizes.append(0 if aside else sum(len(c.strip()) for c in e.children if isinstance(c, str)))
        if e.tag == "main":
            held.append(at)
        elif e.tag == "article" and not aside and not e.marks & NOT_THE_ARTICLE:
            articles.append(at)
        stack.extend((c, at, aside) for c in e.elements())
    for at in range(len(order) - 1, 0, -1):
        sizes[order[at][1]] += sizes[at]
    for (e, _), size in zip(order, sizes, strict=True):
        e.wraps = size > (0.9 if e.marks & DISCUSSION else 0.5) * sizes[0]
    for at in [*held, *([max(articles, key=sizes.__getitem__)] if articles else [])]:
        while (at := order[at][1]) >= 0:
            order[at][0].wraps = True


def is_boilerplate(e: Element, in_article: bool) -> bool:
    if e.tag in UNREAD or e.hidden:
        return True
    if e.wraps:
        return False
    if e.tag in SKIPPED:
        return True
    if e.tag in ("html", "body", "article", "main") and not e.marks & NOT_THE_ARTICLE:
        return False
    if in_article:
        return e.is_marked
    return bool(e.marks & MARKS) or e.tag == "header" or "header" in e.marks


def blocks(e: Element, in_article: bool = False) -> list[tuple[str, str]]:
    """Place and text of an element's blocks in page order, boilerplate left out."""
    out: list[tuple[str, str]] = []
    line: list[str] = []

    def end_line(path: str) -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            out.append((path, text))

    # an explicit stack, as broken pages nest without limit
    stack: list[tuple[object, str, bool]] = [(e, "", in_article)]
    while stack:
        node, path, inside = stack.pop()
        if isinstance(node, str):
            line.append(node)
        elif node is None:
            end_line(path)
        elif node is e or not is_boilerplate(node, inside):
            inside = inside or node.tag in ("article", "main")
            is_inline = node.tag in INLINE
            own = path if is_inline else f"{path}/{node.name}" if node is not e else ""
            if not is_inline:
                end_line(path)
                stack.append((None, own, inside))
            stack.extend((c, own, inside) for c in reversed(node.children))
    end_line("")
    return out


def match_children(a: list[Element], b: list[Element]) -> list[tuple[Element, Element]]:
    """Pairs of children, in order, with equal names: as many as there can be."""
    start = 0
    while start < min(len(a), len(b)) and a[start].name == b[start].name:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end].name == b[-1 - end].name:
        end += 1
    pairs = [*zip(a[:start], b[:start], strict=True), *zip(a[len(a) - end :], b[len(b) - end :], strict=True)]
    x, y = a[start : len(a) - end], b[start : len(b) - end]
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x) - 1, -1, -1):
        for j in range(len(y) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + 1 if x[i].name == y[j].name else 0)
    i = j = 0
    while i < len(x) and j < len(y):
        if x[i].name == y[j].name and best[i][j] == best[i + 1][j + 1] + 1:
            pairs.append((x[i], y[j]))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return pairs


def varying(a: Element, b: Element) -> set[int]:
    """Ids of the elements of ``a`` that, aligned with ``b``, differ in text or
    have no counterpart."""
    out: set[int] = set()
    stack = [(a, b)]
    while stack:
        x, y = stack.pop()
        if [c for c in x.children if isinstance(c, str)] != [c for c in y.children if isinstance(c, str)]:
            out.add(id(x))
        pairs = match_children(x.elements(), y.elements())
        matched = {id(p) for p, _ in pairs}
        alone = [c for c in x.elements() if id(c) not in matched]
        while alone:
            c = alone.pop()
            out.add(id(c))
            alone.extend(c.elements())
        stack.extend(pairs)
    return out


def content_path(pages: list[str]) -> list[str]:
    """Where the pages of a host have their content: names from the root down."""
    trees = [parse(p) for p in dict.fromkeys(pages)]
    if len(trees) < 2:
        return []
    first = trees[0]
    slots = set().union(*(varying(first, other) for other in trees[1:]))

    def slot_text(e: Element) -> int:
        """Characters in slots below an element, boilerplate left out."""
        total, stack = 0, [e]
        while stack:
            x = stack.pop()
            if id(x) in slots:
                total += sum(len(c.strip()) for c in x.children if isinstance(c, str))
            stack.extend(c for c in x.elements() if not is_boilerplate(c, False))
        return total

    path, part = [], first
    while part.tag not in ("article", "main"):
        inner = [c for c in part.elements() if not is_boilerplate(c, False)]
        sizes = [slot_text(c) for c in inner]
        if not inner or max(sizes) < 0.9 * sum(sizes):
            break
        largest = inner[sizes.index(max(sizes))]
        heading = any(s and c is not largest and c.tag in ("h1", "h2", "header") for c, s in zip(inner, sizes, strict=True))
        if largest.tag not in CONTAINERS or heading or sum(c.name == largest.name for c in inner) > 1:
            break
        path.append(largest.name)
        part = largest
    return path


def follow(tree: Element, path: list[str]) -> list[Element]:
    """The elements at a path from the root; none for an empty path."""
    found = [tree] if path else []
    for name in path:
        found = [c for e in found for c in e.elements() if c.name == name]
    return found


def main_elements(tree: Element) -> list[Element]:
    """The articles in a part of a page, else its main element, else itself."""
    found: dict[str, list[Element]] = {"article": [], "main": []}
    stack = [tree]
    while stack:
        e = stack.pop()
        kind = "main" if "main" in e.marks and e.tag in CONTAINERS and e.tag != "body" else e.tag
        if kind in found:
            found[kind].append(e)
        if kind != "article":
            stack.extend(c for c in reversed(e.elements()) if not is_boilerplate(c, False))
    return found["article"] or found["main"][:1] or [tree]


def content_blocks(html: str, path: list[str]) -> list[tuple[int, str]]:
    """The blocks of a page's main text, each with a key of its place and text;
    0 for those of an article, which are never the template's."""
    tree = parse(html)
    found = []
    for part in [m for p in follow(tree, path) or [tree] for m in main_elements(p)]:
        is_article = part.tag in ("article", "main")
        for place, text in blocks(part, is_article):
            digest = b"" if is_article else hashlib.blake2b(f"{place} {text}".encode(errors="replace"), digest_size=8).digest()
            found.append((int.from_bytes(digest, "big", signed=True), text))
    return found


def _find_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"path_host": pdf["host"], "path": [json.dumps(content_path([p for p in x if p])) for x in pdf["sample"]]})


def _read(html: pd.Series, path: pd.Series) -> pd.DataFrame:
    known = {p: json.loads(p) for p in path.unique()}
    found = [content_blocks(h, known[p]) for h, p in zip(html, path, strict=True)]
    return pd.DataFrame({"keys": [[k for k, _ in f] for f in found], "texts": [[t for _, t in f] for f in found]})


def constant_blocks(read: DataFrame) -> DataFrame:
    """Keys of the blocks that nearly all different pages of a host have:
    constant_host, constants. ``read`` has host and keys."""
    parts = read.select("host", "keys").distinct()
    sizes = parts.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    seen = parts.select("host", F.explode(F.array_distinct("keys")).alias("key")).filter("key != 0").groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"))
    common = seen.filter(F.col("n") >= LEAST_FOR_CONSTANT * CONSTANT_SHARE).join(sizes, "host")
    constant = common.filter(F.col("n") >= F.greatest("pages", F.lit(LEAST_FOR_CONSTANT)) * CONSTANT_SHARE)
    return constant.groupBy(F.col("host").alias("constant_host")).agg(F.collect_set("key").alias("constants"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The main text of each page as ``text``, beside ``page``: a struct of the
    input's columns other than the html."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    others = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html])
    hosted = pages.select(others.alias("page"), host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    # the first and last by one hash differ wherever a host has two pages
    drawn = [pick("html", F.xxhash64("html", F.lit(i))) for i in range(SAMPLE_HASHES) for pick in (F.min_by, F.max_by)]
    sample = hosted.groupBy("host").agg(F.array(*drawn).alias("sample"))
    paths = written(sample.mapInPandas(_find_paths, "path_host string, path string"), "content_paths")
    found = F.pandas_udf(_read, "keys array<long>, texts array<string>")("html", "path")
    read = hosted.join(paths, F.col("host") == F.col("path_host")).select("page", "host", found.alias("found"))
    read = written(read.select("page", "host", "found.keys", "found.texts"), "page_blocks")
    constants = F.coalesce("constants", F.array().cast("array<long>"))
    every = F.array_join("texts", " ")
    own = F.array_join(F.filter("texts", lambda _, i: ~F.array_contains(constants, F.get("keys", i))), " ")
    text = F.when(2 * F.length(own) >= F.length(every), own).otherwise(every)
    # written, so that Spark knows their size and moves no texts where they are few
    known = written(constant_blocks(read), "constant_blocks")
    return read.join(known, F.col("host") == F.col("constant_host"), "left").select("page", text.alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    configure(spark)
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return main_text(pages).select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
