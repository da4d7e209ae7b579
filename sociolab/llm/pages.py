"""Main text of web pages, without what a site repeats from page to page.

A page becomes a tree of elements, without those that are never article text, such as
menus, forms and scripts.  Each subtree gets a hash of its tags and text; Spark counts
the hashes per host, and subtrees that recur on many pages of their host are deleted.
What the page marks as its article is then taken if it holds most of the text left.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.texts import map_texts, read_table
from sociolab.session import ensure_checkpoint_dir

# A subtree is part of the template if at least so many pages of the host, and this share of them, have it.
MIN_PAGES = 5
MIN_PERCENT = 10
# On so many pages a long text is no chance, whatever the share: it may belong to one section of a large host.
MANY_PAGES = 1000
# Shorter texts recur by chance, such as a heading; they need the share, and within an article they always stay.
LONG_CHARS = 25
# Templates are sent to every task up to this many subtrees; beyond it the pages are joined by host.
BROADCAST_SUBTREES = 50_000

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr img input script style template noscript".split())
DROPPED = frozenset("head title script style noscript template nav footer aside button select textarea iframe object svg canvas "
                    "menu dialog audio video".split())
# Names in an element's class, id or role that mark it as no part of the article; they count only as whole names.
# Reader comments: "comment", "comments" and longer names that start so, but for those that tell whether comments are allowed.
COMMENT = re.compile(r"comments?(?!-(?:open|closed|enabled|disabled|allowed|on|off)$)(?:-.*)?|disqus(?:-.*)?|respond")
# Never the article, even where nothing else is on the page.
NEVER = frozenset("ad ads advert advertisement adverts breadcrumb breadcrumbs consent cookie cookies cookie-banner cookie-consent cookie-notice "
                  "footer site-footer menu main-menu nav-menu nav main-nav site-nav navbar navigation newsletter newsletter-signup notice popup "
                  "related related-posts share share-buttons sharing social social-share sponsored subscribe".split())
# Sites also use these around the article.
MAYBE = frozenset("banner promo sidebar widget".split())
# These hold the article, whatever their names say about the rest of the page.
HOLDERS = frozenset("html body main article".split())
# If less than this share of the text is outside elements that may be the article, they are the page's content and stay.
MIN_REST_PERCENT = 5
# Beside an article or main element, a marked one counts as the article only above this length and ten times the other's.
ADVERT_CHARS = 200
WORD = re.compile(r"\w")
# A new block element ends an open paragraph; these end an open element of the same kind.
SIBLINGS = frozenset("li dt dd tr td th option p".split())


class Element:
    __slots__ = ("tag", "comment", "never", "maybe", "children", "inside", "size")

    def __init__(self, tag: str, names: Iterable[str] = (), inside: bool = False):
        self.tag, self.children = tag, []
        # an article or main element holds an article, but each reader comment may be an article element too
        single = [n for n in names if tag not in HOLDERS or (tag == "article" and not n.startswith("comments"))]
        self.comment = any(COMMENT.fullmatch(n) for n in single)
        self.never = tag not in HOLDERS and not NEVER.isdisjoint(single)
        self.maybe = tag not in HOLDERS and (tag == "form" or (tag == "header" and not inside) or not MAYBE.isdisjoint(single))
        self.inside = inside  # within an article or main element
        self.size = 0


class PageParser(HTMLParser):
    """Builds the element tree without dropped elements; unclosed elements end with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE and tag != "br":
            ends = tag if tag in SIBLINGS else "p"
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == ends or self.open[i].tag == "p":
                    del self.open[i:]
                    break
                if self.open[i].tag not in INLINE:
                    break
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().replace("_", "-")
        parent = self.open[-1]
        element = Element(tag, names.split(), parent.inside or parent.tag in ("article", "main"))
        if tag in DROPPED:
            parent.children.append("" if tag in ("script", "style", "template") else " ")
        else:
            parent.children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in VOID or tag in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def elements(root: Element) -> list[Element]:
    """Every element before its children, however deep."""
    found = [root]
    for element in found:
        found.extend(c for c in element.children if isinstance(c, Element))
    return found


def measure(root: Element) -> None:
    """Set each element's ``size``, the characters of its text."""
    for element in reversed(elements(root)):
        element.size = sum(len(c.strip()) if isinstance(c, str) else c.size for c in element.children)


def wrappers(root: Element) -> set[int]:
    """Elements that hold most of a measured page and have no real article beside them, by identity."""
    found, beside, outer, parent = set(), 0, 0, root
    while parent:
        if not outer and parent.tag in ("article", "main"):
            outer = parent.size
        heavy = None
        for c in parent.children:
            if isinstance(c, str):
                continue
            if 2 * c.size > root.size:
                heavy = c
            else:
                beside = max([beside, *(e.size for e in elements(c) if e.tag in ("article", "main"))])
        if heavy:
            other = max(beside, outer - heavy.size)
            if other <= 0 or heavy.size > max(10 * other, ADVERT_CHARS):
                found.add(id(heavy))
        parent = heavy
    return found


def remove_marked(root: Element) -> None:
    """Delete comments, adverts, notices, forms, page headers and other elements marked as no part of the article.

    Comments always go, however long they are.  What else is never the article goes too,
    unless it wraps an article element that holds most of the page's text.  A form or
    another element that may be the article goes unless it holds most of the text and no
    article is beside it.
    """
    measure(root)
    stack = [root]
    while stack:
        parent = stack.pop()
        for i, c in enumerate(parent.children):
            if isinstance(c, str):
                continue
            if c.comment or (c.never and not any(2 * e.size > root.size for tag in ("article", "main") for e in outermost(c, tag) if not e.comment)):
                parent.children[i] = " "
            else:
                stack.append(c)
    measure(root)
    found, lost, stack, wraps = [], 0, [root], None
    while stack:
        parent = stack.pop()
        for i, c in enumerate(parent.children):
            if isinstance(c, str):
                continue
            marked = c.maybe
            if marked and 2 * c.size > root.size:
                wraps = wrappers(root) if wraps is None else wraps
                marked = id(c) not in wraps
            if marked:
                found.append((parent, i))
                lost += c.size
            else:
                stack.append(c)
    rest = root.size - lost
    if 100 * rest >= MIN_REST_PERCENT * root.size or (rest and lost < ADVERT_CHARS):
        for parent, i in found:
            parent.children[i] = " "


def parse_page(html: str) -> Element:
    """The element tree without what is never article text."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    remove_marked(parser.root)
    return parser.root


def outermost(root: Element, tag: str) -> list[Element]:
    """The elements of a kind that are in no other of it, in their order."""
    found, stack = [], [root]
    while stack:
        element = stack.pop()
        if element.tag == tag:
            found.append(element)
        else:
            stack.extend(c for c in reversed(element.children) if isinstance(c, Element))
    return found


def articles(root: Element) -> list[Element]:
    """The article elements if one of them holds at least half of the measured page, or else the main ones, or else the page."""
    for tag in ("article", "main"):
        found = outermost(root, tag)
        if found and 2 * max(e.size for e in found) >= root.size:
            return found
    return [root]


def subtree_hashes(root: Element) -> dict[int, int]:
    """Hash of tags and text of each element of a measured page, by its identity; negative for short texts."""
    hashes: dict[int, int] = {}
    for element in reversed(elements(root)):
        parts = [" ".join(c.split()) if isinstance(c, str) else f"<{hashes[id(c)]}>" for c in element.children]
        value = xxhash.xxh3_64_intdigest("\0".join([element.tag, *filter(None, parts)]).encode("utf-8", "replace")) >> 1
        hashes[id(element)] = value if element.size >= LONG_CHARS else ~value
    return hashes


def template_parts(root: Element) -> dict[int, int]:
    """Hashes of the subtrees a site template may consist of, by the element's identity.

    None holds most of the page's text, is a word or link within running text, or is a
    short text within an article.
    """
    measure(root)
    hashes, running, found = subtree_hashes(root), set(), {}
    for parent in elements(root):
        text = id(parent) in running or any(isinstance(c, str) and WORD.search(c) for c in parent.children)
        for c in parent.children:
            if isinstance(c, str):
                continue
            if text and c.tag in INLINE:
                running.add(id(c))
            elif 0 < 2 * c.size < root.size and (hashes[id(c)] >= 0 or not c.inside):
                found[id(c)] = hashes[id(c)]
    return found


def remove_template(root: Element, template: frozenset[int]) -> None:
    """Delete the subtrees of the site's template.

    An article that would lose most of its text is itself published on many pages, and stays whole.
    """
    recurring = {i for i, value in template_parts(root).items() if value in template}
    if not recurring:
        return
    for article in articles(root):
        if article is root:
            continue
        lost, inner, stack = 0, set(), [article]
        while stack:
            element = stack.pop()
            if id(element) in recurring:
                lost += element.size
                inner.update(id(e) for e in elements(element))
            else:
                stack.extend(c for c in element.children if isinstance(c, Element))
        if 2 * lost > article.size and id(article) not in recurring:
            recurring -= inner
    for parent in elements(root):
        parent.children = [" " if id(c) in recurring else c for c in parent.children]


def main_text(root: Element, template: frozenset[int] = frozenset()) -> str:
    """Text of the article, or of the page without one, less the site's template; white space as one space."""
    if template:
        remove_template(root, template)
    measure(root)
    parts: list[str] = []
    stack: list = articles(root)[::-1]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        else:
            gap = [] if item.tag in INLINE else [" "]
            stack.extend([*gap, *reversed(item.children), *gap])
    return " ".join("".join(parts).split())


def site_templates(pages: DataFrame, html: str = "html") -> DataFrame:
    """``host`` and ``subtrees``: hashes that recur on many different pages of the host."""
    listed = map_texts(pages.select("host", html), lambda: lambda values: [[list(set(template_parts(parse_page(v or "")).values())) for v in values]],
                       [("_subtrees", "array<long>", pa.list_(pa.int64()))], html)
    # stored, as both counts below read it and parsing is most of the work
    rows = listed.select("host", F.xxhash64(html).alias("_page"), "_subtrees").where(F.size("_subtrees") > 0).distinct().checkpoint()
    total = rows.groupBy("host").agg(F.count("*").alias("_pages"))
    counts = rows.select("host", F.explode("_subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("_n"))
    enough = (100 * F.col("_n") >= MIN_PERCENT * F.col("_pages")) | ((F.col("_n") >= MANY_PAGES) & (F.col("subtree") >= 0))
    frequent = counts.where(F.col("_n") >= MIN_PAGES).join(total, "host").where(enough)
    return frequent.groupBy("host").agg(F.collect_list("subtree").alias("subtrees"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` to each row and drop the markup.

    Null, empty and article-less pages without other text give an empty text.  Pages
    without a URL count as one host.  Repeated rows are extracted each but count once
    as pages of their site; existing columns named like a new one are replaced.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))
    pages = pages.drop("host", "text", "n_chars", "subtrees").withColumn("host", host)
    templates = site_templates(pages, html).checkpoint()
    small = (templates.agg(F.sum(F.size("subtrees"))).first()[0] or 0) <= BROADCAST_SUBTREES
    joined = pages.join(F.broadcast(templates) if small else templates, "host", "left").drop("host")
    # the page and its template travel in one column pair; the tree is built again rather than stored
    schema = joined.drop(html, "subtrees").schema.add("text", "string").add("n_chars", "long")

    def extract(batches):
        for batch in batches:
            names = batch.schema.names
            texts = [main_text(parse_page(h.as_py() or ""), frozenset(t.as_py() or ())) for h, t in
                     zip(batch.column(names.index(html)), batch.column(names.index("subtrees")), strict=True)]
            kept = [n for n in names if n not in (html, "subtrees")]
            yield pa.RecordBatch.from_arrays([*(batch.column(names.index(n)) for n in kept), pa.array(texts, type=pa.string()),
                                              pa.array([len(t) for t in texts], type=pa.int64())], names=[*kept, "text", "n_chars"])

    return joined.mapInArrow(extract, schema)


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
