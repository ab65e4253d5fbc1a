"""Extract the main text of web pages by scoring the tree of their elements.

Every paragraph gives points for its length and its commas to the element around it, and half as many
to the next one out.  Points are discounted by the share of text inside links.
The best element is the article, or the <article> or <main> around it.  On pages without these, all that
stands beside it or beside the elements around it is kept too, but for blocks that are mostly links.  Menus,
headers, footers, asides, notices, adverts, comments, forms, scripts and styles never count.

White space inside a block becomes one space, blocks are joined by an empty
line, and character references are decoded.  A NULL or blank page gives an
empty text, as does one that holds only markup.  Broken and cut-off markup is
read as far as it goes.  Repeated rows give equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import text_or_empty
from ledgerloom.plans.common import read_table

SKIPPED = {"script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select", "textarea",
           "iframe", "svg", "canvas", "object", "head", "title", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: What an opening tag ends, if it is open in the same container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"article", "blockquote", "body", "div", "dl", "html", "main", "ol", "section", "table", "td", "th", "ul"}
_FURNITURE = (r"(?:ads?|advert\w*|banners?|breadcrumbs?|comments?|cookies?|consent|disqus|footer|login|menus?|nav|navbar|navigation|"
              r"newsletter|notice|popup|promos?|promoted|related|respond|share|sharing|sidebar|social|sponsors?|sponsored|"
              r"subscribe|toolbar|complementary|contentinfo|search)")
_LAYOUT = (r"(?:site|page|main|top|bottom|left|right|upper|lower|primary|secondary|mobile|desktop|sticky|inline|box|block|bar|"
           r"area|users?|readers?|article|entry|thread|google|gdpr|content|this|lists?|items?|section|container|wrap|wrapper|inner|outer|panel|pane|widget|module|unit|slot|buttons?|links?|"
           r"icons?|form|modal|dialog|overlay|signup|posts?|articles|stories|[0-9]+(?:x[0-9]+)?)")
#: A class, id or role that as a whole names a part around the article; "related-posts" does, "related-work" doesn't.
ASIDE = re.compile(rf"(?:^|\s)(?:{_LAYOUT}[_-]+)*+{_FURNITURE}(?:[_-]+(?:{_FURNITURE}|{_LAYOUT}))*+(?:$|\s)", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose content is not markup; none of them is article text.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<]*\Z")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s"'>]*))?""")
_SPACE = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "parent", "left_out", "children", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, left_out: bool = False):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.children: list[Element | str] = []
        self.score, self.chars, self.linked = 0.0, 0, 0


class Tree:
    """The elements and texts of a page, without the parts that are never article text.

    A part that is left out is still opened and closed like any other, so that it ends where its element does.
    """

    def __init__(self, html: str) -> None:
        self.root = self.at = Element("html", None)
        done = 0
        while found := _MARKUP.search(html, done):
            self.handle_data(html[done:found.start()])
            done = found.end()
            closing, tag, attributes = found.groups()
            if not tag:
                continue  # a comment or declaration
            tag = tag.lower()
            if closing:
                self.handle_endtag(tag)
            elif tag in RAW:
                end = re.compile(f"</{tag}[^>]*(?:>|$)", re.I).search(html, done)
                done = end.end() if end else len(html)
            else:
                self.handle_starttag(tag, attributes)
        self.handle_data(_CUT_TAG.sub("", html[done:]))

    def handle_starttag(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._close({"p"} | ENDS.get(tag, set()))
        if tag in VOID:
            self.handle_data(" ")
            return
        known = {k.lower(): v for k, v in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
        # Headings and inline elements are often named after what they say, for links to them.
        named = ("class", "id", "role") if tag in BLOCKS - HEADINGS else ("class", "role")
        marks = " ".join(known.get(k, "") for k in named)
        left_out = (self.at.left_out or tag in SKIPPED or "hidden" in known
                    or tag not in ("html", "body", "article", "main") and bool(ASIDE.search(marks))
                    or tag == "header" and not self._inside("article"))
        child = Element(tag, self.at, left_out)
        if not left_out:
            self.at.children.append(child)
        self.at = child

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if data and not self.at.left_out:
            self.at.children.append(unescape(data) if "&" in data else data)

    def _inside(self, tag: str) -> bool:
        node: Element | None = self.at
        while node and node.tag != tag:
            node = node.parent
        return node is not None

    def _close(self, tags: set[str]) -> None:
        """End the innermost open element of ``tags`` up to the next container."""
        node, found = self.at, None
        while node.parent and node.tag not in CONTAINERS - tags:
            if node.tag in tags:
                found = node
            node = node.parent
        if found:
            self.at = found.parent


def _blocks(element: Element) -> list[str]:
    """The texts of an element's blocks in page order, white space reduced."""
    blocks: list[str] = []
    inline: list[str] = []

    def flush() -> None:
        text = _SPACE.sub(" ", "".join(inline)).strip()
        if text:
            blocks.append(text)
        inline.clear()

    todo: list[Element | str | None] = [element]
    while todo:  # without recursion, since broken pages nest very deeply
        node = todo.pop()
        if node is None:
            flush()
        elif isinstance(node, str):
            inline.append(node)
        elif node.tag in BLOCKS:
            flush()
            todo.append(None)
            todo.extend(reversed(node.children))
        else:
            todo.extend(reversed(node.children))
    flush()
    return blocks


def _scored(root: Element) -> list[Element]:
    """All elements after their points are given: those of a paragraph's own text go to the elements around it."""
    order: list[Element] = [root]
    for element in order:
        order.extend(c for c in element.children if isinstance(c, Element))
    own: dict[int, list[str]] = {}
    for element in reversed(order):
        texts = [c for c in element.children if isinstance(c, str)]
        if element.tag in BLOCKS or element is root:
            own.setdefault(id(element), []).extend(texts)
        else:  # inline text belongs to the block around it
            own.setdefault(id(element.parent), []).extend(texts + own.pop(id(element), []))
        element.chars += sum(map(len, texts))
        if element.tag == "a":
            element.linked = element.chars
        if element.parent:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
    for element in order:
        text = "".join(own.get(id(element), ())).strip()
        if len(text) >= 25:
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            near = element.parent or element
            near.score += points
            if near.parent:
                near.parent.score += points / 2
    for element in order:
        element.score *= 1 - element.linked / max(element.chars, 1)
    return order


def main_text(html: str) -> str:
    """The article of one page."""
    tree = Tree(html)
    order = _scored(tree.root)
    best = max(order, key=lambda e: e.score)
    if not best.score:  # nothing long enough to score: a page of a few words is its own article
        best = next((e for e in order if e.tag in ("article", "main")), tree.root)
    article = next((e for e in _ancestors(best) if e.tag in ("article", "main")), None)
    if article:
        return "\n\n".join(_blocks(article))
    while best.parent and best.tag not in BLOCKS:
        best = best.parent
    kept = deque(_blocks(best))
    for element in _ancestors(best):
        if element.parent:
            around = element.parent.children
            at = next(i for i, c in enumerate(around) if c is element)
            kept.extendleft(reversed(_beside(around[:at])))
            kept.extend(_beside(around[at + 1:]))
    return "\n\n".join(kept)


def _beside(children: list[Element | str]) -> list[str]:
    """The texts of neighbours of the article, without blocks and lines that are mostly links; headings always stay."""
    texts = []
    for is_block, run in groupby(children, lambda c: isinstance(c, Element) and c.tag in BLOCKS):
        for part in [[c] for c in run] if is_block else [list(run)]:
            elements = [c for c in part if isinstance(c, Element)]
            chars = sum(c.chars for c in elements) + sum(len(c) for c in part if isinstance(c, str))
            if is_block and part[0].tag in HEADINGS or 2 * sum(c.linked for c in elements) <= chars:
                whole = Element("div", None)
                whole.children = part
                texts += _blocks(whole)
    return texts


def _ancestors(element: Element | None):
    while element:
        yield element
        element = element.parent


def page_texts(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` as ``text`` and its length as ``n_chars``."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", extract(text_or_empty(F.col("html")))).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return page_texts(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
